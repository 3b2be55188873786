"""Fill-in-the-middle (FIM): move the middle of a text to its end to train infilling (Bavarian et al., 2022).

Texts are split at unit boundaries: characters, words or lines. Each byte is classified by the character it ends,
and a wavelet matrix is built over the classes. A sum of rank queries counts the units before a position, binary
search on that sum finds each split point, and another sum converts it to code points. A text's units are never
materialized as a list.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    conv,
    exists,
    lit,
    sha2,
    split_part,
    substr,
    substring,
    when,
)

from ladderworks.llm.arrays import get_offsets_and_bytes
from ladderworks.llm.frames import arrow_udf_column, text_or_empty, expand_struct
from ladderworks.llm.wavelet import WaveletMatrix

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Byte classes: a non-final byte of a character, or the end of a mid-word character, word, whitespace, line or text.
_CLASSES = _NOTHING, _LETTER, _WORD, _BLANK, _LINE, _TEXT = range(6)

# The byte classes that terminate each unit type. A word includes its leading whitespace.
UNITS = {
    "character": (_LETTER, _WORD, _BLANK, _LINE, _TEXT),
    "word": (_WORD, _TEXT),
    "line": (_LINE, _TEXT),
}

_RANDOM_DRAW_DIGITS = 8


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to `percent` percent of texts, using suffix-first (SPM) order for `spm_percent` percent of those.

    All randomness comes from a hash of `seed` and the document id, so task retries produce the same splits.
    Use a different seed to get different splits for another epoch.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    unit: str = "word"
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        if self.unit not in UNITS:
            raise ValueError(
                f"The unit must be one of {', '.join(UNITS)}, not {self.unit!r}."
            )
        for (i, first), (j, second) in product(enumerate(self._markers), repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (i != j and first in second):
                raise ValueError(
                    f"The markers {first!r} and {second!r} overlap, so a text could not be restored."
                )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `n_units`, `form`, `prefix_chars`, `middle_chars` and the training text, `output`, to every row.

        `form` is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle) or `plain` (unchanged text, null
        lengths). Text that is null, empty or contains a marker is always plain, and null becomes empty. Equal
        split points give an empty middle. Rows with the same `doc_id` get the same random values, and a null id
        is treated as empty. Split points are sampled over the full length of long texts. Existing columns with
        the five output names are replaced, and empty input returns no rows.
        """
        text = text_or_empty()
        first_split_draw, second_split_draw, fim_draw, spm_draw = self._draws()
        has_marker = exists(lit(list(self._markers)), text.contains)
        form = (
            when((text == "") | has_marker | (fim_draw % 100 >= self.percent), PLAIN)
            .when(spm_draw % 100 < self.spm_percent, SPM)
            .otherwise(PSM)
        )
        return_type = "struct<n_units long, prefix_chars long, middle_chars long>"
        with_splits = expand_struct(
            docs,
            arrow_udf_column(
                docs,
                partial(_choose_split_points, self.unit),
                return_type,
                text,
                first_split_draw,
                second_split_draw,
            ),
        )

        prefix_chars = col("prefix_chars")
        middle_chars = col("middle_chars")
        prefix = concat(lit(self.prefix_marker), substr(text, lit(1), prefix_chars))
        middle = concat(
            lit(self.middle_marker), substr(text, prefix_chars + 1, middle_chars)
        )
        suffix = concat(
            lit(self.suffix_marker), substr(text, prefix_chars + middle_chars + 1)
        )
        is_fim = col("form") != PLAIN
        output = when(~is_fim, text).when(
            col("form") == PSM, concat(prefix, suffix, middle)
        )
        return with_splits.withColumn("form", form).withColumns(
            {
                "output": output.otherwise(concat(suffix, prefix, middle)),
                "prefix_chars": when(is_fim, prefix_chars),
                "middle_chars": when(is_fim, middle_chars),
            }
        )

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from `output` and its `form`."""

        def split_on_marker(text: Column, marker: str) -> list[Column]:
            return [split_part(text, lit(marker), lit(part_num)) for part_num in (1, 2)]

        def split_context(first_marker: str, second_marker: str) -> list[Column]:
            return split_on_marker(
                substr(context, lit(len(first_marker) + 1)), second_marker
            )

        context, middle = split_on_marker(output, self.middle_marker)
        prefix, suffix = split_context(self.prefix_marker, self.suffix_marker)
        restored = when(form == PSM, concat(prefix, middle, suffix))
        suffix, prefix = split_context(self.suffix_marker, self.prefix_marker)
        return restored.when(form == SPM, concat(prefix, middle, suffix)).otherwise(
            output
        )

    @property
    def _markers(self) -> tuple[str, str, str]:
        return self.prefix_marker, self.suffix_marker, self.middle_marker

    def _draws(self) -> list[Column]:
        """Derive four unsigned 32-bit integers from the start of the SHA-256 digest of `seed:doc_id`."""
        digest = sha2(
            concat_ws("", lit(f"{self.seed}:"), col("doc_id").cast("string")), 256
        )
        hex_chunks = (
            substring(digest, 1 + i * _RANDOM_DRAW_DIGITS, _RANDOM_DRAW_DIGITS)
            for i in range(4)
        )
        return [conv(hex_chunk, 16, 10).cast("long") for hex_chunk in hex_chunks]


def _choose_split_points(unit: str, texts: pa.Array, *draws: pa.Array) -> pa.Array:
    """Return each text's unit count and its prefix and middle lengths in code points, using one matrix per batch."""
    offsets, data = get_offsets_and_bytes(texts)
    offsets = offsets.astype(np.int64)
    matrix = WaveletMatrix(_classify_bytes(offsets, data), len(_CLASSES))
    units_before = matrix.rank(UNITS[unit], offsets)
    n_units = np.diff(units_before)
    target_ranks = (
        np.sort([draw.to_numpy() % (n_units + 1) for draw in draws], axis=0)
        + units_before[:-1]
    )
    split_points = [
        matrix.select(UNITS[unit], ranks, offsets[:-1], offsets[1:])
        for ranks in target_ranks
    ]
    lengths = np.diff(
        [
            matrix.rank(UNITS["character"], positions)
            for positions in (offsets[:-1], *split_points)
        ],
        axis=0,
    )
    return pa.StructArray.from_arrays(
        [n_units, *lengths], ["n_units", "prefix_chars", "middle_chars"]
    )


def _classify_bytes(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Return the class of each byte in a batch of UTF-8 texts. Only ASCII whitespace separates words."""
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    classes = np.full(len(data), _LETTER, np.uint8)
    np.putmask(classes[:-1], data[1:] & 0xC0 == 0x80, _NOTHING)
    np.putmask(classes[:-1], is_whitespace[1:], _WORD)
    np.putmask(classes, is_whitespace, _BLANK)
    np.putmask(classes, data == ord("\n"), _LINE)
    classes[offsets[offsets > 0] - 1] = _TEXT
    return classes
