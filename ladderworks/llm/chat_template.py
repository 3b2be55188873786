"""Render chat turns as a single training text with a loss mask, and parse that text back into turns."""

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

from ladderworks.llm.frames import arrow_udf_column, expand_struct

_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `opening`, role, `separator`, text, `closing` and a newline.

    To prevent message text from injecting a turn, backslashes are doubled and any marker in the text is escaped
    with a backslash after its first character. Unescaping drops each backslash and keeps the next character.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>"
    trained_role: str = "assistant"

    def __post_init__(self):
        for marker in self.opening.strip(), self.separator, self.closing:
            if len(marker) < 2 or "\\" in marker:
                raise ValueError(
                    f"A marker needs two characters or more and no backslash, unlike {marker!r}."
                )
        for marker in self.separator, self.closing:
            if any(marker.startswith(marker[i:]) for i in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it starts, so the end of a text could be taken for it."
                )

    def render(self, df: DataFrame) -> DataFrame:
        """Render `turns`, adding the `formatted` text and the `loss_spans` that cover the trained role's messages.

        Each span has `start` and `end` offsets in code points. A null `turns` array produces nulls and an empty
        one produces an empty string; a null turn, role or text is treated as empty. Existing columns with the
        two output names are overwritten. Nothing is truncated or deduplicated, and empty input returns no rows.
        """
        return_type = (
            "struct<formatted string, loss_spans array<struct<start int, end int>>>"
        )
        return expand_struct(
            df, arrow_udf_column(df, self._render_batch, return_type, "turns")
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(rendered_turn: Column) -> Column:
            parts = split(
                substr(rendered_turn, lit(len(self.opening) + 1)),
                _quote_regex(self.separator),
                2,
            )
            return struct(
                _unescape(parts[0]).alias("role"), _unescape(parts[1]).alias("text")
            )

        rendered_turns = split(formatted, _quote_regex(f"{self.closing}\n"))
        return transform(F.filter(rendered_turns, lambda turn: turn != ""), parse_turn)

    @staticmethod
    def text_under_loss(formatted: Column, spans: Column) -> Column:
        """Return the text covered by the loss mask, concatenated and unescaped."""
        span_texts = transform(
            spans,
            lambda span: substr(
                formatted, span["start"] + 1, span["end"] - span["start"]
            ),
        )
        return _unescape(array_join(span_texts, ""))

    def _render_batch(self, conversations: pa.Array) -> pa.Array:
        markers = (self.opening.strip(), self.closing)
        text_pattern = _build_escape_pattern(*markers)
        role_pattern = _build_escape_pattern(*markers, self.separator)

        def render_conversation(
            turns: list[dict | None],
        ) -> tuple[str, list[tuple[int, int]]]:
            rendered_turns, spans, offset = [], [], 0
            for turn in turns:
                role, text = ((turn or {}).get(name) or "" for name in ("role", "text"))
                header = (
                    self.opening + role_pattern.sub(r"\g<0>\\", role) + self.separator
                )
                body = text_pattern.sub(r"\g<0>\\", text)
                if role == self.trained_role:
                    spans.append(
                        (offset + len(header), offset + len(header) + len(body))
                    )
                rendered_turns.append(f"{header}{body}{self.closing}\n")
                offset += len(rendered_turns[-1])
            return "".join(rendered_turns), spans

        rows = [
            (None, None) if turns is None else render_conversation(turns)
            for turns in conversations.to_pylist()
        ]
        return pa.array(
            rows,
            pa.struct(
                [("formatted", pa.string()), ("loss_spans", pa.list_(_SPAN_TYPE))]
            ),
        )


def _build_escape_pattern(*markers: str) -> re.Pattern:
    """Build a regex that matches a backslash or the first character of any marker, including overlapping ones."""
    return re.compile(
        "|".join(
            [
                r"\\",
                *(
                    f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
                    for marker in markers
                ),
            ]
        )
    )


def _unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def _quote_regex(marker: str) -> str:
    return f"\\Q{marker}\\E"
