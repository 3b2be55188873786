"""Tokenizer steps that run before word splitting: added-token matching, normalization and the prefix space."""

import json
import re

from tokenizers import Tokenizer

# Unicode whitespace: Python's whitespace characters minus the file, group, record and unit separators.
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)


def token_placeholder(token: dict) -> bytes:
    """Return an added token's placeholder. It cannot collide with text, as 0xFF never occurs in UTF-8."""
    return b"\xff%d" % token["id"]


class TextSplitter:
    """Splits text on added tokens and normalizes it according to a parsed tokenizer definition."""

    def __init__(self, definition: dict):
        # Delegate normalization to the tokenizers library, which needs no vocabulary for it.
        minimal_definition = {
            "normalizer": definition.get("normalizer"),
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        normalizer = Tokenizer.from_str(json.dumps(minimal_definition)).normalizer
        self._normalize = str if normalizer is None else normalizer.normalize_str
        self._lead = " " if definition["pre_tokenizer"].get("add_prefix_space") else ""
        added_tokens = definition.get("added_tokens") or []
        self._raw = _AddedTokenMatcher(
            {
                token["content"]: token
                for token in added_tokens
                if not token["normalized"]
            }
        )
        self._normal = _AddedTokenMatcher(
            {
                self._normalize(token["content"]): token
                for token in added_tokens
                if token["normalized"]
            }
        )

    def cut(self, text: str) -> list[str | bytes]:
        """Split text, in order, into a `token_placeholder` per added token and the preprocessed segments between them."""
        segments = []
        for segment in self._raw.cut(text):
            segments += (
                [segment]
                if isinstance(segment, bytes)
                else self._normal.cut(self._normalize(segment))
            )
        return [
            s if isinstance(s, bytes) or s.startswith(self._lead) else self._lead + s
            for s in segments
        ]


class _AddedTokenMatcher:
    """Finds added tokens by their content, using leftmost-longest matching."""

    def __init__(self, tokens: dict[str, dict]):
        self._tokens = tokens
        alternation = "|".join(
            map(re.escape, sorted(filter(None, tokens), key=len, reverse=True))
        )
        self._pattern = re.compile(f"({alternation})") if alternation else None

    def cut(self, text: str) -> list[str | bytes]:
        segments = self._pattern.split(text) if self._pattern else [text]
        for i in range(1, len(segments), 2):
            token = self._tokens[segments[i]]
            segments[i] = token_placeholder(token)
            if token["lstrip"]:
                segments[i - 1] = segments[i - 1].rstrip(_WHITESPACE)
            if token["rstrip"]:
                segments[i + 1] = segments[i + 1].lstrip(_WHITESPACE)
        return list(filter(None, segments))
