"""Chat template for encoding conversation turns as text and tokens, and for parsing them back."""

from __future__ import annotations

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import tiktoken

from basketlift.errors import InputError

START, END = "<|im_start|>", "<|im_end|>"
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern that byte-level BPE vocabularies of this kind apply before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_TURN = re.compile(rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)")
# Tokenizer runtime and stack usage scale poorly on very long words or whitespace runs, so encode these in chunks.
_LONG_RUN = re.compile(r"(\S{2000}|\s{2000})")


def escape(text: str) -> str:
    r"""Escape text to prevent special-token injection: `\` is doubled, and `<|` becomes `<\|`."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse `escape` and the newline escaping applied to roles."""
    return _ESCAPED.sub(lambda match: "\n" if match[1] == "n" else match[1], text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted conversation into one (role, text) pair per turn."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@dataclass(frozen=True)
class ChatTokenizer:
    """Byte-level BPE tokenizer with the two special tokens appended to its vocabulary."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, path: str | None = None) -> ChatTokenizer:
        """Load a `.tiktoken` rank file, defaulting to `DEFAULT_VOCABULARY` in the `TOKENIZER_DIR` directory."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError(
                "name a vocabulary file, or set TOKENIZER_DIR to the folder that holds one"
            )
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    def __reduce__(self) -> tuple:
        return ChatTokenizer, (self.ranks,)

    def encode_turn(self, role: str, text: str) -> tuple[list[int], range]:
        r"""Return the tokens of `<|im_start|>role\ntext<|im_end|>\n` and the index range covering only the text."""
        start_id, end_id = map(self._encoding.encode_single_token, (START, END))
        header = [start_id, *self._encode(escape(role).replace("\n", "\\n") + "\n")]
        body = self._encode(escape(text))
        return [*header, *body, end_id, *self._encode("\n")], range(
            len(header), len(header) + len(body)
        )

    def decode(self, tokens: list[int]) -> str:
        """Decode tokens to text without unescaping it."""
        return self._encoding.decode(tokens)

    def _encode(self, text: str) -> list[int]:
        return [
            token
            for chunk in _LONG_RUN.split(text)
            for token in self._encoding.encode_ordinary(chunk)
        ]

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        next_id = max(self.ranks.values()) + 1
        special_tokens = {START: next_id, END: next_id + 1}
        return tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens=special_tokens,
        )
