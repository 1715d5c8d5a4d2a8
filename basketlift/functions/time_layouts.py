"""Parse wall-clock timestamps in known formats, independent of the session time zone."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketlift.errors import InputError

# Maps each pattern symbol to its datetime field and the regex that matches its digits.
PATTERN_SYMBOLS = {
    "yyyy": ("year", r"(?!0000)\d{4}"),
    "MM": ("month", r"\d\d"),
    "M": ("month", r"\d\d?"),
    "dd": ("day", r"\d\d"),
    "d": ("day", r"\d\d?"),
    "HH": ("hour", r"\d\d"),
    "H": ("hour", r"\d\d?"),
    "mm": ("minute", r"\d\d"),
    "ss": ("second", r"\d\d"),
    "S": ("fraction", r"\d{1,9}"),
}
_TOKEN = re.compile("|".join([*PATTERN_SYMBOLS, "[^A-Za-z]", "T", "Z"]))
_ISO_PATTERN = re.compile(r"yyyy-MM-dd([ T]HH?:mm(:ss(\.S)?)?)?")


@dataclass(frozen=True)
class TimeLayout:
    """A named way of writing times, such as `dd.MM.yyyy[ H:mm]`.

    A pattern has `SYMBOLS`, of which the single letters allow fewer digits, and optional sections in brackets.
    `T`, `Z` and all other characters but letters stand for themselves. A part that is not written is 0.
    """

    name: str
    pattern: str

    def __post_init__(self) -> None:
        fields = self._parts()
        unmatched_brackets = re.sub(r"[^][]", "", self.pattern)
        while "[]" in unmatched_brackets:
            unmatched_brackets = unmatched_brackets.replace("[]", "")
        has_valid_fields = {"year", "month", "day"} <= set(fields) and len(
            set(fields)
        ) == len(fields)
        if _TOKEN.sub("", self.pattern) or unmatched_brackets or not has_valid_fields:
            raise InputError(
                f"{self.pattern!r} is no time layout: write a whole date with {', '.join(PATTERN_SYMBOLS)}"
            )

    def parse(self, cell: Column) -> Column:
        """Parse a cell, ignoring surrounding spaces. Return null unless it is a valid timestamp in this format."""
        regex = rf"\A *+{_TOKEN.sub(_token_regex, self.pattern)} *+\z"
        iso_text = cell
        if not _ISO_PATTERN.fullmatch(re.sub(r"[][]", "", self.pattern)):
            group_refs = {
                field: f"${{{field}}}" if field in self._parts() else ""
                for field, _ in PATTERN_SYMBOLS.values()
            }
            replacement = (
                "{year}-{month}-{day} {hour}:{minute}:{second}.{fraction}0".format(
                    **group_refs
                )
            )
            iso_text = F.regexp_replace(cell, regex, replacement)
            iso_text = F.regexp_replace(iso_text, "(?<=[ :])(?=[:.])", "0")
        return F.when(cell.rlike(regex), iso_text.try_cast("timestamp_ntz"))

    def _parts(self) -> list[str]:
        return [
            PATTERN_SYMBOLS[token][0]
            for token in _TOKEN.findall(self.pattern)
            if token in PATTERN_SYMBOLS
        ]


PLAIN_TIME = (TimeLayout("plain", "yyyy-MM-dd[ HH:mm:ss]"),)
ISO_TIME = (
    TimeLayout("iso", "yyyy-MM-dd[ H:mm[:ss[.S]]]"),
    TimeLayout("iso_t", "yyyy-MM-ddTH:mm[:ss[.S]][Z]"),
)


def parse_time(cell: Column, layouts: Sequence[TimeLayout]) -> Column:
    """Parse a cell with the first matching format, or return null if none matches."""
    return F.coalesce(*(layout.parse(cell) for layout in layouts))


def _token_regex(token: re.Match) -> str:
    if token[0] in PATTERN_SYMBOLS:
        return "(?<{}>{})".format(*PATTERN_SYMBOLS[token[0]])
    return {"[": "(?:", "]": ")?"}.get(token[0], re.escape(token[0]))
