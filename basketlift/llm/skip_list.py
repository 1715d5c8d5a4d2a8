"""Indexable skip lists over the units of many texts, for looking up a unit's end offset in its text by rank.

See Pugh, "A skip list cookbook" (1990). All lists in a batch share the same arrays, and searches are vectorised.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from basketlift.llm.arrays import list_offsets

# One in every `LEVEL_FANOUT` nodes is promoted to the level above. The lists are immutable, so they stay balanced
# without randomisation, and a search takes at most this many steps per level.
LEVEL_FANOUT = 8


class SkipListLevel(NamedTuple):
    """One skip list level: each node's link width in `units` and `code_points`, and its index in the level `below`.

    The level ends with a sentinel node whose link is too wide ever to be followed.
    """

    units: np.ndarray
    code_points: np.ndarray
    below: np.ndarray | None


@dataclass(frozen=True)
class SkipLists:
    """The levels (`lanes`) from the top down to the one with a node per unit, and each list's top-level head node."""

    lanes: list[SkipListLevel]
    heads: np.ndarray

    @classmethod
    def of(cls, unit_lengths: np.ndarray, n_units: np.ndarray) -> SkipLists:
        """Build the lists from unit lengths in code points, concatenated across texts, and each text's unit count."""
        unit_widths = np.append(
            np.ones(len(unit_lengths), np.int32), np.int32(np.iinfo(np.int32).max)
        )
        levels = [
            SkipListLevel(
                unit_widths, np.append(unit_lengths, 0).astype(np.int32), None
            )
        ]
        heads = list_offsets(n_units)
        while LEVEL_FANOUT ** len(levels) < n_units.max(initial=0):
            lower = levels[0]
            is_promoted = np.zeros(len(lower.units), bool)
            is_promoted[::LEVEL_FANOUT] = is_promoted[heads] = True
            promoted = np.flatnonzero(is_promoted)
            units, code_points = (
                np.add.reduceat(widths, promoted)
                for widths in (lower.units, lower.code_points)
            )
            levels.insert(0, SkipListLevel(units, code_points, promoted))
            heads = np.searchsorted(promoted, heads)
        return cls(levels, heads[:-1])

    def code_points_before(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first `ranks[i]` units of list `i`, from none to all of its units."""
        nodes = self.heads.copy()
        remaining = ranks.astype(np.int64)
        offsets = np.zeros(len(ranks), np.int64)
        for level in self.lanes:
            active = np.arange(len(ranks))
            while len(
                active := active[level.units[nodes[active]] <= remaining[active]]
            ):
                remaining[active] -= level.units[nodes[active]]
                offsets[active] += level.code_points[nodes[active]]
                nodes[active] += 1
            if level.below is not None:
                nodes = level.below[nodes]
        return offsets
