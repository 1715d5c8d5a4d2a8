"""Recompression of word sequences, used to compute a context-independent anchor for every window of words.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the symbols into left
and right sets, and replaces every adjacent left-right pair with a new symbol. A new symbol's ID is a hash of its
children and its side is derived from that ID, so all tasks build identical lower levels without sharing a
dictionary. IDs for the upper levels are assigned by the Spark rounds in `grammar`.

Only the symbols at either end of a window can merge with symbols outside it. Dropping those at every step leaves
an interior that is identical wherever the window's words occur (Jeż, "Faster fully compressed pattern
matching by recompression", 2015).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np

from basketlift.llm.arrays import find_runs, mix64
from basketlift.llm.words import SECOND_SEQUENCE_BASE, SEQUENCE_BASE

# Pair several times per round: runs are rare in prose, and merging them trims a symbol off each end of every interior.
PAIRINGS_PER_ROUND = 3
# A pairing step merges a quarter of all adjacent pairs, so each round grows the mean symbol length by this factor.
GROWTH_PER_ROUND = (4 / 3) ** PAIRINGS_PER_ROUND
# Sized so that the working arrays for one batch of anchors fit in the CPU cache.
WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class Level:
    """A text as symbols: `names` holds their IDs, and `starts` their word offsets followed by the total word count."""

    names: np.ndarray
    starts: np.ndarray


@dataclass(frozen=True)
class MergeStep:
    """A merged level, with arrays mapping each old boundary to an interior's begin or end boundary in that level."""

    level: Level
    new_begin: np.ndarray
    new_end: np.ndarray


def compute_anchors(
    words: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 64-bit anchor for each window of `width` word hashes. `window_starts` must be sorted ascending.

    Equal windows get equal anchors. The anchor hashes the leading interior symbols that cover more than a third of
    the window, at the highest level where the interior is still that long. That span is long enough to be rare, and
    adjacent windows usually share it.
    """
    anchors = np.empty(len(window_starts), np.uint64)
    for offset in range(0, len(anchors), WINDOWS_PER_BATCH):
        starts = window_starts[offset : offset + WINDOWS_PER_BATCH]
        anchors[offset : offset + len(starts)] = _compute_batch_anchors(
            words[starts[0] : starts[-1] + width], starts - starts[0], width
        )
    return anchors


def _compute_batch_anchors(
    words: np.ndarray, window_starts: np.ndarray, width: int
) -> np.ndarray:
    min_span = width // 3 + 1
    anchors = np.empty(len(window_starts), np.uint64)
    level = Level(words, np.arange(len(words) + 1))
    windows = np.arange(len(window_starts))
    begin = window_starts
    end = window_starts + width
    for merge in _merge_steps():
        if not len(windows):
            return anchors
        step = merge(level)
        next_begin = step.new_begin[begin]
        next_end = step.new_end[end]
        has_min_span = (
            step.level.starts[next_end] - step.level.starts[next_begin] >= min_span
        )
        finished = np.flatnonzero(~has_min_span)
        active = np.flatnonzero(has_min_span)
        anchors[windows[finished]] = _hash_leading_symbols(
            level, begin[finished], min_span
        )
        level = step.level
        windows = windows[active]
        begin = next_begin[active]
        end = next_end[active]


def compress(symbols: np.ndarray, stretches: np.ndarray, n_rounds: int) -> Level:
    """Apply `n_rounds` of recompression. Symbols merge only if they have the same segment ID in `stretches`."""
    level = Level(symbols, np.arange(len(symbols) + 1))
    for merge in islice(_merge_steps(), n_rounds * (1 + PAIRINGS_PER_ROUND)):
        level = merge(level, stretches=stretches[level.starts[:-1]]).level
    return level


def name_runs(level: Level, stretches: np.ndarray | None = None) -> MergeStep:
    """Merge each run of equal symbols. Interiors drop their first and last run, which may extend outside them."""
    run_starts, lengths = (
        find_runs(level.names)
        if stretches is None
        else find_runs(level.names, stretches)
    )
    symbols = level.names[run_starts]
    long_runs = np.flatnonzero(lengths > 1)
    symbols[long_runs] = mix64(
        symbols[long_runs] * SECOND_SEQUENCE_BASE + lengths[long_runs].astype(np.uint64)
    )
    run_ids = np.repeat(np.arange(len(run_starts)), lengths)
    return MergeStep(
        _build_merged_level(level, run_starts, symbols),
        np.append(run_ids + 1, len(run_starts)),
        np.append(0, run_ids),
    )


def name_pairs(
    level: Level, draw: int, stretches: np.ndarray | None = None
) -> MergeStep:
    """Merge each adjacent left-right pair. Interiors drop a leading right symbol and a trailing left symbol."""
    is_left = (level.names >> np.uint64(draw % 64) & np.uint64(1)).astype(bool)
    pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    if stretches is not None:
        pairs = pairs[stretches[pairs] == stretches[pairs + 1]]
    symbols = level.names.copy()
    symbols[pairs] = mix64(symbols[pairs] * SEQUENCE_BASE + symbols[pairs + 1])
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[pairs + 1] = False
    start_indices = np.flatnonzero(is_boundary[:-1])
    new_indices = np.cumsum(is_boundary) - 1
    new_begin = new_indices + np.append(~is_left, False)
    new_end = np.append(0, new_indices[:-1] + ~is_left)
    return MergeStep(
        _build_merged_level(level, start_indices, symbols[start_indices]),
        new_begin,
        new_end,
    )


def _merge_steps() -> Iterator[Callable[..., MergeStep]]:
    for draw in count():
        if draw % PAIRINGS_PER_ROUND == 0:
            yield name_runs
        yield partial(name_pairs, draw=draw)


def _build_merged_level(
    level: Level, start_indices: np.ndarray, symbols: np.ndarray
) -> Level:
    return Level(symbols, np.append(level.starts[start_indices], level.starts[-1]))


def _hash_leading_symbols(level: Level, begin: np.ndarray, min_span: int) -> np.ndarray:
    end = np.searchsorted(level.starts, level.starts[begin] + min_span)
    prefix_sums = np.append(np.uint64(0), np.cumsum(level.names))
    return mix64(
        level.names[begin] * SEQUENCE_BASE + prefix_sums[end] - prefix_sums[begin]
    )
