"""Task-local approximate substring matching of short passages against long texts, using a q-gram filter.

An edit changes at most `Q` of a passage's q-grams, so a passage of `n` characters that occurs with `k` edits shares
at least `n - Q + 1 - k * Q` of them with the text, all on `k + 1` adjacent diagonals. Only diagonal bands with that
many hits are aligned, and the filter has no false negatives (Rasmussen, Stoye and Myers, "Efficient q-gram filters
for finding all epsilon-matches over a given length", 2006).

Passages are windows of longer items and may start at any character. Each item's q-grams are indexed only once, and
the bound is checked for each window along a band.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from basketlift.llm.arrays import (
    find_sorted,
    list_offsets,
    parent_indices,
    slice_by_weight,
    concat_ranges,
    tally,
)
from basketlift.llm.words import SEQUENCE_BASE

# The low bytes of eight characters are packed into one 64-bit integer.
Q = 8
CHARS_AT_ONCE = 1 << 17
HITS_AT_ONCE = 1 << 21
ALIGNMENTS_AT_ONCE = 1 << 13
# Normalised texts contain no newlines, so the separator never matches a passage character.
SEPARATOR = "\n"


def normalise(text: str) -> str:
    """Case-fold the text, trim it, and collapse each run of whitespace to a single space."""
    return " ".join(text.casefold().split())


@dataclass(frozen=True)
class PassageIndex:
    """The concatenated code points of all items, with a hash index of their q-gram positions.

    Passages are ordered by `starts`, their offsets into `characters`. `items`, `lengths` and `budgets` hold each
    passage's item index, length and maximum edit distance. `least_hits` is the minimum q-gram bound per item.
    """

    characters: np.ndarray
    item_starts: np.ndarray
    least_hits: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    budgets: np.ndarray
    occupied: np.ndarray
    slot_starts: np.ndarray
    gram_items: np.ndarray
    gram_positions: np.ndarray

    @classmethod
    def of(
        cls,
        texts: Sequence[str],
        edit_rate: float,
        windows: Sequence[np.ndarray] | None = None,
    ) -> PassageIndex:
        """Build an index of normalised items.

        Passages must have at least `Q` characters. Edit budgets are capped so that one q-gram always stays intact.
        `windows` holds a three-row array per item: passage offsets, passage lengths, and whether edits are allowed.
        By default each item is a single passage.
        """
        sizes = np.array([len(text) for text in texts])
        characters = _code_points("".join(texts))
        windows = windows or [np.array([[0], [size], [True]]) for size in sizes]
        item_starts = list_offsets(sizes)[:-1]
        items = parent_indices([spans.shape[1] for spans in windows])
        starts, lengths, allow_edits = np.hstack(
            [spans[:, np.lexsort(spans[::-1])] for spans in windows]
        )
        budgets = allow_edits * np.minimum(
            np.floor(lengths * edit_rate + 1e-9).astype(np.int64), lengths // Q - 1
        )
        min_hits = sizes.copy()
        np.minimum.at(min_hits, items, _min_required_hits(lengths, budgets))
        passages = (
            arr.astype(np.int32)
            for arr in (items, item_starts[items] + starts, lengths, budgets)
        )

        rows = parent_indices(sizes - Q + 1)
        positions = concat_ranges(item_starts, sizes - Q + 1)
        n_slots = 8 << len(rows).bit_length()
        slots = _hash_slots(characters, n_slots)[positions]
        order = np.argsort(slots)
        counts = np.bincount(slots, minlength=n_slots)
        table = [
            counts > 0,
            *(
                arr.astype(np.int32)
                for arr in (list_offsets(counts), rows[order], positions[order])
            ),
        ]
        return cls(characters, item_starts, min_hits, *passages, *table)

    def search(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of matches in normalised texts as (text index, passage index, edit distance, end offset).

        The best match of each passage in each text is always included. Other matches and duplicates may also appear.
        """
        step = int(self.budgets.max()) + 1
        # Pad by more than a band, so that no alignment spans two texts and a band can extend past either end.
        padding = SEPARATOR * (int(self.lengths.max()) + 3 * step)
        stream = _code_points(padding + padding.join(texts) + padding)
        text_starts = list_offsets([len(padding) + len(text) for text in texts]) + len(
            padding
        )
        for passages, diagonals in _rebatch(
            self._bands(stream, 0, len(stream), step), ALIGNMENTS_AT_ONCE
        ):
            edits, ends = self._align(stream, passages, diagonals - step, 3 * step)
            is_match = edits <= self.budgets[passages]
            rows = np.searchsorted(text_starts, ends[is_match]) - 1
            yield rows, passages[is_match], edits[is_match], ends[
                is_match
            ] - text_starts[rows]

    def _bands(
        self, stream: np.ndarray, start: int, stop: int, step: int
    ) -> Iterator[np.ndarray]:
        """Yield the passage and first diagonal of each candidate band, for matches starting in `[start, stop)`.

        A band is two adjacent bins of `step` diagonals, so bands overlap by half. To bound memory use, a range
        that is too long or has too many hits is split in half recursively.
        """
        lookahead = int(self.lengths.max()) + step
        if stop - start <= CHARS_AT_ONCE:
            slots = _hash_slots(stream[start : stop + lookahead], len(self.occupied))
            hit_offsets = np.flatnonzero(self.occupied[slots])
            slots = slots[hit_offsets]
            slot_offsets = self.slot_starts[slots]
            n_hits = self.slot_starts[slots + 1] - slot_offsets
            if n_hits.sum() <= HITS_AT_ONCE or stop - start <= lookahead:
                gram_ids = concat_ranges(slot_offsets, n_hits)
                diagonals = (
                    np.repeat(hit_offsets + len(self.characters), n_hits)
                    - self.gram_positions[gram_ids]
                )
                bins = (
                    self.gram_items[gram_ids].astype(np.int64) << 32 | diagonals // step
                )
                for passages, bands in self._slide(bins, self.gram_positions[gram_ids]):
                    yield np.array(
                        [
                            passages,
                            bands * step
                            + start
                            - len(self.characters)
                            + self.starts[passages],
                        ]
                    )
                return
        middle = (start + stop) // 2
        yield from self._bands(stream, start, middle, step)
        yield from self._bands(stream, middle, stop, step)

    def _slide(
        self, bins: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the passages and bands that meet the q-gram bound, given each hit's (item, bin) key and position."""
        bands, n_hits = tally(bins)
        n_hits[:-1] += np.where(np.diff(bands) == 1, n_hits[1:], 0)
        bands = bands[n_hits >= self.least_hits[bands >> 32]]
        band_lookups = (find_sorted(bands, bins), find_sorted(bands, bins - 1))
        hits = np.unique(
            np.concatenate(
                [band[band >= 0] << 32 | positions[band >= 0] for band in band_lookups]
            )
        )
        band_ids, positions = hits >> 32, hits & 0xFFFFFFFF
        items = bands[band_ids] >> 32

        # A hit's candidates are the passages whose first hit in the band it is, and that start late enough to
        # contain the remaining required hits.
        last_hit = np.minimum(
            np.arange(len(hits)) + self.least_hits[items] - 1, len(hits) - 1
        )
        max_lookback = np.minimum(
            self.lengths.max() - Q - (hits[last_hit] - hits),
            np.diff(hits, prepend=-1) - 1,
        )
        first_ids = np.searchsorted(
            self.starts, np.maximum(positions - max_lookback, self.item_starts[items])
        )
        counts = np.maximum(
            np.searchsorted(self.starts, positions, "right") - first_ids, 0
        )
        for batch in slice_by_weight(counts, HITS_AT_ONCE):
            passages = concat_ranges(first_ids[batch], counts[batch])
            hit = batch.start + parent_indices(counts[batch])
            end_keys = (
                band_ids[hit] << 32 | self.starts[passages] + self.lengths[passages] - Q
            )
            required_hits = _min_required_hits(
                self.lengths[passages], self.budgets[passages]
            )
            meets_bound = (
                np.searchsorted(hits, end_keys, "right") - hit >= required_hits
            )
            yield passages[meets_bound], bands[band_ids[hit[meets_bound]]] & 0xFFFFFFFF

    def _align(
        self,
        stream: np.ndarray,
        passages: np.ndarray,
        first_diagonals: np.ndarray,
        width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the banded edit distance of each full passage and the end offset of its best alignment."""
        lengths = self.lengths[passages]
        patterns = self.characters.take(
            self.starts[passages] + np.arange(lengths.max())[:, None], mode="clip"
        )
        window = stream.take(
            first_diagonals + np.arange(len(patterns) + width)[:, None], mode="clip"
        )
        edits, final_edits = np.zeros(
            (2, width, len(passages)), np.min_scalar_type(len(patterns) + width)
        )
        shifts = [1 << power for power in range((width - 1).bit_length())]
        for row, character in enumerate(patterns):
            prev_edits = edits
            edits = edits + (window[row : row + width] != character)
            np.minimum(edits[:-1], prev_edits[1:] + 1, out=edits[:-1])
            # Power-of-two shifts combine to cover any number of insertions.
            for shift in shifts:
                np.minimum(edits[shift:], edits[:-shift] + shift, out=edits[shift:])
            finished = np.flatnonzero(lengths == row + 1)
            final_edits[:, finished] = edits[:, finished]
        return (
            final_edits.min(axis=0).astype(np.int64),
            first_diagonals + final_edits.argmin(axis=0) + lengths,
        )


def _min_required_hits(lengths: np.ndarray, budgets: np.ndarray) -> np.ndarray:
    return lengths - Q + 1 - budgets * Q


def _rebatch(chunks: Iterator[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup two-row matrices into batches of `size` columns. The last batch may be smaller."""
    pending = np.empty((2, 0), np.int64)
    for chunk in chunks:
        pending = np.hstack([pending, chunk])
        while pending.shape[1] >= size:
            yield pending[:, :size]
            pending = pending[:, size:]
    if pending.size:
        yield pending


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _hash_slots(characters: np.ndarray, n_slots: int) -> np.ndarray:
    """Return the hash table slot of the q-gram at each position. Collisions only add false-positive hits."""
    grams = np.ndarray(
        max(len(characters) - Q + 1, 0),
        "<u8",
        characters.astype(np.uint8),
        strides=(1,),
    )
    return (grams * SEQUENCE_BASE >> np.uint64(65 - n_slots.bit_length())).view(
        np.int64
    )
