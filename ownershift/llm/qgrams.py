"""Approximate passage search using a q-gram filter followed by banded alignment.

An edit changes at most ``q`` q-grams, so a copy of any ``n``-character substring of a passage with
``k`` edits still shares ``n - q + 1 - q * k`` of its q-grams, all on ``k + 1`` adjacent diagonals.
A window slides along each band of diagonals, and only windows that reach this count are aligned.
The filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from ownershift.llm.arrays import (
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    rolling_hashes,
)

# Padding between texts. Normalised passages never contain this character.
_GAP = "\n"
_CHARS_PER_PASS = 2**17
_MAX_HITS_PER_PASS = 2**21
_WINDOWS_PER_PASS = 4096
_ROWS_PER_STEP = 8
_NO_MATCH = 2**30


def normalize_text(text: str | None) -> str:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join((text or "").lower().split())


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _keep_best_matches(matches: np.ndarray) -> np.ndarray:
    """Deduplicate columns on their first two rows, keeping the lexicographically smallest."""
    matches = matches[:, np.lexsort(matches[::-1])]
    return matches[:, np.diff(matches[:2], prepend=-1).any(axis=0)]


class PassageIndex:
    """A q-gram hash index over normalised passages of at least ``q`` characters.

    Passages are matched in full or, with ``substring_lengths``, by every substring whose length is
    in that inclusive ``(min, max)`` range. A passage shorter than the minimum is matched in full.
    Hash collisions only inflate hit counts, so at worst they cost an extra alignment.
    """

    def __init__(
        self,
        passages: Sequence[str],
        q: int,
        edit_rate: float,
        substring_lengths: tuple[int, int] | None = None,
    ):
        self._q = q
        self._lengths = np.array([len(passage) for passage in passages])
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        self._points = _code_points("".join(passages))
        limits = substring_lengths or (self._lengths, self._lengths)
        self._shortest, self._longest = (
            np.minimum(self._lengths, limit) for limit in limits
        )

        # Edit budget and minimum number of shared q-grams, indexed by substring length.
        n_chars = np.arange(self._longest.max() + 1)
        self._budgets = np.minimum(n_chars * edit_rate + 1e-9, n_chars / q - 1).astype(
            np.int64
        )
        self._needed = n_chars - q + 1 - q * self._budgets
        self._least_needed = np.minimum.accumulate(self._needed[::-1])[::-1][
            self._shortest
        ]
        self._slack = max(int(self._budgets.max()), 1)
        self._reach = int(self._longest.max()) + 3 * self._slack
        # Added to every diagonal to keep it non-negative.
        self._shift = int(self._lengths.max())

        n_qgrams = self._lengths - q + 1
        self._bits = min(int(n_qgrams.sum()).bit_length() + 5, 24)
        slots = self._slots(self._points)[concat_ranges(self._starts, n_qgrams)]
        order = np.argsort(slots)
        self._passage = np.repeat(np.arange(len(passages), dtype=np.int32), n_qgrams)[
            order
        ]
        self._offset = concat_ranges(np.zeros_like(n_qgrams), n_qgrams).astype(
            np.int32
        )[order]
        self._slot_bounds = np.zeros(2**self._bits + 1, np.int32)
        np.add.at(self._slot_bounds, slots + 1, 1)
        self._is_used = self._slot_bounds[1:] > 0
        np.cumsum(self._slot_bounds, out=self._slot_bounds)

    @property
    def gap(self) -> int:
        """The number of padding characters that ``search`` adds per text."""
        return self._reach

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        return rolling_hashes(code_points, self._q) >> (32 - self._bits)

    def _bands(
        self, code_points: np.ndarray, start: int, end: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield candidate bands and their q-gram hits for matches starting in the given range.

        A band is a (passage, cell) pair and a hit is a (band index, passage offset) pair. Each pair
        is bit-packed into one integer, and both arrays are sorted.

        Diagonals are binned into cells as wide as the largest edit budget. A band spans its cell
        and the next, so bands overlap and one of them contains all the q-grams of a match.
        """
        slots = self._slots(code_points[start : end + self._reach])
        positions = np.flatnonzero(self._is_used.take(slots))
        slot_starts = self._slot_bounds.take(slots[positions])
        slot_sizes = self._slot_bounds.take(slots[positions] + 1) - slot_starts
        if slot_sizes.sum() > _MAX_HITS_PER_PASS and end - start > self._reach:
            yield from self._bands(code_points, start, (start + end) // 2)
            yield from self._bands(code_points, (start + end) // 2, end)
            return
        entries = concat_ranges(slot_starts, slot_sizes)
        offsets = self._offset[entries]
        diagonals = np.repeat(positions + start + self._shift, slot_sizes) - offsets
        hits = self._passage[entries].astype(np.int64) << 32 | diagonals // self._slack
        cells, counts = np.unique(hits, return_counts=True)
        counts[:-1] += np.where(np.diff(cells) == 1, counts[1:], 0)
        cells = cells[counts >= self._least_needed[cells >> 32]]
        if len(cells):
            band_hits = []
            for cell in (hits, hits - 1):
                band = np.searchsorted(cells, cell)
                is_in_band = cells.take(band, mode="clip") == cell
                band_hits.append(band[is_in_band] << 32 | offsets[is_in_band])
            yield cells, np.unique(np.concatenate(band_hits))

    def _windows(self, bands: np.ndarray, hits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the passage, start, first diagonal and edit budget of windows with enough hits."""
        band, offsets = hits >> 32, hits & 0xFFFFFFFF
        passages = bands[band] >> 32
        diagonals = ((bands[band] & 0xFFFFFFFF) - 1) * self._slack - self._shift

        # For each hit, find the range of window starts for which it is the first hit.
        last_hit = np.arange(len(hits)) + self._least_needed[passages] - 1
        margin = (
            self._longest[passages]
            - self._q
            - (hits.take(last_hit, mode="clip") - hits)
        )
        min_start = np.maximum(
            offsets - np.minimum(margin, np.diff(hits, prepend=-1) - 1), 0
        )
        max_start = np.minimum(
            offsets, self._lengths[passages] - self._shortest[passages]
        )
        counts = np.maximum(max_start - min_start + 1, 0) * (last_hit < len(hits))

        # Among lengths with the same edit budget, the shortest has the fewest missing q-grams.
        budget_steps = np.flatnonzero(np.diff(self._budgets)) + 1
        for rows in split_by_size(counts, _WINDOWS_PER_PASS):
            first_hit = np.repeat(np.arange(rows.start, rows.stop), counts[rows])
            passage = passages[first_hit]
            starts = concat_ranges(min_start[rows], counts[rows])
            max_chars = np.minimum(
                self._longest[passage], self._lengths[passage] - starts
            )
            n_chars = np.clip(budget_steps[:, None], self._shortest[passage], max_chars)
            hit_ends = np.searchsorted(
                hits, band[first_hit] << 32 | starts + n_chars - self._q, "right"
            )
            has_enough_hits = hit_ends - first_hit >= self._needed[n_chars]
            max_edits = np.where(has_enough_hits, self._budgets[n_chars], -1).max(
                axis=0
            )
            yield np.stack([passage, starts, diagonals[first_hit], max_edits])[
                :, max_edits >= 0
            ]

    def _candidates(self, code_points: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all candidate windows for alignment, in batches of bounded size."""
        buffered = np.empty((4, 0), np.int64)
        for start in range(0, len(code_points), _CHARS_PER_PASS):
            for bands, hits in self._bands(code_points, start, start + _CHARS_PER_PASS):
                for windows in self._windows(bands, hits):
                    buffered = np.concatenate([buffered, windows], axis=1)
                    if buffered.shape[1] >= _WINDOWS_PER_PASS // 2:
                        yield buffered
                        buffered = buffered[:, :0]
        yield buffered

    def _align(
        self, code_points: np.ndarray, windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's edit distances for the full passage and for its best-matching prefix.

        Distances are to the closest text within the band, or ``_NO_MATCH`` if over the edit budget.
        """
        passages, starts, diagonals, max_edits = windows
        lengths = self._lengths[passages]
        min_chars = self._shortest[passages]
        max_chars = np.minimum(self._longest[passages], lengths - starts)
        full_edits, partial_edits = np.full((2, len(passages)), _NO_MATCH)
        width = 3 * self._slack
        active = np.arange(len(passages))
        n_aligned = 0
        costs = np.zeros(
            (width, len(active)), np.min_scalar_type(self._reach + _ROWS_PER_STEP)
        )
        while len(active):
            rows = (
                starts[active]
                + np.arange(n_aligned, n_aligned + _ROWS_PER_STEP + width)[:, None]
            )
            text = code_points.take(diagonals[active] + rows, mode="clip")
            positions = self._starts[passages[active]] + rows[:_ROWS_PER_STEP]
            edits = np.empty(positions.shape, np.int64)
            for row, expected in enumerate(self._points.take(positions, mode="clip")):
                deletion_costs = costs[1:] + 1
                costs += text[row : row + width] != expected
                np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
                for stride in (2**bit for bit in range(self._slack.bit_length())):
                    np.minimum(
                        costs[stride:], costs[:-stride] + stride, out=costs[stride:]
                    )
                edits[row] = costs.min(axis=0)
            n_chars = n_aligned + 1 + np.arange(_ROWS_PER_STEP)[:, None]
            is_valid_length = (n_chars >= min_chars[active]) & (
                n_chars <= max_chars[active]
            )
            is_match = is_valid_length & (
                edits <= self._budgets.take(n_chars, mode="clip")
            )
            for best, mask in (
                (partial_edits, is_match),
                (full_edits, is_match & (n_chars == lengths[active])),
            ):
                best[active] = np.minimum(
                    best[active], np.where(mask, edits, _NO_MATCH).min(axis=0)
                )
            n_aligned += _ROWS_PER_STEP
            # Distance never decreases with length, so after a match only a full match matters.
            is_unresolved = (partial_edits[active] == _NO_MATCH) | (
                max_chars[active] == lengths[active]
            )
            is_active = (
                is_unresolved
                & (edits[-1] <= max_edits[active])
                & (n_aligned < max_chars[active])
            )
            active = active[is_active]
            costs = costs.compress(is_active, axis=1)
        return full_edits, partial_edits

    def search(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Search normalised texts and yield arrays of text indices, passage indices and distances.

        Each matching (text, passage) pair appears once. Its edit distance is that of the full
        passage if it is among the matching substrings, otherwise that of the closest substring.
        """
        code_points = _code_points((_GAP * self.gap).join(["", *texts, ""]))
        ends = np.cumsum([self.gap + len(text) for text in texts])
        match_batches = []
        for windows in self._candidates(code_points):
            passages, starts, diagonals, _ = windows
            full_edits, partial_edits = self._align(code_points, windows)
            matches = np.stack(
                [
                    np.searchsorted(ends, diagonals + starts),
                    passages,
                    full_edits,
                    partial_edits,
                ]
            )
            match_batches.append(
                _keep_best_matches(matches[:, partial_edits < _NO_MATCH])
            )
        text_idx, passages, full_edits, partial_edits = _keep_best_matches(
            np.concatenate(match_batches, axis=1)
        )
        yield text_idx, passages, np.where(
            full_edits < _NO_MATCH, full_edits, partial_edits
        )
