"""Exact substring deduplication: windows are shuffled as super-k-mers and counted by sorting."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ownershift.llm.arrays import Words, sliding_reduce
from ownershift.llm.minimisers import find_repeated_spans
from ownershift.llm.spans import remove_spans


def _rank_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.unique(left.astype(np.int64) << 32 | right, return_inverse=True)[1]


def _count_windows(
    words: Words, _: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of each repeated window and whether it is the first occurrence.

    Windows are ranked by prefix doubling, so hash collisions cannot cause false matches.
    """
    starts = words.window_starts(window)
    ranks = sliding_reduce(words.ids(), window, _rank_pairs)[starts]
    _, first_indices, group_ids, counts = np.unique(
        ranks, return_index=True, return_inverse=True, return_counts=True
    )
    repeated_indices = np.flatnonzero(counts[group_ids] > 1)
    return (
        starts[repeated_indices],
        first_indices[group_ids[repeated_indices]] == repeated_indices,
    )


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 35,
    keep_first: bool = False,
    minimiser_words: int = 5,
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that occurs more than once.

    Duplicates are detected on the original input and may be in the same document. With
    ``keep_first``, the leftmost occurrence in the smallest ``doc_id`` is kept. Returns every row of
    ``docs`` with deduplicated ``text`` and the counts described in ``remove_spans``. Null, empty
    and short texts have no windows and are unchanged. Identical rows count as one document, so they
    do not match each other.
    """
    spans = find_repeated_spans(docs, window, minimiser_words, _count_windows)
    return remove_spans(docs, spans, keep_first)
