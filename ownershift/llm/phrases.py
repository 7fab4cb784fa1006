"""Exact search for short phrases in texts, on word boundaries."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

# Matches a run of word characters or a single non-word character.
_TOKEN = re.compile(r"\w+|\W")


class PhraseIndex:
    """An index of normalised, non-empty phrases, keyed by token sequence."""

    gap = 0

    def __init__(self, phrases: Sequence[str]):
        self._numbers = defaultdict(list)
        self._sizes = defaultdict(set)
        for phrase_idx, phrase in enumerate(phrases):
            tokens = tuple(_TOKEN.findall(phrase))
            self._numbers[tokens].append(phrase_idx)
            self._sizes[tokens[0]].add(len(tokens))

    def search(
        self, texts: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches as arrays of text indices, phrase indices and edit distances (always 0)."""
        for text_idx, text in enumerate(texts):
            tokens = _TOKEN.findall(text)
            matches = {
                phrase
                for start, token in enumerate(tokens)
                for size in self._sizes.get(token, ())
                if (phrase := tuple(tokens[start : start + size])) in self._numbers
            }
            if matches:
                phrase_indices = np.array(
                    [idx for phrase in matches for idx in self._numbers[phrase]]
                )
                yield np.full_like(
                    phrase_indices, text_idx
                ), phrase_indices, np.zeros_like(phrase_indices)
