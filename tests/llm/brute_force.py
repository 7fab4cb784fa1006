"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(sequence, length):
    return [tuple(sequence[i : i + length]) for i in range(len(sequence) - length + 1)]


def compute_text_stats(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = ngrams(tokens, 3)
    counts = Counter(trigrams)
    repeated = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(map((text or "").count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(tokens) < 50 or 100 * len(repeated) > 50 * len(tokens),
    }


def simhash(text):
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = ngrams(tokens, 3) or ([tokens] if tokens else [])
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum(
        1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=2):
    """Map each id in ``{id: fingerprint}`` to the smallest id in its connected component."""
    labels = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            current = fingerprints[stack.pop()]
            for doc_id, bits in fingerprints.items():
                if (
                    doc_id not in labels
                    and ((bits ^ current) % 2**64).bit_count() <= max_distance
                ):
                    labels[doc_id] = root
                    stack.append(doc_id)
    return labels


def repeats(texts, length, keep_first):
    """Map each id to its count of words in repeated n-grams and its words after deduplication."""
    occurrences = defaultdict(list)
    for doc_id in sorted(texts):
        for start, ngram in enumerate(ngrams(words(texts[doc_id]), length)):
            occurrences[" ".join(ngram)].append((doc_id, start))
    repeated = defaultdict(set)
    removed = defaultdict(set)
    for positions in (
        positions for positions in occurrences.values() if len(positions) > 1
    ):
        for index, (doc_id, start) in enumerate(positions):
            repeated[doc_id].update(range(start, start + length))
            if index or not keep_first:
                removed[doc_id].update(range(start, start + length))
    return {
        doc_id: (
            len(repeated[doc_id]),
            [word for i, word in enumerate(words(text)) if i not in removed[doc_id]],
        )
        for doc_id, text in texts.items()
    }


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text``.

    Evaluates the full dynamic programming table.
    """
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in passage:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def subpassage_edit_distances(passage, text, min_length):
    """Yield the length and ``substring_edit_distance`` of each substring of ``passage``.

    Substrings shorter than ``min_length`` characters are skipped.
    """
    code_points = np.array([ord(char) for char in text], int)
    offsets = np.arange(len(text) + 1)
    for start in range(len(passage) - min_length + 1):
        row = np.zeros(len(text) + 1, int)
        for length, char in enumerate(passage[start:], 1):
            row = np.append(
                row[0] + 1,
                np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char))),
            )
            row = np.minimum.accumulate(row - offsets) + offsets
            if length >= min_length:
                yield length, int(row.min())
