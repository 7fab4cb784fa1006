"""Find licence notices with a trained paragraph classifier, and confirm them against templates."""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ownershift.llm.arrays import (
    Words,
    to_binary_array,
    byte_lengths,
    split_by_size,
    flatten_bytes,
    concat_ranges,
    rolling_hashes,
)
from ownershift.llm.documents import add_struct_fields, text_or_empty
from ownershift.llm.license_notices import (
    CITATIONS,
    HARD_NEGATIVES,
    NAMES,
    NOTICES,
    SPDX_TAG,
)
from ownershift.llm.logistic import fit_logistic, softmax

NO_LICENSE, UNKNOWN = "none", "unknown"
CLASSES = (NO_LICENSE, UNKNOWN, *NOTICES)

_FEATURE_BITS = 17
_HALF_WINDOW = 20
_EXAMPLES_PER_CLASS = 240
_BACKGROUND_CHARS = 400
_BLANK_LINE = r"\n\s*\n"

# Lowercases ASCII letters, maps digits to 0, and replaces all other ASCII bytes with a space.
_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z0\x80-\xff]", b" ", re.sub(rb"\d", b"0", bytes(range(256)).lower())),
    np.uint8,
)
_RESULT_TYPE = pa.struct(
    {
        "license": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "families": pa.list_(pa.string()),
    }
)


class _NGramHashes(NamedTuple):
    """Hashes of the unigram and bigram starting at each word in a batch of paragraphs."""

    words: np.ndarray
    pairs: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, paragraphs: pa.Array) -> _NGramHashes:
        data, offsets = flatten_bytes(paragraphs)
        normalized = pc.replace_substring(
            to_binary_array(_NORMALIZATION_TABLE.take(data), offsets),
            "licenc",
            "licens",
        )
        words = Words(normalized.view(pa.string()))
        hashes = words.hashes()
        bigrams = rolling_hashes(np.append(hashes, np.uint64(0)), 2)
        bigrams[words.bounds[words.bounds > 0] - 1] = 0
        return cls(hashes, bigrams, words.bounds)

    def slots(self) -> np.ndarray:
        return (np.stack([self.words, self.pairs]) >> (64 - _FEATURE_BITS)).astype(
            np.intp
        )

    def pair_set(self, start: int, end: int) -> frozenset[int]:
        return frozenset(self.pairs[start:end].tolist()) - {0}


def _build_bigram_sets(paragraphs: Sequence[str]) -> list[frozenset[int]]:
    ngrams = _NGramHashes.of(pa.array(paragraphs, pa.string()))
    return [ngrams.pair_set(start, end) for start, end in pairwise(ngrams.bounds)]


def _template_similarity(
    bigrams: frozenset[int], templates: Sequence[frozenset[int]]
) -> float:
    """Return the highest fraction of any template's bigrams contained in ``bigrams``."""
    return max(len(bigrams & template) / len(template) for template in templates)


def _find_bigram_positions(
    bigrams: Sequence[int], targets: frozenset[int]
) -> list[int]:
    """Locate the target bigrams, using the occurrence in the longest matching run for repeats."""
    runs = groupby(range(len(bigrams)), lambda pos: bigrams[pos] in targets)
    runs_by_length = sorted(
        (list(run) for is_target, run in runs if is_target), key=len
    )
    return list({bigrams[pos]: pos for run in runs_by_length for pos in run}.values())


def _get_notice_templates(family: str) -> list[str]:
    citations = [
        citation.format(name)
        for name in NAMES.get(family, ())
        for citation in CITATIONS
    ]
    return [*NOTICES[family], *citations]


class _Finding(NamedTuple):
    license: str
    probability: float
    similarity: float

    def weight(self) -> tuple:
        """Return a sort key. Named licences outrank proprietary notices, which often co-occur."""
        is_known = self.license != UNKNOWN
        is_grant = self.license != "proprietary"
        return is_known, is_grant, self.similarity, self.probability, self.license


@dataclass(frozen=True)
class LicenseModel:
    """Classifier weights for word unigrams and bigrams, plus the templates for each family."""

    weights: np.ndarray
    bias: np.ndarray
    templates: dict[str, list[frozenset[int]]]

    def _suspects(
        self, ngrams: _NGramHashes
    ) -> Iterator[tuple[int, np.ndarray, int, int]]:
        """Yield the paragraph index, class probabilities, start and end of each candidate window.

        Long paragraphs are scored in sliding windows with 50% overlap to avoid missing a notice.
        """
        half_window_counts = -(-np.diff(ngrams.bounds) // _HALF_WINDOW)
        paragraph_ids = np.repeat(
            np.arange(len(half_window_counts)), half_window_counts
        )
        window_indices = concat_ranges(
            np.zeros_like(half_window_counts), half_window_counts
        )
        starts = ngrams.bounds[paragraph_ids] + _HALF_WINDOW * window_indices
        ends = np.minimum(starts + 2 * _HALF_WINDOW, ngrams.bounds[paragraph_ids + 1])
        unigram_weights, bigram_weights = (
            self.weights.take(idx, axis=0) for idx in ngrams.slots()
        )
        logits = np.add.reduceat(unigram_weights + bigram_weights, starts)
        logits[:-1] += logits[1:] * (window_indices[1:] > 0)[:, None]
        probabilities = softmax(logits + self.bias)
        is_window = (window_indices == 0) | (ends - starts > _HALF_WINDOW)
        for i in np.flatnonzero(is_window & (probabilities[:, 0] < 0.5)):
            yield paragraph_ids[i], probabilities[i], starts[i], ends[i]

    def _is_outdone(self, family: str, bigrams: frozenset[int]) -> bool:
        """Check whether another family's template covers all matched bigrams and scores higher."""
        closest = max(
            self.templates[family],
            key=lambda template: _template_similarity(bigrams, [template]),
        )
        candidates = [
            t
            for name in NOTICES
            for t in self.templates[name]
            if bigrams & closest <= t
        ]
        return _template_similarity(bigrams, candidates) > _template_similarity(
            bigrams, [closest]
        )

    def _confirmed(
        self, paragraphs: pa.ListArray, min_probability: float, min_similarity: float
    ) -> Iterator[tuple[int, _Finding, list[int]]]:
        """Yield the text index, finding and matched bigram positions for each confirmed window."""
        text_indices = pc.list_parent_indices(paragraphs).to_numpy()
        ngrams = _NGramHashes.of(paragraphs.values)
        for paragraph_id, probabilities, start, end in self._suspects(ngrams):
            best_class, bigrams = 2 + int(probabilities[2:].argmax()), ngrams.pair_set(
                start, end
            )
            family = CLASSES[best_class]
            probability = float(probabilities[best_class])
            finding = _Finding(
                family,
                probability,
                _template_similarity(bigrams, self.templates[family]),
            )
            below_threshold = (
                probability < min_probability or finding.similarity < min_similarity
            )
            if below_threshold or self._is_outdone(family, bigrams):
                similarity = _template_similarity(bigrams, self.templates[UNKNOWN])
                finding = _Finding(UNKNOWN, 1 - float(probabilities[0]), similarity)
            if finding.similarity >= min_similarity:
                templates = self.templates[finding.license]
                matched = (
                    t
                    for t in templates
                    if _template_similarity(bigrams, [t]) >= min_similarity
                )
                targets, window_bigrams = (
                    frozenset().union(*matched),
                    ngrams.pairs[start:end].tolist(),
                )
                yield text_indices[paragraph_id], finding, [
                    start + pos
                    for pos in _find_bigram_positions(window_bigrams, targets)
                ]

    def findings(
        self, texts: pa.Array, min_probability: float, min_similarity: float
    ) -> list[dict[str, _Finding]]:
        """Return the best finding per licence family for each text.

        A notice truncated by a line break or window boundary can resemble one from a related
        family, so a finding is dropped if most of its matched bigrams overlap higher-similarity
        findings from other families.
        """
        confirmed = [
            window
            for split in (
                pc.split_pattern(texts, "\n"),
                pc.split_pattern_regex(texts, _BLANK_LINE),
            )
            for window in self._confirmed(split, min_probability, min_similarity)
        ]
        confirmed.sort(key=lambda window: -window[1].similarity)
        results: list[dict[str, _Finding]] = [{} for _ in range(len(texts))]
        best_by_position: dict[int, _Finding] = {}
        for text_index, finding, positions in confirmed:
            family, by_family = finding.license, results[text_index]
            if family != UNKNOWN:
                conflicts = (
                    f
                    for f in map(best_by_position.get, positions)
                    if f and f.license != family
                )
                if 2 * sum(f.similarity > finding.similarity for f in conflicts) > len(
                    positions
                ):
                    continue
                best_by_position |= {
                    pos: finding for pos in positions if pos not in best_by_position
                }
            by_family[family] = max(
                finding, by_family.get(family, finding), key=_Finding.weight
            )
        return results


def _sample_background(docs: DataFrame, max_paragraphs: int) -> list[str]:
    """Hash-sample up to ``max_paragraphs`` documents and collect a short excerpt from each."""
    text, rank = F.col("text"), F.xxhash64("text")
    fraction = min(1.0, 2 * max_paragraphs / max(docs.count(), 1))
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _BACKGROUND_CHARS, F.lit(1)))
        + 1
    )
    sampled = docs.where(
        F.isnotnull(text) & (F.pmod(rank, F.lit(2**40)) < fraction * 2**40)
    )
    excerpts = sampled.select(
        rank.alias("rank"), text.substr(start, F.lit(_BACKGROUND_CHARS))
    )
    return [row[1] for row in excerpts.distinct().orderBy("rank").take(max_paragraphs)]


def _generate_training_examples(background: Sequence[str]) -> Iterator[tuple[str, str]]:
    """Yield labelled paragraphs: negatives, and notices augmented with word dropout and filler."""
    rng = random.Random(0)
    negatives = [text.split() for text in (*background, *HARD_NEGATIVES)]

    def sample_filler(max_words: int) -> list[str]:
        return rng.choice(negatives)[: rng.randint(1, max_words)]

    def augment(notice: str) -> str:
        words = notice.split()
        if len(words) > 10 and rng.random() < 0.5:
            del words[rng.randrange(len(words))]
        prefix, suffix = (
            sample_filler(_HALF_WINDOW) if rng.random() < 0.4 else [] for _ in range(2)
        )
        return " ".join(prefix + words + suffix)

    for words in negatives:
        yield " ".join(words[: rng.randint(1, 2 * _HALF_WINDOW)]), NO_LICENSE
    notices_by_family = {
        family: [*_get_notice_templates(family), *NOTICES[family] * 2]
        for family in NOTICES
    }
    for _ in range(_EXAMPLES_PER_CLASS):
        yield augment(rng.choice(HARD_NEGATIVES)), NO_LICENSE
        for kind in ("License", "Public License", "Software License, Version 1.0"):
            synthetic_name = "".join(rng.choices("bdfgklmnprstaeiou", k=7))
            yield augment(
                rng.choice(CITATIONS).format(f"the {synthetic_name} {kind}")
            ), UNKNOWN
        yield augment(f"{SPDX_TAG} {synthetic_name}-1.0"), UNKNOWN
        for family, notices in notices_by_family.items():
            yield augment(rng.choice(notices)), family


def train_license_model(docs: DataFrame, max_paragraphs: int = 4000) -> LicenseModel:
    """Train the licence classifier on reference notices, using corpus excerpts as negatives.

    At most ``max_paragraphs`` short excerpts of ``docs`` are collected, and those that resemble a
    notice are excluded. The ``unknown`` class is trained on citations of synthetic licence names.
    """
    # Confirm a family only by its own notices and names, not by the generic citation wording.
    templates = {
        name: _build_bigram_sets([*NOTICES[name], *NAMES.get(name, ())])
        for name in NOTICES
    }
    generic_citations = [*(citation.format("") for citation in CITATIONS), SPDX_TAG]
    templates[UNKNOWN] = _build_bigram_sets(
        [*generic_citations, *chain.from_iterable(map(_get_notice_templates, NOTICES))]
    )
    excerpts = _sample_background(docs, max_paragraphs)
    notice_bigrams = frozenset().union(*templates[UNKNOWN])
    background = [
        excerpt
        for excerpt, bigrams in zip(excerpts, _build_bigram_sets(excerpts))
        if bigrams.isdisjoint(notice_bigrams)
        or _template_similarity(bigrams, templates[UNKNOWN]) < 0.5
    ]
    paragraphs, class_names = zip(*_generate_training_examples(background))
    ngrams = _NGramHashes.of(pa.array(paragraphs))
    feature_indices = ngrams.slots()
    bags = [
        feature_indices[:, start:end].ravel() for start, end in pairwise(ngrams.bounds)
    ]
    labels = np.array([CLASSES.index(name) for name in class_names])
    return LicenseModel(
        *fit_logistic(bags, labels, 2**_FEATURE_BITS, len(CLASSES)), templates
    )


def _summarize_findings(findings: dict[str, _Finding]) -> dict[str, Any]:
    if not findings:
        return {"license": NO_LICENSE, "families": []}
    best = max(findings.values(), key=_Finding.weight)
    return best._asdict() | {"families": sorted(findings.keys() - {UNKNOWN})}


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.6,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Classify every paragraph of every text, without a shuffle.

    Paragraphs are split on blank lines, so hard-wrapped notices match across line breaks. Each
    line is also classified separately, so that surrounding text cannot dilute its score.

    A paragraph is assigned to a family if its predicted probability is at least ``min_probability``
    and it contains at least a ``min_similarity`` fraction of the bigrams in one of the family's
    templates. Any other likely notice is labelled ``unknown`` if it meets the same similarity
    threshold for any template or generic citation.

    Adds the detected ``families``, plus the ``license``, ``probability`` and ``similarity`` of the
    best finding; ties resolve to the name that sorts last. Texts with no findings, including null
    and empty ones, get the licence ``none`` and null for both scores.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        chunks = (texts[rows] for rows in split_by_size(byte_lengths(texts)))
        results = (
            model.findings(chunk, min_probability, min_similarity) for chunk in chunks
        )
        return pa.array(
            [_summarize_findings(findings) for chunk in results for findings in chunk],
            _RESULT_TYPE,
        )

    return add_struct_fields(docs, scan(text_or_empty()))
