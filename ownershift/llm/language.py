"""Hierarchical language identification: predict the family, then the language within it."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ownershift.distributed.ordering import top_k_per_group
from ownershift.errors import InvalidArgument
from ownershift.llm.arrays import GOLDEN_RATIO_64
from ownershift.llm.documents import add_struct_fields, text_or_empty
from ownershift.llm.svm import OneVersusOne, OneVersusRest, SparseVector
from ownershift.sources.scratch import stage

UNDETERMINED = "und"

# ISO 639-1 codes of easily confused languages. Each unlisted language forms its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 15
_MAX_NGRAM_LENGTH = 4
_MAX_EXCERPT_WORDS = 12
_SCORE_PER_MARGIN = 4.0
_LETTER_TRANSLATION_TABLE = bytes(
    b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
_EXAMPLES_SCHEMA = "lang string, slots array<short>, values array<float>"


def _extract_features(text: str) -> SparseVector:
    """Return L2-normalized, log-scaled counts of hashed byte 1- to 4-grams of a text's letters."""
    words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    data = ngrams = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8).astype(
        np.uint32
    )
    all_ngrams = [ngrams]
    for length in range(1, _MAX_NGRAM_LENGTH):
        all_ngrams.append(ngrams := ngrams[:-1] << 8 | data[length:])
    hashes = np.concatenate(all_ngrams) * np.uint32(GOLDEN_RATIO_64 >> 32) >> (
        32 - _FEATURE_BITS
    )
    indices, counts = np.unique(hashes, return_counts=True)
    values = np.log(counts, dtype=np.float32) + 1
    return indices, values / np.sqrt(values @ values)


@dataclass(frozen=True)
class LanguageModel:
    """Hierarchical SVM model with a family classifier and one language classifier per family."""

    families: OneVersusRest
    languages: dict[str, OneVersusOne]

    def predict(self, text: str) -> tuple[str, float]:
        """Return the language and a score from 0 to 1 based on the smaller of the two margins."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        vector = _extract_features(text)
        family, family_margin = self.families.predict(vector)
        language, margin = self.languages[family].predict(vector)
        return language, 1 - math.exp(
            -_SCORE_PER_MARGIN * max(min(family_margin, margin), 0)
        )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Extract features from each text and an excerpt of it, so training covers short texts too."""
    for batch in batches:
        vectors = []
        for value in batch["text"]:
            text = value.as_py().decode(errors="replace")
            words = text.split()
            excerpt = words[len(words) // 2 :][: 1 + len(text) % _MAX_EXCERPT_WORDS]
            vectors += [_extract_features(text), _extract_features(" ".join(excerpt))]
        columns = {
            "lang": batch["lang"].take(np.arange(len(vectors)) // 2),
            "slots": pa.array(
                [idx.astype(np.int16) for idx, _ in vectors], pa.list_(pa.int16())
            ),
            "values": pa.array(
                [values for _, values in vectors], pa.list_(pa.float32())
            ),
        }
        yield pa.record_batch(columns)


def _balanced_sample(labelled_docs: DataFrame, max_documents: int) -> DataFrame:
    """Hash-sample up to ``max_documents`` distinct ``(lang, text)``, with equal language quotas."""
    valid_docs = labelled_docs.where(
        F.isnotnull("lang") & F.col("text").rlike(r"\p{L}")
    )
    ranked = valid_docs.select(
        "lang", F.xxhash64("text").alias("rank"), F.col("text").cast("binary")
    )
    ranks = stage(ranked.select("lang", "rank").distinct())
    language_counts = stage(ranks.groupBy("lang").count())
    num_languages = language_counts.count()
    if num_languages > max_documents:
        raise InvalidArgument(
            f"{max_documents} documents cannot teach {num_languages} languages"
        )
    quota = max_documents // max(num_languages, 1)
    # Downsample each language to a few times its quota first, to avoid hot keys.
    is_candidate = F.col("rank") / 2.0**64 + 0.5 <= (2 * quota + 100) / F.col("count")
    candidates = ranks.join(F.broadcast(language_counts), "lang").where(is_candidate)
    sampled_keys = top_k_per_group(candidates, ["lang"], ["rank"], quota)
    return ranked.join(
        F.broadcast(sampled_keys), ["lang", "rank"], "left_semi"
    ).distinct()


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 2000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` of at most ``max_documents`` rows.

    Features are extracted on the executors, and only the bounded-size vectors are collected. Rows
    with a null language or no letters are ignored, and duplicates count once. With no usable rows,
    the model predicts every text as undetermined.
    """
    examples = _balanced_sample(labelled_docs, max_documents).mapInArrow(
        _build_training_examples, _EXAMPLES_SCHEMA
    )
    table = (
        examples.withColumn("order", F.xxhash64(*examples.columns))
        .toArrow()
        .sort_by("order")
    )
    indices, values = (table[name].combine_chunks() for name in ("slots", "values"))
    flat_indices = indices.values.to_numpy()
    flat_values = values.values.to_numpy()
    vectors = [
        (flat_indices[a:b], flat_values[a:b])
        for a, b in pairwise(indices.offsets.to_pylist())
    ]
    languages = table["lang"].to_pylist()
    family_by_lang = {
        language: family for family, members in families.items() for language in members
    }
    family_labels = [family_by_lang.get(language, language) for language in languages]

    def fit_language_classifier(family: str) -> OneVersusOne:
        rows = [i for i, label in enumerate(family_labels) if label == family]
        language_labels = [languages[i] for i in rows]
        return OneVersusOne.fit(
            [vectors[i] for i in rows], language_labels, 2**_FEATURE_BITS
        )

    family_svm = OneVersusRest.fit(vectors, family_labels, 2**_FEATURE_BITS)
    return LanguageModel(
        family_svm,
        {family: fit_language_classifier(family) for family in family_svm.classes},
    )


def _predict_language(model: LanguageModel) -> Column:
    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def predict(texts: pa.Array) -> pa.Array:
        decoded = (text.as_py().decode(errors="replace") for text in texts)
        return pa.array(list(map(model.predict, decoded)), _PREDICTION_TYPE)

    return predict(text_or_empty().cast("binary"))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score``, based only on each row's full text, without a shuffle.

    Null texts and texts with no letters get ``und`` with score 0. Ties resolve to the name that
    sorts first.
    """
    return add_struct_fields(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep rows for which ``identify_languages`` detects a language with at least ``min_score``."""
    prediction = _predict_language(model)
    is_determined = prediction["lang_pred"] != UNDETERMINED
    return docs.where(is_determined & (prediction["score"] >= min_score))
