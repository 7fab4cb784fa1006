"""Quality rules with adaptive thresholds per language and source, using only Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.skew import lookup_join
from ownershift.llm import ddsketch
from ownershift.llm.documents import WHITE_SPACE, text_or_empty, split_words
from ownershift.sources.scratch import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


class Rule(NamedTuple):
    """Limits the ratio of two counts to the typical range for a document's peer group.

    ``min_spread`` is a floor on the interquartile range (IQR). It applies when the quartiles are
    nearly equal, as for a signal that is zero in most documents.
    """

    name: str
    count: str
    per: str
    min_spread: float
    has_lower_limit: bool = False

    def signal(self) -> Column:
        return F.try_divide(self.count, self.per)


RULES = (
    Rule("word_length", "word_chars", "n_words", 0.4, has_lower_limit=True),
    Rule("symbols", "n_symbols", "n_words", 0.03),
    Rule("capitals", "n_capitals", "word_chars", 0.05),
    Rule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def _count_repeated_words(trigrams: Column) -> Column:
    """Count the words covered by a duplicate trigram. ``trigrams`` must be sorted."""

    def equals_next(index: Column) -> Column:
        left = trigrams[index]
        right = F.get(trigrams, index + 1)
        return (
            (left["c"] == right["c"])
            & (left["b"] == right["b"])
            & (left["a"] == right["a"])
        )

    def get_covered_positions(index: Column) -> Column:
        starts = trigrams[index]["at"], trigrams[index + 1]["at"]
        return F.array(*(start + offset for start in starts for offset in range(3)))

    duplicate_indices = F.filter(
        F.sequence(F.lit(0), F.size(trigrams) - 1), equals_next
    )
    return F.size(
        F.array_distinct(
            F.flatten(F.transform(duplicate_indices, get_covered_positions))
        )
    )


def compute_text_counts(docs: DataFrame) -> DataFrame:
    """Count words, symbols, capitals, lines and repeats in each text, without a shuffle.

    ``base_failed`` marks a text that is too short or too repetitive for any language or source.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    non_blank_pattern = f"[^{WHITE_SPACE}]"
    tokenized = docs.select(
        "doc_id", "lang", "source", text_or_empty().alias("text")
    ).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(non_blank_pattern)
            ),
        }
    )
    # Trigrams that extend past the last word contain a null, so they never compare equal.
    trigrams = F.arrays_zip(
        words.alias("a"),
        F.slice(words, 2, F.size(words)).alias("b"),
        F.slice(words, 3, F.size(words)).alias("c"),
        F.sequence(F.lit(0), F.size(words)).alias("at"),
    )
    count_exprs = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(F.col("trigrams")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
    }
    counts = tokenized.withColumn("trigrams", F.sort_array(trigrams)).select(
        "doc_id",
        "lang",
        "source",
        *(expr.cast("long").alias(name) for name, expr in count_exprs.items()),
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _group() -> Column:
    """Combine language and source into a single null-safe join key."""
    return F.struct("lang", "source").alias("group")


def _build_sketches(
    counts: DataFrame, rules: Sequence[Rule], relative_error: float
) -> DataFrame:
    """Build a DDSketch per ``rule`` for each group (``level`` 0), language (1) and the corpus (2)."""
    entries = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            ddsketch.bucket_index(rule.signal(), relative_error),
        )
        for rule in rules
    )
    signals = counts.select(
        "lang", "source", "base_failed", F.inline(F.array(*entries))
    )
    key = ["rule", "bucket", "lang", "source"]
    group_sketches = signals.groupBy(key).agg(
        F.count_if(~F.col("base_failed")).alias("n")
    )
    level = (F.grouping("lang") + F.grouping("source")).alias("level")
    return group_sketches.groupingSets([key, key[:3], key[:2]], *key).agg(
        level, F.sum("n").alias("n")
    )


def compute_adaptive_limits(
    counts: DataFrame,
    rules: Sequence[Rule],
    iqr_multiplier: float,
    min_peers: int,
    relative_error: float,
) -> DataFrame:
    """Compute the ``limits`` of every rule for each ``group`` of language and source.

    Each task sketches the signals of its documents that pass the base rules. Only the sketches are
    shuffled and merged, so a huge source costs no more than a small one. The limits are Tukey
    fences, ``iqr_multiplier`` times the IQR beyond the quartiles. Unlike a fixed quantile cutoff,
    they drop nothing from a group without outliers. A group with fewer than ``min_peers`` documents
    falls back to the limits of its language or, if that is also too small, of the whole corpus.
    Quartiles are accurate to within ``relative_error``.
    """
    group_cols = ["level", "lang", "source"]
    sketches = _build_sketches(counts, rules, relative_error)
    quartiles = ddsketch.estimate_quantiles(
        sketches, [*group_cols, "rule"], relative_error, low=0.25, high=0.75
    )

    def compute_tukey_fences(rule: Rule) -> Column:
        matches_rule = F.col("rule") == rule.name
        q1, q3 = (F.max(F.when(matches_rule, F.col(name))) for name in ("low", "high"))
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.min_spread))
        lower_limit = q1 - margin if rule.has_lower_limit else F.lit(0.0)
        return F.struct(lower_limit.alias("low"), (q3 + margin).alias("high")).alias(
            rule.name
        )

    is_usable = (F.max("total") >= min_peers) | (F.col("level") == 2)
    limits = F.when(is_usable, F.struct(*map(compute_tukey_fences, rules))).alias(
        "limits"
    )
    levels = quartiles.groupBy(group_cols).agg(limits)
    levels = stage(
        levels.select("level", _group(), F.struct("lang").alias("language"), "limits")
    )
    groups, languages, corpus = (
        levels.where(F.col("level") == level) for level in range(3)
    )
    language_limits = languages.select("language", F.col("limits").alias("of_language"))
    resolved_limits = F.coalesce(
        "limits", "of_language", corpus.select("limits").scalar()
    )
    return lookup_join(groups, language_limits, "language").select(
        "group", resolved_limits.alias("limits")
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    iqr_multiplier: float = 3.0,
    min_peers: int = 50,
    relative_error: float = 0.005,
) -> DataFrame:
    """Return the counts, ``base_failed``, ``kept`` and ``broken_rules`` for each row of ``docs``.

    ``docs`` must also have ``lang`` and ``source`` columns, where null forms its own group. A null
    or empty text has no words and fails the base rules. Limits are inclusive. Duplicate rows each
    count towards the limits and get the same result. Other columns are not returned.
    See ``compute_adaptive_limits`` for the parameters.
    """
    counts = stage(compute_text_counts(docs))
    limits = stage(
        compute_adaptive_limits(
            counts, rules, iqr_multiplier, min_peers, relative_error
        )
    )

    def label_violation(rule: Rule) -> Column:
        limit = F.col("limits")[rule.name]
        return F.when(~rule.signal().between(limit["low"], limit["high"]), rule.name)

    violations = F.array_compact(F.array(*map(label_violation, rules)))
    return lookup_join(counts.select("*", _group()), limits, "group").select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        (~F.col("base_failed") & (F.size(violations) == 0)).alias("kept"),
        violations.alias("broken_rules"),
    )
