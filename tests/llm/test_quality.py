"""Tests that text counts are exact and quality thresholds adapt to each language and source."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ownershift.llm import ddsketch, queries
from ownershift.llm.quality import evaluate_quality, compute_text_counts
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag, collect_as_dict, get_physical_plan, read_stored_rows


def test_text_counts_match_hand_computed_values(spark):
    text = "a b c #|\n \na b c\n \na b c\r\na b c"
    counts = compute_text_counts(documents(spark, [(1, text)])).first()
    actual = counts.n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines
    assert actual == (13, 14, 2, 1) and counts.n_repeat_words == 12


def test_edge_case_text_counts_match_brute_force(spark):
    expected = [
        {"doc_id": row[0]} | brute_force.compute_text_stats(row[1])
        for row in EDGE_CASE_ROWS
    ]
    quality_df = evaluate_quality(create_edge_case_documents(spark))
    assert bag(quality_df.drop("kept", "broken_rules")) == bag(expected)
    assert quality_df.where("kept IS NULL OR kept AND base_failed").isEmpty()


def test_base_rules_at_boundary_values(spark):
    def make_text(num_unique, num_repeated):
        return " ".join([*(f"w{n}" for n in range(num_unique)), *["r"] * num_repeated])

    rows = [
        (1, make_text(49, 0)),
        (2, make_text(50, 0)),
        (3, make_text(30, 30)),
        (4, make_text(30, 31)),
    ]
    failed = collect_as_dict(
        compute_text_counts(documents(spark, rows)), "doc_id", "base_failed"
    )
    assert failed == {1: True, 2: False, 3: False, 4: True}


def test_ddsketch_quantiles_are_within_relative_error(spark):
    buckets_df = spark.range(10_000).select(ddsketch.bucket_index(F.pow("id", 3), 0.01))
    sketch_df = buckets_df.groupBy(F.lit("key").alias("k"), "bucket").agg(
        F.count("*").alias("n")
    )
    quantiles = ddsketch.estimate_quantiles(
        sketch_df, ["k"], 0.01, least=0, low=0.25, most=1
    ).first()
    assert quantiles[1:] == pytest.approx((10_000, 0, 2499**3, 9999**3), rel=0.01)


def test_outlier_thresholds_are_source_specific(spark):
    def make_table_text(seed):
        return generate_text(seed, 80).replace(" ", "| ")

    rows = [(n, generate_text(n, 80), "en", "news") for n in range(100)]
    rows += [(n, make_table_text(n), "en", None) for n in range(100, 120)]
    rows += [
        (200, make_table_text(200), "en", "news"),
        (201, make_table_text(201), "en", "rare"),
    ]
    rows += [
        (202, make_table_text(202), "rare", "rare"),
        (203, generate_text(203, 80), None, "rare"),
    ]
    quality_df = evaluate_quality(documents(spark, rows), min_peers=20)
    dropped = collect_as_dict(quality_df.where("NOT kept"), "doc_id", "broken_rules")
    assert dropped == dict.fromkeys([200, 201, 202], ["symbols"])


def test_quality_filter_agrees_with_labels_when_hot_keys_are_salted(
    spark, sample_dir, as_if_huge
):
    quality_df = queries.quality_rules(spark, sample_dir)
    passed_by_doc = collect_as_dict(quality_df.where("n_words >= 50"), "doc_id", "kept")
    labels = (
        row
        for row in read_stored_rows(sample_dir, "labels")
        if row["doc_id"] in passed_by_doc
    )
    confusion_matrix = Counter(
        (row["quality"], passed_by_doc[row["doc_id"]]) for row in labels
    )
    assert confusion_matrix[1, False] < 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.05 * confusion_matrix[0, False]


def test_text_counts_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(compute_text_counts(documents(spark, [(1, "a")])))
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
