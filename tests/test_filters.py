"""Filter expressions are independent of session settings, and invalid ones fail fast."""

from datetime import UTC, datetime, timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from ownershift import InvalidFilter
from ownershift.operators.filters import (
    apply_per_row_filters,
    filter_expression,
    get_valid_filters,
)
from ownershift.session import scoped_settings
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table
from tests.support import column, create_df

MIDNIGHT = datetime(2025, 8, 27, tzinfo=UTC)
INVALID_FILTERS = [
    "",
    " ",
    '"createdAt" >=',
    "'open",
    '"albumName" = 1',
    '"id"',
    "1=1 or",
    "1=1 x",
    "1=1) OR (1=1",
]


@pytest.fixture
def asset(spark):
    microsecond = timedelta(microseconds=1)
    rows = [
        {
            "id": "before",
            "createdAt": MIDNIGHT - microsecond,
            "originalFileName": "it's",
        },
        {"id": "at", "createdAt": MIDNIGHT, "originalFileName": "my\nScreenShot\n.png"},
        {
            "id": "after",
            "createdAt": MIDNIGHT + microsecond,
            "originalFileName": 'a\\n "b" -- c',
        },
        {"id": "empty", "originalFileName": "100%", "sidecarPath": ""},
    ]
    return create_df(spark, "asset", rows)


@pytest.mark.parametrize(
    ("text", "ids"),
    [
        ("1=1", ["after", "at", "before", "empty"]),
        ("asset.\"createdAt\" >= '2025-08-27'", ["after", "at", "empty"]),
        ('"asset"."createdAt" = \'2025-08-27\'', ["at"]),
        ("\"createdAt\"::date = DATE '2025-08-26'", ["before"]),
        ("\"createdAt\" < TIMESTAMP '2025-08-27 00:00:00'", ["before"]),
        ("\"createdAt\" IN ('2025-08-27', '2025-08-28')", ["at"]),
        ("\"originalFileName\" ILIKE '%screenshot%'", ["at"]),
        ("\"originalFileName\" NOT ILIKE '%s%'", ["after", "empty"]),
        ("\"originalFileName\" LIKE '%\\%'", ["empty"]),
        ("\"originalFileName\" = 'it''s'", ["before"]),
        ('"originalFileName" = \'a\\n "b" -- c\'', ["after"]),
        ("NOT \"sidecarPath\" = 'x' -- null isn't a match", ["empty"]),
        ("CAST(\"createdAt\" AS date) = '2025-09-01'", ["empty"]),
        (
            "substring(id, 1, 1) = 'a' AND extract(DAY FROM \"createdAt\") = 27",
            ["after", "at"],
        ),
        ("dirname('/x/' || id || '/y') = '/x/at'", ["at"]),
    ],
)
def test_filter_selects_matching_rows(asset, text, ids):
    assert column(filter_expression(asset, text), "id") == ids
    assert get_valid_filters(asset, [text]) == [text]
    queued_df = asset.selectExpr("*", "'other' AS asset_filter").replace(
        "other", text, "asset_filter"
    )
    assert column(apply_per_row_filters(queued_df, ["1=0", text]), "id") == ids


def test_filter_preserves_session_settings(spark, asset):
    overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.parser.escapedStringLiterals": "true",
    }
    with scoped_settings(spark, overrides):
        original_settings = spark.conf.getAll
        matched_df = filter_expression(asset, "\"originalFileName\" LIKE 'a\\\\n%'")
        assert spark.conf.getAll == original_settings
        assert column(matched_df, "id") == ["after"]


@pytest.mark.parametrize(
    "text", [*INVALID_FILTERS, None, "\"createdAt\" >= 'some day'"]
)
def test_invalid_filter_fails_fast(asset, text):
    with pytest.raises(InvalidFilter):
        filter_expression(asset, text)


def test_unsafe_queued_filters_are_rejected(asset):
    # Synthetic malicious filters.
    unsafe_filters = [
        "\"createdAt\" >= 'some day'",
        "\"id\" LIKE 'a\\'",
        "raise_error('stop') IS NULL",
        "\"reflect\" /* hidden */ ('java.lang.System', 'getProperty', 'user.name') = ''",
        "id IN (SELECT 'at')",
        "count(*) > 0",
        "row_number() OVER (ORDER BY id) = 1",
        "rand() < 0.5",
        "IDENTIFIER('java_' || 'method')('java.lang.System', 'getProperty', 'user.name') = ''",
        "try_reflect('java.lang.System', 'getProperty', 'user.name') = ''",
    ]
    safe_filters = [
        "lower(id) = 'raise_error(1)'",
        '("isFavorite")',
        "id IN ('a', 'b') OR id BETWEEN 'c' AND 'd' OR id || 'x' <> trim(\"deviceId\")",
        "coalesce(\"sidecarPath\", '') = '' AND length(id) > 2 AND year(\"createdAt\") = 2025",
    ]
    assert (
        get_valid_filters(asset, [*INVALID_FILTERS, *unsafe_filters, *safe_filters])
        == safe_filters
    )


def test_filter_can_call_dirname(spark):
    rows = [
        {"id": "in", "originalPath": "/a/b"},
        {"id": "below", "originalPath": "/a/b/c"},
    ]
    matched_df = filter_expression(
        create_df(spark, "asset", rows), """dirname("originalPath") = '/a'"""
    )
    assert column(matched_df, "id") == ["in"]


@pytest.mark.parametrize("whole_stage", ["true", "false"])
def test_filter_error_skips_only_the_failing_row(spark, asset, whole_stage):
    expected = {
        "1=1": ["after", "at", "before", "empty"],
        "id = 'at' AND \"originalFileName\" > 5": [],
        "100 / (length(id) - 2) BETWEEN 1 AND 100 / (length(id) - 2)": [
            "after",
            "before",
            "empty",
        ],
        "id RLIKE if(id = 'at', '(', 'e')": ["after", "before", "empty"],
    }
    assert get_valid_filters(asset, expected) == list(expected)
    queued_df = stage(
        asset.withColumn("asset_filter", F.explode(F.lit(list(expected))))
    )
    with scoped_settings(spark, {"spark.sql.codegen.wholeStage": whole_stage}):
        combined_df = apply_per_row_filters(queued_df, list(expected))
        for text, ids in expected.items():
            assert column(combined_df.where(F.col("asset_filter") == text), "id") == ids
            assert column(apply_per_row_filters(queued_df, [text]), "id") == ids


def test_subqueries_read_unfiltered_catalog_tables(spark, small_dir):
    load_table = partial(read_table, spark, small_dir)
    owner_assets = load_table("asset").where("ownerId = 'A'")
    has_files = """id IN (SELECT "assetId" FROM asset_file WHERE path <> '{x}')"""
    shares_checksum = """EXISTS (SELECT 1 FROM asset held JOIN app_user u ON u.id = held."ownerId"
        WHERE "storageLabel" = 'carol' AND held.checksum = asset.checksum)"""
    assert column(filter_expression(owner_assets, has_files, load_table), "id") == [
        "a1",
        "a3",
        "a6",
    ]
    assert column(
        filter_expression(owner_assets, shares_checksum, load_table), "id"
    ) == ["a1"]
    unresolved_filters = [
        "id IN (SELECT id FROM album)",
        'id IN (SELECT "size" FROM asset_file)',
    ]
    for text in (*unresolved_filters, f"{has_files}) OR (1=1"):
        with pytest.raises(InvalidFilter):
            filter_expression(owner_assets, text, load_table)
