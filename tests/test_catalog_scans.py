"""Test that jobs avoid redundant catalog scans. All data is synthetic."""

import re

from ownershift import Workspace
from ownershift.operators import bulk
from ownershift.operators.manifest import get_asset_paths
from ownershift.operators.selection import join_child_paths, join_children
from ownershift.plans.steps import update_table
from ownershift.queries.migrations import migrate_resume
from ownershift.queries.migrations_sql import MIGRATE_RESUME
from ownershift.schemas import ASSET_PATH_COLUMNS, CATALOG_TABLES, WORK_TABLES
from ownershift.session import scoped_settings
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table, table_path
from tests.support import LARGE_TABLE_SETTINGS, bag, get_physical_plan, run_sql


def family(spark):
    """Return derived files and some of their parents, with a skewed key, nulls and duplicate IDs."""
    files_df = spark.range(2000, numPartitions=2).selectExpr(
        "string(id % 1990) AS id",
        "nullif(md5(string(if(id % 5 = 0, 0, id))), md5('7')) AS assetId",
        "if(id = 3, '', nullif(concat('/data/thumbs/A/', id), '/data/thumbs/A/4')) AS path",
    )
    parents_df = spark.range(300, numPartitions=1).selectExpr(
        "nullif(md5(string(id % 298)), md5('7')) AS asset_id", "id AS request_id"
    )
    return stage(files_df), stage(parents_df)


def test_update_by_id_skips_hot_key_sampling(spark, as_if_huge, sampled):
    target_df = spark.range(4, numPartitions=2).selectExpr(
        "nullif(id % 3, 2) AS id", "'old' AS value"
    )
    updates_df = stage(
        target_df.where("id = 0 OR id IS NULL")
        .distinct()
        .selectExpr("id", "'new' AS value")
    )
    with Workspace.new(spark).change() as draft:
        draft.replace("numbers", target_df)
        update_table(draft, "numbers", updates_df)
    expected = [(0, "new"), (0, "new"), (1, "old"), (None, "old")]
    assert sorted(map(tuple, draft.read("numbers").collect()), key=str) == expected
    assert not sampled


def test_bulk_plan_scans_derived_files_once(spark, sampled):
    files_df, parents_df = family(spark)
    account_exprs = (
        "'A' AS src_id",
        "'a' AS src_label",
        "'B' AS dest_id",
        "'b' AS dest_label",
    )
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        bulk.file_ledger(
            parents_df.selectExpr("asset_id AS id", "request_id", *account_exprs),
            files_df,
        )
    assert sampled and not any(
        files_df.inputFiles()[0] in inputs for _, inputs in sampled
    )


def test_staged_child_join_preserves_edge_cases_and_salts_hot_key(spark):
    files_df, parents_df = family(spark)
    expected = bag(join_children(files_df, parents_df, "request_id"))
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        children_df = join_child_paths(files_df, parents_df, "request_id")
        assert bag(children_df) == expected and "_salt" in get_physical_plan(
            children_df
        )
        assert join_child_paths(files_df, parents_df.where("request_id < 0")).isEmpty()


def test_resumed_migration_does_not_sample_catalog_tables(
    spark, sample_dir, tmp_path, sampled
):
    for name in (*CATALOG_TABLES, *WORK_TABLES):
        df = read_table(spark, sample_dir, name)
        df.write.option("maxRecordsPerFile", 2000).parquet(
            table_path(str(tmp_path), name)
        )
    with scoped_settings(
        spark, LARGE_TABLE_SETTINGS | {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ):
        paths = bag(migrate_resume(spark, str(tmp_path)))
    assert paths == bag(run_sql(sample_dir, MIGRATE_RESUME))
    assert [keys for keys, _ in sampled].count(["assetId"]) == 2
    assert not [
        keys for keys, inputs in sampled if re.search("/asset(_file)?[.-]", inputs)
    ]


def test_staging_edge_case_children_preserves_asset_paths(spark):
    files_df, parents_df = family(spark)
    assets_df = parents_df.selectExpr(
        "asset_id AS id", *(f"'' AS {name}" for name in ASSET_PATH_COLUMNS)
    )
    children_df = files_df.join(
        assets_df.selectExpr("id AS assetId"), "assetId", "semi"
    ).where("path != ''")
    expected_df = children_df.selectExpr(
        "'thumb' AS kind", "id AS row_id", "path", "assetId AS asset_id"
    )
    with scoped_settings(spark, LARGE_TABLE_SETTINGS):
        assert bag(get_asset_paths(assets_df, files_df)) == bag(expected_df)


def test_children_are_not_staged_when_no_prefilter_applies(spark, as_if_huge):
    files_df, parents_df = family(spark)
    assert set(files_df.inputFiles()) <= set(
        join_child_paths(files_df, parents_df).inputFiles()
    )
