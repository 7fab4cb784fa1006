"""Media roots, duplicate keys, huge batch sizes, and catalogs that are used where they lie."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ownershift import (
    ApplyRefused,
    InvalidArgument,
    Migration,
    MigrationJob,
    Workspace,
    migrate_media_roots,
    move_files,
)
from ownershift.schemas import CATALOG_TABLES
from tests.small_catalog import ALICE, CAROL, TABLES, alice_to_bob, asset
from tests.support import (
    column,
    create_media_files,
    create_df,
    collect_as_dict,
    read_tree_contents,
    write_tables,
)


def migrate_and_read_assets(workspace, migration):
    MigrationJob(workspace, migration).plan()
    MigrationJob.from_saved(workspace).apply()
    return workspace.read("asset")


def test_arguments_round_trip_through_saved_state(spark, small_dir):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    migration = replace(
        alice_to_bob(3 * 10**9), media_root="/data2", duplicate_key=("type", "id")
    )
    MigrationJob(workspace, migration).plan()
    assert (
        MigrationJob.from_saved(Workspace(spark, workspace.root)).migration == migration
    )


def test_custom_media_root_applies_to_path_rewrites_and_moves(spark, tmp_path):
    assets = [asset("old", "/srv/old/upload/A/1"), asset("new", "/data/upload/A/2")]
    data_dir = write_tables(tmp_path / "tables", TABLES | {"asset": assets})
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    result_df = migrate_and_read_assets(
        workspace, replace(alice_to_bob(), media_root="/srv/old")
    )
    assert column(result_df, "originalPath") == [
        "/data/upload/A/2",
        "/srv/old/upload/B/1",
    ]
    move_files(workspace, create_media_files(tmp_path / "media", ["/data/upload/A/1"]))
    assert list(read_tree_contents(tmp_path / "media")) == ["/data/upload/B/1"]


def test_duplicate_key_is_configurable(spark, small_dir):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    with pytest.raises(InvalidArgument, match="duplicate key"):
        MigrationJob(workspace, Migration(ALICE, CAROL, duplicate_key=("album",)))
    with pytest.raises(ApplyRefused, match="duplicate: 2"):
        migrate_and_read_assets(
            workspace, Migration(ALICE, CAROL, duplicate_key=("type", "fileCreatedAt"))
        )
    null_key_migration = Migration(ALICE, CAROL, duplicate_key=("checksum", "stackId"))
    carol_assets = migrate_and_read_assets(workspace, null_key_migration).where(
        "ownerId = 'C'"
    )
    assert column(carol_assets, "id") == ["a1", "a2", "a8"]


@pytest.mark.parametrize(
    ("key", "duplicates"),
    [
        (("checksum", "stackId"), []),
        (("type", "fileCreatedAt"), ["a1", "a2", "a3", "a4", "a5"]),
    ],
)
def test_plan_skips_exactly_the_duplicates_that_would_block_apply(
    spark, small_dir, key, duplicates
):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    job = MigrationJob(workspace, Migration(ALICE, CAROL, duplicate_key=key))
    job.plan_with_skips()
    skipped = workspace.read("skipped_asset").where("skip_reason = 'duplicate'")
    assert column(skipped, "asset_id") == duplicates
    job.apply()


def test_refused_media_root_is_unchanged_and_next_root_migrates(spark, small_dir):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    planned = migrate_media_roots(
        workspace, Migration(ALICE, CAROL), ["/data", "/data2"]
    )
    assert collect_as_dict(planned, "asset_id", "held") == {"a1": 1, "a2": 0, "a7": 0}
    assert collect_as_dict(workspace.read("root_clash"), "asset_id", "existing_id") == {
        "a1": "a8"
    }
    assert collect_as_dict(workspace.read("root_move"), "row_id", "media_root") == {
        "a7": "/data2"
    }
    assert column(workspace.read("asset").where("ownerId = 'C'"), "id") == ["a7", "a8"]


@pytest.mark.parametrize(("partitioned_by", "files_kept"), [((), 6), (("ownerId",), 0)])
def test_apply_preserves_untouched_files_and_undeclared_columns(
    spark, tmp_path, partitioned_by, files_kept
):
    other_tables = {name: TABLES[name] for name in ("app_user", "asset_file")}
    data_dir = write_tables(tmp_path / "with space é%20", other_tables)
    rated_assets = (
        create_df(spark, "asset", TABLES["asset"])
        .withColumn("rating", F.upper("id"))
        .coalesce(1)
    )
    writer = rated_assets.write.option("maxRecordsPerFile", 1).partitionBy(
        *partitioned_by
    )
    writer.parquet(f"{data_dir}/asset.parquet")
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    original_files = set(workspace.read("asset").inputFiles())
    for _ in range(2):
        result_df = migrate_and_read_assets(workspace, alice_to_bob(1))
    assert (
        len(original_files) == 8
        and len(original_files & set(result_df.inputFiles())) == files_kept
    )
    assert column(result_df, "rating") == [f"A{number}" for number in range(1, 9)]
    assert column(result_df.where("ownerId = 'B'"), "id") == ["a1", "a2"]
