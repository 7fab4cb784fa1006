"""Migrating multiple media roots avoids redundant work. All test data is synthetic."""

import pytest

from ownershift import MigrationJob, Workspace, migrate_media_roots
from ownershift.operators import guards
from ownershift.plans.steps import update_table
from ownershift.schemas import CATALOG_TABLES
from ownershift.session import scoped_settings
from tests.small_catalog import TABLES, alice_to_bob, asset
from tests.support import (
    FORCE_SKEW_SETTINGS,
    column,
    collect_as_dict,
    write_multi_file_tables,
)


def thumb(asset_id, path):
    return {"id": f"f{asset_id}", "assetId": asset_id, "path": path}


def catalog(spark, folder, assets, files):
    data_dir = write_multi_file_tables(
        folder, TABLES | {"asset": assets, "asset_file": files}
    )
    return Workspace.over(spark, data_dir, CATALOG_TABLES)


def test_duplicates_are_counted_once_per_root(spark, small_dir, monkeypatch):
    calls, original_fn = [], guards._with_held
    monkeypatch.setattr(
        guards, "_with_held", lambda *args: calls.append(args) or original_fn(*args)
    )
    migrate_media_roots(
        Workspace.over(spark, small_dir, CATALOG_TABLES), alice_to_bob(), ["/data"]
    )
    assert len(calls) == 1


@pytest.mark.parametrize("settings", [{}, FORCE_SKEW_SETTINGS])
def test_later_root_does_not_rewrite_rows_of_other_accounts(spark, tmp_path, settings):
    asset_specs = [
        ("1", "/x", "A"),
        ("2", "/y", "A"),
        ("3", "/y", "A"),
        ("4", "/x", "A"),
    ]
    asset_specs += [("5", "/x", "C"), ("6", "/y", "C")]
    assets = [
        asset(id, f"{root}/upload/{owner}/{id}", owner)
        for id, root, owner in asset_specs
    ]
    files = [
        thumb(id, f"{root}/thumbs/{owner}/{id}") for id, root, owner in asset_specs
    ]
    workspace = catalog(spark, tmp_path, assets, files)
    with scoped_settings(spark, settings):
        migrate_media_roots(workspace, alice_to_bob(), ["/x", "/y"])
    for table_name, path_col in (("asset", "originalPath"), ("asset_file", "path")):
        carol_snapshots = (
            workspace.read(table_name, version).where(f"{path_col} LIKE '%/C/%'")
            for version in (2, 3)
        )
        files_before, files_after = (
            column(df, "_metadata.file_path") for df in carol_snapshots
        )
        assert files_before == files_after and len(files_before) == 2
        assert workspace.read(table_name).where(f"{path_col} LIKE '%/B/%'").count() == 4


def test_derived_file_rows_under_another_root_are_not_rewritten(spark, tmp_path):
    files = [thumb("1", "/data/thumbs/A/1"), thumb("2", "/data/thumbs/A/2")]
    workspace = catalog(
        spark, tmp_path, [asset("1", "/x/1"), asset("2", "/x/2")], files
    )
    input_files = set(workspace.read("asset_file").inputFiles())
    migrate_media_roots(workspace, alice_to_bob(), ["/x"])
    assert input_files <= set(workspace.read("asset_file").inputFiles())
    assert column(workspace.read("file_ledger"), "is_db_migrated") == [True, True]


def test_unchanged_planned_path_overwrites_later_edit(spark, tmp_path):
    workspace = catalog(spark, tmp_path, [asset("1", "/data/1")], [thumb("1", "/kept")])
    job = MigrationJob(workspace, alice_to_bob())
    job.plan()
    with workspace.change() as draft:
        update_table(
            draft, "asset_file", spark.sql("SELECT 'f1' AS id, '/edited' AS path")
        )
    job.apply()
    assert column(workspace.read("asset_file"), "path") == ["/kept"]


def test_handles_nulls_duplicate_ids_and_empty_root(spark, tmp_path):
    assets = [
        asset("1", "/x/1"),
        asset("1", "/x/1"),
        asset("2", "/x/2", None),
        asset("3", None),
    ]
    files = [thumb("1", "/kept"), thumb("1", "/kept"), thumb("2", None), thumb("3", "")]
    workspace = catalog(spark, tmp_path, assets, files)
    planned_df = migrate_media_roots(workspace, alice_to_bob(), iter(["/x", "/empty"]))
    # The join fans out: each duplicate row matches every duplicate of its ledger row.
    assert column(planned_df, "asset_id") == ["1"] * 4
    assert column(workspace.read("asset"), "id") == [*["1"] * 4, "2", "3"]
    assert column(workspace.read("asset_file"), "id") == [*["f1"] * 4, "f2", "f3"]
    assert collect_as_dict(workspace.read("asset"), "id", "ownerId") == {
        "1": "B",
        "2": None,
        "3": "A",
    }
