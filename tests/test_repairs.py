"""Check that repaired rows pass the audit that originally flagged them."""

import hashlib
import re

import pytest

from ownershift import MigrationJob, Workspace, move_files
from ownershift.operators import hazards, reconcile, repairs
from ownershift.operators.manifest import get_catalog_paths
from ownershift.plans.file_moves import move_listed_files, run_moves
from ownershift.plans.repairs import (
    resolve_target_collisions,
    plan_recovery,
    refresh_plan,
    relocate_misplaced_files,
)
from ownershift.plans.steps import update_table
from ownershift.schemas import CATALOG_TABLES, WORK_TABLES
from ownershift.sources.media_tree import list_files
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table
from tests.small_catalog import alice_to_bob
from tests.support import (
    bag,
    read_exported_text,
    create_media_files,
    create_df,
    collect_as_dict,
    read_tree_contents,
)


def collect_paths_by_row(tables):
    paths = get_catalog_paths(tables.read("asset"), tables.read("asset_file"))
    return {(row.kind, row.row_id): row.path for row in paths.collect()}


def create_moves_df(spark, pairs):
    rows = [("thumb", str(index), *pair) for index, pair in enumerate(pairs)]
    return stage(
        spark.createDataFrame(rows, ["kind", "row_id", "old_path", "new_path"])
    )


def test_refresh_plan_resolves_stale_rows_and_preserves_applied_rows(spark, messy_dir):
    workspace = Workspace.over(spark, messy_dir, (*CATALOG_TABLES, *WORK_TABLES))
    job = MigrationJob.from_saved(workspace)
    assert not refresh_plan(job).isEmpty()
    ledgers = workspace.latest().ledgers()
    catalog = workspace.read("asset"), workspace.read("asset_file")
    assert hazards.stale_plan_rows(*catalog, *ledgers).isEmpty()
    for before, after in zip(workspace.version(1).ledgers(), ledgers):
        assert bag(before.where("is_db_migrated")) == bag(after.where("is_db_migrated"))
    assert refresh_plan(job).isEmpty()


def test_apply_after_refresh_preserves_later_edits(spark, small_dir):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    job = MigrationJob(workspace, alice_to_bob(3))
    job.plan()
    edits = "VALUES ('a3', 'A', '/data/upload/A/3.xmp'), ('a1', 'C', NULL)"
    with workspace.change() as draft:
        update_table(
            draft, "asset", spark.sql(edits).toDF("id", "ownerId", "sidecarPath")
        )
    actions = collect_as_dict(refresh_plan(job), "row_id", "action")
    assert actions == {
        "a3": "replanned",
        "a1": "dropped",
        "f1": "dropped",
        "f2": "dropped",
    }
    job.apply()
    assert collect_paths_by_row(workspace)["sidecar", "a3"] == "/data/upload/B/3.xmp"
    assert collect_as_dict(workspace.read("asset"), "id", "ownerId")["a1"] == "C"


def test_target_collision_is_resolved_with_unique_name(spark, small_dir, tmp_path):
    source_path = "/data/library/admin/my pic.jpg"
    occupied_path = "/data/library/B/my pic.jpg"
    media_dir = create_media_files(tmp_path, [source_path, occupied_path])
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    job = MigrationJob(workspace, alice_to_bob(2))
    job.plan()
    listing = list_files(spark, media_dir)
    rename_counts = [
        resolve_target_collisions(workspace, listing).count() for _ in range(2)
    ]
    job.apply()
    move_files(workspace, media_dir)
    new_path = collect_paths_by_row(workspace)["original", "a2"]
    assert rename_counts == [1, 0] and re.fullmatch(
        r"/data/library/B/my pic\+\w{12}\.jpg", new_path
    )
    assert read_tree_contents(media_dir) == {
        new_path: source_path,
        occupied_path: occupied_path,
    }
    assert new_path in read_exported_text(workspace.latest().export_path("move_script"))


def test_relocation_updates_only_repaired_paths(spark, data_dir):
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    before = collect_paths_by_row(workspace)
    outcomes = relocate_misplaced_files(
        workspace, read_table(spark, data_dir, "media_file")
    )
    repaired = {
        row[:2]: row.new_path for row in outcomes.collect() if row.outcome == "repaired"
    }
    assert repaired and collect_paths_by_row(workspace) == before | repaired


def test_misplaced_sidecar_is_moved_next_to_original(spark, small_dir, tmp_path):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    job = MigrationJob(workspace, alice_to_bob(asset_filter="id = 'a2'"))
    job.plan()
    job.apply()
    media_dir = create_media_files(tmp_path, ["/data/library/admin/2.xmp"])
    relocate_misplaced_files(workspace, list_files(spark, media_dir))
    move_listed_files(workspace, "repair_move", media_dir)
    assert [collect_paths_by_row(workspace)["sidecar", "a2"]] == list(
        read_tree_contents(media_dir)
    )
    misplaced = reconcile.misplaced_files(*map(workspace.read, CATALOG_TABLES))
    assert misplaced.where("row_id = 'a2'").isEmpty()


def test_collision_rename_retries_until_name_is_unique(spark):
    def make_suffixed_path(attempt):
        return (
            f"/b/IMG+{hashlib.md5(b'/a/IMG.jpg' + b'/' * attempt).hexdigest()[:12]}.jpg"
        )

    moves = create_moves_df(
        spark, [("/a/IMG.jpg", "/b/IMG.jpg"), ("/a/other.jpg", make_suffixed_path(2))]
    )
    asset = create_df(spark, "asset", [{"originalPath": make_suffixed_path(1)}])
    listing = create_df(
        spark, "media_file", [{"path": "/b/IMG.jpg"}, {"path": make_suffixed_path(0)}]
    )
    renamed = repairs.rename_colliding_targets(
        moves, asset, create_df(spark, "asset_file", []), listing
    )
    assert collect_as_dict(renamed, "old_path", "new_path") == {
        "/a/IMG.jpg": make_suffixed_path(3)
    }


@pytest.mark.parametrize(
    ("folders", "doubts"),
    [(("carol", "admin"), []), (("admin", "carol"), ["unrelated"])],
)
def test_library_file_is_recovered_only_from_logged_source_directory(
    spark, small_dir, folders, doubts
):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    attempt = dict(
        zip(("old_path", "new_path"), (f"/data/library/{name}/x" for name in folders))
    )
    with workspace.change() as draft:
        draft.replace("move_log", create_df(spark, "move_log", [attempt]))
    listing = create_df(
        spark, "media_file", [{"path": "/data/library/carol/my pic.jpg"}]
    )
    assert plan_recovery(workspace, listing).count() == 1 - len(doubts)
    assert [
        row.doubt for row in workspace.read("doubtful_recovery").collect()
    ] == doubts


def test_lists_only_topmost_directories_emptied_by_moves(spark, tmp_path):
    pairs = [("a/x/1", "b/1"), ("a/y/z/2", "b/2"), ("c/d/3", "c/e/3"), ("f/g/4", "b/4")]
    pairs += [
        ("taken/5", "f/g/h/stays"),
        ("one/6", "b/6"),
        ("two/6", "b/6"),
        ("i/7", "i/7"),
    ]
    pairs += [("escaping/8", "../8"), ("too long/9", "b/" + "é" * 128)]
    files = [f"/data/{old}" for old, _ in pairs] * 2 + ["/data/f/g/h/stays"]
    pairs += [("never/there", "b/10")]
    moves = create_moves_df(
        spark, [(f"/data/{old}", f"/data/{new}") for old, new in pairs]
    )
    listing = create_df(spark, "media_file", [{"path": path} for path in files])
    emptied = collect_as_dict(
        repairs.emptied_directories(moves, listing), "directory", "files_leaving"
    )
    assert emptied == {"/data/a": 2, "/data/c/d": 1}
    run_moves(moves, create_media_files(tmp_path, files), stage)
    assert not any(
        path.startswith(tuple(emptied)) for path in read_tree_contents(tmp_path)
    )
