"""End-to-end CLI tests, from catalog load to migration rollback."""

import io
import json

import pytest

from ownershift import Workspace
from ownershift.cli import main
from ownershift.plans.reports import REPORTS, run_report
from ownershift.schemas import SCHEMAS
from tests.small_catalog import ALICE, BOB, CAROL
from tests.support import (
    column,
    read_exported_text,
    create_media_files,
    sqlite_catalog,
    read_tree_contents,
    write_tables,
)

ACCOUNT_ARGS = ("--from", ALICE, "--to", BOB)


@pytest.fixture
def run(spark, small_dir, tmp_path, capsys):
    def run_cli(*args, code=0):
        assert main([str(tmp_path / "workspace"), *map(str, args)], spark) == code
        return "".join(capsys.readouterr())

    run_cli("load", small_dir)
    return run_cli


@pytest.fixture
def media(tmp_path):
    return "--media-dir", create_media_files(
        tmp_path / "media", ["/data/upload/A/3.mov"]
    )


def test_plan_apply_move_and_rollback(run, media):
    plan_output = run(
        "plan", *ACCOUNT_ARGS, "--filter", "\"id\" = 'a3'", "--batch", "all"
    )
    assert "asset_pending: 1\n" in plan_output
    assert "asset_pending: 1\n" in run("refresh")
    run("scan", *media)
    assert "file_missing: 1\n" in run("check", code=1)
    assert "asset_migrated: 1\n" in run("apply")
    run("check")
    assert "moved: 1\n" in run("move", *media)
    assert "/data/encoded-video/A/3.mp4" in run("report", "move-retries")
    assert list(read_tree_contents(media[1])) == ["/data/upload/B/3.mov"]
    run("compact")
    assert "restored: 2\n" in run("rollback")
    assert "moved: 1\n" in run("move", *media, "--table", "reverse_move")
    assert list(read_tree_contents(media[1])) == ["/data/upload/A/3.mov"]


def test_migrate_applies_only_after_confirmation(run, media, monkeypatch):
    for answer, migrated_count in (("", 0), ("y\n", 2)):
        monkeypatch.setattr("sys.stdin", io.StringIO(answer))
        assert "num_assets: 7\n" in run("migrate", *ACCOUNT_ARGS, *media)
        assert f"asset_migrated: {migrated_count}\n" in run("status")


def test_migrate_in_database(run, media, spark, small_dir, tmp_path):
    database = sqlite_catalog(spark, small_dir, tmp_path / "catalog.db")
    output = run(
        "migrate",
        *ACCOUNT_ARGS,
        *media,
        "--batch",
        3,
        "--yes",
        "--database",
        database.path,
    )
    assert "num_assets: 7\n" in output and "asset_pending: 3\n" in output
    assert column(database.read("asset").where("ownerId = 'B'"), "id") == [
        "a1",
        "a2",
        "a3",
    ]
    assert list(read_tree_contents(media[1])) == ["/data/upload/B/3.mov"]


def test_plan_apply_and_move_in_database_as_separate_commands(
    run, media, spark, small_dir, tmp_path
):
    database = sqlite_catalog(spark, small_dir, tmp_path / "catalog.db")
    database_args = "--database", database.path
    filter_args = "--filter", 'id IN (SELECT "assetId" FROM asset_file)'
    assert "asset_pending: 2\n" in run(
        "plan", *ACCOUNT_ARGS, *filter_args, *database_args
    )
    assert "asset_pending: 0\n" in run("apply", "--to", CAROL, *database_args)
    assert "num_assets: 3\n" in run("plan", *ACCOUNT_ARGS, *filter_args, *database_args)
    assert database.read("asset").where("ownerId = 'B'").isEmpty()
    assert "asset_migrated: 2\n" in run("apply", *database_args)
    assert column(database.read("asset").where("ownerId = 'B'"), "id") == ["a1", "a3"]
    assert "moved: 1\n" in run("move", *media, *database_args)


def test_multiple_media_roots(run, media):
    assert "root_clash" in run(
        "roots", "--from", ALICE, "--to", CAROL, "/data", "/data2", code=1
    )
    assert "/data: 5\n" in run(
        "roots", *ACCOUNT_ARGS, "--duplicate-key", "id,type", "/data", "/data2"
    )
    assert "moved: 1\n" in run("move", *media, "--table", "root_move")


def test_reorder_files(run, media, tmp_path):
    move = {"old_path": "/data/upload/A/3.mov", "new_path": "/data/upload/A/4.mov"}
    run(
        "attach", write_tables(tmp_path / "queue", {"move_queue": [move]}), "move_queue"
    )
    run("scan", *media)
    assert "ready: 1\n" in run("reorder") and "moved: 1\n" in run("reorder", *media)


def test_errors_are_reported_without_traceback(run):
    assert "error: no source account" in run(
        "plan", "--from", "nobody", "--to", BOB, code=1
    )
    assert "has no table media_file" in run("report", "storage", code=1)
    run("plan", "--from", ALICE, "--to", CAROL, "--with-linked")
    assert "duplicate: 1" in run("apply", code=1)
    assert "was refused" in run("drain", "--from", ALICE, "--to", CAROL, code=1)
    assert f"dest_user: {CAROL}\n" in run("status")


def test_skip_duplicates_and_drain(run):
    assert "duplicate: 1\n" in run(
        "plan", "--from", ALICE, "--to", CAROL, "--with-skips"
    )
    assert "asset_migrated: 2\n" in run("apply")
    run("drain", *ACCOUNT_ARGS)
    assert "asset_migrated: 3\n" in run("status")


def test_process_request_queue(run, media, tmp_path):
    valid_request = {"src_user": ALICE, "dest_user": BOB, "op": "plan", "batch_size": 3}
    invalid_request = valid_request | {
        "request_id": 1,
        "src_user": CAROL,
        "asset_filter": "",
    }
    queue_dir = write_tables(
        tmp_path / "queue", {"migration_request": [valid_request, invalid_request]}
    )
    run("attach", queue_dir, "migration_request")
    assert "invalid_filter: 1\n" in run("queue", "apply")
    assert "moved: 1\n" in run("move", *media, "--table", "bulk_move")
    run("stream", queue_dir, "requests")
    assert CAROL in run("show", "source_arguments")


def test_stream_plans_remaining_assets(run, small_dir):
    run("plan", *ACCOUNT_ARGS)
    run("stream", small_dir, "plan")
    assert "asset_pending: 5\n" in run("status")


def test_scan_report_and_repair(run, tmp_path):
    media_args = (
        "--media-dir",
        create_media_files(tmp_path / "media", ["/data/upload/C/3.mov"]),
    )
    assert "files: 1\n" in run("scan", *media_args)
    run("report", "lost-files", "--format", "json", "--out", tmp_path / "lost")
    assert json.loads(read_exported_text(str(tmp_path / "lost")))["row_id"] == "a3"
    assert "not_on_disk: 1\n" in run("repair", "misplaced")
    assert "original: 1\n" in run("repair", "lost")
    run("move", *media_args, "--table", "recovery_move")
    assert list(read_tree_contents(media_args[1])) == ["/data/upload/A/3.mov"]


@pytest.mark.parametrize("name", REPORTS)
def test_each_report_receives_required_tables(spark, messy_dir, name):
    assert not run_report(Workspace.over(spark, messy_dir, SCHEMAS), name).isEmpty()
