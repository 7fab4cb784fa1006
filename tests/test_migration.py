"""Plan, apply and file move workflows, tested on a small hand-verifiable catalog."""

from dataclasses import replace
from pathlib import Path

import pytest

from ownershift import (
    ApplyRefused,
    InvalidArgument,
    InvalidFilter,
    InvalidTable,
    Migration,
    MigrationJob,
    UnknownAccount,
    Workspace,
    migrate,
    migrate_batch,
    migrate_in_rounds,
    roll_back,
)
from ownershift.operators.ledger import get_saved_migration
from ownershift.operators.manifest import get_catalog_paths
from ownershift.operators.reports import count_assets_by_owner, compute_plan_stats
from ownershift.plans.file_moves import move_listed_files
from ownershift.plans.steps import read_exported_review, update_table
from ownershift.schemas import CATALOG_TABLES, SCHEMAS, WORK_TABLES
from ownershift.sources.workspace import DraftVersion
from tests.small_catalog import ALICE, BOB, CAROL, alice_to_bob
from tests.support import (
    bag,
    column,
    read_exported_text,
    create_media_files,
    collect_as_dict,
    collect_rows,
    read_tree_contents,
)


@pytest.fixture
def workspace(spark, small_dir, tmp_path):
    return Workspace.over(spark, small_dir, CATALOG_TABLES, str(tmp_path / "workspace"))


@pytest.fixture
def media_dir(workspace, tmp_path):
    paths = column(
        get_catalog_paths(workspace.read("asset"), workspace.read("asset_file")), "path"
    )
    return create_media_files(
        tmp_path / "media", [path for path in paths if path.startswith("/data/")]
    )


@pytest.fixture(scope="module")
def migrated(spark, small_dir):
    """Return a workspace after a full, uninterrupted migration."""
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    migrate(workspace, alice_to_bob(), "plan")
    migrate(workspace, alice_to_bob(), " Apply ")
    return workspace


def stats(workspace):
    """Return counts of (applied assets, pending assets, applied files, pending files, moves)."""
    return tuple(compute_plan_stats(*workspace.latest().ledgers()).first())


def catalog(tables):
    return bag(tables.read("asset")), bag(tables.read("asset_file"))


def is_unchanged(workspace):
    return catalog(workspace) == catalog(workspace.version(1))


def inject_failure_after_write(monkeypatch, table, after=0):
    """Fail the job right after it writes ``table``, letting the first ``after`` such writes pass."""
    original_write = DraftVersion._write
    written_tables = []

    def write_then_fail(draft, name, *args, **kwargs):
        result = original_write(draft, name, *args, **kwargs)
        written_tables.append(name)
        if name == table and written_tables.count(table) > after:
            raise InterruptedError(name)
        return result

    monkeypatch.setattr(DraftVersion, "_write", write_then_fail)


def test_full_migration_produces_expected_catalog_and_move_script(migrated):
    changes = {
        "a1": {
            "originalPath": "/data/upload/B/1.heic",
            "sidecarPath": "/data/upload/B/1.xmp",
        },
        "a2": {"originalPath": "/data/library/B/my pic.jpg"},
        "a3": {
            "originalPath": "/data/upload/B/3.mov",
            "encodedVideoPath": "/data/encoded-video/B/3.mp4",
        },
        "a4": {"originalPath": "/data/library/B2/4.jpg"},
        "a5": {},
    }
    expected = [
        row | changes[row["id"]] | {"ownerId": "B"} if row["id"] in changes else row
        for row in collect_rows(migrated.version(1).read("asset"))
    ]
    assert bag(migrated.read("asset")) == bag(expected)
    assert collect_as_dict(migrated.read("asset_file"), "id", "path") == {
        "f1": "/data/thumbs/B/1.jpeg",
        "f2": "/data/thumbs/B/1.webp",
        "f3": "/elsewhere/3.webp",
        "f4": "/data/thumbs/A/6.webp",
    }
    assert stats(migrated) == (5, 0, 3, 0, 12)
    script = read_exported_text(
        migrated.latest().export_path("move_script")
    ).splitlines()
    assert len(script) == 12
    first_move = 'mkdir -p "/data/upload/B" && mv "/data/upload/A/1.heic" "/data/upload/B/1.heic"'
    assert first_move in script


def test_written_tables_match_declared_schemas(migrated):
    for name in (*CATALOG_TABLES, *WORK_TABLES):
        assert migrated.read(name).schema.simpleString() == SCHEMAS[name].simpleString()
    assert get_saved_migration(migrated.read("migration_state")) == alice_to_bob()


def test_count_assets_by_owner_includes_ineligible_assets(workspace):
    tables = workspace.read("asset"), workspace.read("app_user")
    assert count_assets_by_owner(*tables, src_user=ALICE).collect() == [(ALICE, 7)]
    assert count_assets_by_owner(*tables, src_user=BOB).collect() == []
    assert count_assets_by_owner(*tables, src_user="nobody").collect() == []


def test_replanning_extends_plan_without_duplicating_or_dropping_rows(workspace):
    stats_history = []
    for batch_size in (0, 2, 2, 3, 1):
        migrate(workspace, alice_to_bob(batch_size))
        stats_history.append(stats(workspace))
    assert stats_history == [
        (0,) * 5,
        (0, 2, 0, 2, 6),
        (0, 2, 0, 2, 6),
        (0, 3, 0, 3, 9),
        (0, 3, 0, 3, 9),
    ]
    assert column(workspace.read("migration_state"), "batch_size") == [1]
    assert is_unchanged(workspace)


def test_apply_is_idempotent_and_allows_next_batch(workspace):
    job = MigrationJob(workspace, alice_to_bob(2))
    job.plan()
    job.apply()
    after_first_apply = catalog(workspace)
    job.apply()
    assert catalog(workspace) == after_first_apply
    job.plan()
    assert stats(workspace) == (2, 2, 2, 1, 11)


def test_apply_with_changed_arguments_only_clears_ledgers(workspace, caplog):
    migrate(workspace, alice_to_bob(2))
    assert migrate(workspace, alice_to_bob(2, "1 = 1"), "apply").isEmpty()
    assert stats(workspace) == (0, 0, 0, 0, 0) and is_unchanged(workspace)
    assert get_saved_migration(workspace.read("migration_state")) == alice_to_bob(2)
    assert "dropping the ledgers" in caplog.text


def test_duplicate_blocks_apply_and_file_moves(workspace, media_dir):
    files_before = read_tree_contents(media_dir)
    with pytest.raises(ApplyRefused) as exc_info:
        migrate_batch(
            workspace, Migration(ALICE, CAROL), media_dir, lambda review: True
        )
    assert exc_info.value.causes == {"duplicate": 1}
    assert workspace.read("apply_refusal").collect() == [("asset", "a1", "duplicate")]
    assert stats(workspace) == (0, 2, 0, 2, 6)
    assert is_unchanged(workspace) and read_tree_contents(media_dir) == files_before


def test_skipping_duplicate_migrates_remaining_assets(workspace):
    job = MigrationJob(workspace, Migration(ALICE, CAROL))
    job.plan_with_skips()
    job.apply()
    assert column(workspace.read("asset").where("ownerId = 'C'"), "id") == [
        "a2",
        "a3",
        "a8",
    ]
    assert column(workspace.read("skipped_file"), "asset_file_id") == ["f1", "f2"]


def test_apply_overwrites_later_edits_even_with_null(spark, workspace):
    job = MigrationJob(workspace, alice_to_bob(3))
    job.plan()
    with workspace.change() as draft:
        update_table(
            draft, "asset", spark.sql("SELECT 'a3' AS id, '/data/3.xmp' AS sidecarPath")
        )
    job.apply()
    assert collect_as_dict(workspace.read("asset"), "id", "sidecarPath")["a3"] is None


@pytest.mark.parametrize(
    ("changes", "op", "error", "message"),
    [
        ({"src_user": "nobody"}, None, InvalidArgument, "op must be"),
        ({}, "plan\t", InvalidArgument, "op must be"),
        (
            {"src_user": ALICE.upper(), "dest_user": "nobody"},
            "plan",
            UnknownAccount,
            "source",
        ),
        ({"dest_user": f"{BOB} "}, "apply", UnknownAccount, "destination"),
        ({"src_user": None, "dest_user": ""}, "plan", InvalidArgument, "source"),
        ({"batch_size": -1}, "plan", InvalidArgument, "negative"),
        ({"asset_filter": '"nothing" = 1'}, "plan", InvalidFilter, "nothing"),
    ],
)
def test_invalid_arguments_fail_before_any_write(
    workspace, changes, op, error, message
):
    with pytest.raises(error, match=message):
        migrate(workspace, replace(alice_to_bob(), **changes), op)
    assert workspace.latest().number == 1 and not Path(workspace.root, "data").exists()


def test_resumed_migration_restores_all_arguments(workspace):
    migration = replace(alice_to_bob(3, "id > 'a1'"), library_sidecars=True)
    moves = migrate(workspace, migration).where("kind = 'sidecar' AND row_id = 'a2'")
    assert column(moves, "new_path") == ["/data/library/B/2.xmp"]
    assert MigrationJob.from_saved(workspace).migration == migration


def test_resume_fails_before_first_plan(workspace):
    with pytest.raises(InvalidTable):
        MigrationJob.from_saved(workspace)


@pytest.mark.parametrize("table", ["asset", "asset_file", "file_ledger"])
def test_interrupted_apply_commits_nothing_and_can_be_retried(
    spark, workspace, migrated, monkeypatch, table
):
    migrate(workspace, alice_to_bob())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_failure_after_write(patch, table)
        migrate(workspace, alice_to_bob(), "apply")
    reopened = Workspace(spark, workspace.root)
    assert is_unchanged(reopened) and stats(reopened) == (0, 5, 0, 3, 12)
    MigrationJob.from_saved(reopened).apply()
    assert catalog(reopened) == catalog(migrated)


def test_interrupted_rounds_resume_and_match_single_batch(
    spark, workspace, migrated, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        # Let the catalog sort and the first batch write successfully, then fail the second batch.
        inject_failure_after_write(patch, "asset", after=2)
        migrate_in_rounds(workspace, alice_to_bob())
    assert stats(workspace) == (2, 0, 2, 0, 6)
    report = migrate_in_rounds(Workspace(spark, workspace.root), alice_to_bob())
    assert sorted(report.collect()) == [
        (1, 2, 7, 0, 2, 0, 2, 6),
        (2, 10, 5, 2, 3, 2, 1, 12),
    ]
    assert catalog(workspace) == catalog(migrated)


def test_declined_batch_stays_pending_and_keeps_review_files(workspace, media_dir):
    reviews = []
    assert migrate_batch(workspace, alice_to_bob(4), media_dir, reviews.append) is None
    assert (reviews[0].num_assets, *reviews[0].stats.values()) == (7, 0, 4, 0, 3, 11)
    assert is_unchanged(workspace)
    lines = read_exported_text(reviews[0].asset_review).splitlines()
    assert len(lines) == 4 and lines == sorted(lines)
    planned_version = workspace.latest()
    assert list(map(bag, read_exported_review(planned_version))) == list(
        map(bag, planned_version.ledgers())
    )


def test_missing_media_root_prevents_apply(workspace, tmp_path):
    with pytest.raises(InvalidArgument, match="media root"):
        migrate_batch(
            workspace,
            alice_to_bob(),
            str(tmp_path / "not mounted"),
            lambda review: True,
        )
    assert is_unchanged(workspace)


def test_completed_moves_are_excluded_from_next_plan(workspace, media_dir):
    outcomes = migrate_batch(workspace, alice_to_bob(2), media_dir, lambda review: True)
    assert column(outcomes, "status") == ["moved"] * 5 + ["noop"]
    assert migrate(workspace, alice_to_bob(2)).count() == 5


def test_rollback_restores_catalog_and_files(workspace, media_dir):
    files_before = read_tree_contents(media_dir)
    migrate_batch(workspace, alice_to_bob(), media_dir, lambda review: True)
    assert (
        read_tree_contents(media_dir)["/data/library/B2/4.jpg"]
        == "/data/library/admin2/4.jpg"
    )
    assert column(roll_back(workspace), "outcome") == ["restored"] * 8
    move_listed_files(workspace, "reverse_move", media_dir)
    assert is_unchanged(workspace) and read_tree_contents(media_dir) == files_before
    assert stats(workspace) == (0, 0, 0, 0, 0)
