"""Test audit and report queries against small, hand-checked tables with one row per rule."""

from datetime import date, timedelta

import pytest

from ownershift.queries import audits, moves, requests, steps, storage
from ownershift.schemas import SCHEMAS
from tests.small_catalog import ALICE, BOB, CAROL, TABLES, alice_to_bob, asset
from tests.support import NOON, collect_rows, write_tables

DAY = timedelta(days=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a query on the given tables and returns sorted row tuples.

    Unspecified tables are empty, except app_user, which defaults to the three test users.
    """

    def run_query(query, *args, **tables):
        input_tables = (
            dict.fromkeys(SCHEMAS, []) | {"app_user": TABLES["app_user"]} | tables
        )
        rows = collect_rows(query(spark, write_tables(tmp_path, input_tables), *args))
        return sorted(tuple(row.values()) for row in rows)

    return run_query


def listing(*paths, **sizes_by_path):
    sized_rows = [
        {"path": path, "size_bytes": size}
        for path, sizes in sizes_by_path.items()
        for size in sizes
    ]
    return [*({"path": path} for path in paths), *sized_rows]


def make_file_move(file_id, old_path, new_path, **overrides):
    row = {
        "asset_file_id": file_id,
        "old_path": old_path,
        "new_path": new_path,
        "mv_command_thumb": "mv",
    }
    return row | {"is_db_migrated": True} | overrides


def make_request(request_id, **overrides):
    return {
        "request_id": request_id,
        "src_user": ALICE,
        "dest_user": BOB,
        "op": "plan",
    } | overrides


def test_split_links(run):
    assets = [
        *(asset(id, "", stackId="torn") for id in ("goes", "stays", "no owner")),
        asset("applied", "", stackId="whole"),
        asset("clip", "", stackId="whole", livePhotoVideoId="clip"),
        asset("photo", "", "C", livePhotoVideoId="clip", duplicateId="joined"),
        asset("twin", "", "B", livePhotoVideoId="gone", duplicateId="joined"),
    ]
    ledger = [{"asset_id": id, "new_owner_id": "B"} for id in ("goes", "photo")]
    ledger += [{"asset_id": "no owner"}]
    ledger += [{"asset_id": "applied", "new_owner_id": "B", "is_db_migrated": True}]
    assert run(audits.split_links, asset=assets, asset_ledger=ledger) == [
        ("live", "clip", 2, 2, 2),
        ("stack", "torn", 3, 1, 2),
    ]


def test_misfiled_imports(run):
    before_midnight = NOON + DAY / 2 - timedelta(seconds=1)
    midnight = NOON + DAY / 2
    assets = [asset("", "", deviceId="phone", deletedAt=NOON)] * 4
    timestamps = NOON, before_midnight, midnight
    assets += [asset("", "", "B", deviceId="phone", createdAt=ts) for ts in timestamps]
    assets += [asset("", "", "C", deviceId="phone", isExternal=True)]
    assets += [asset("", "", owner, deviceId="Phone") for owner in "BC"]
    assert run(audits.misfiled_imports, asset=assets) == [
        ("phone", "B", date(2025, 9, 1), "A", 2, NOON, before_midnight),
        ("phone", "B", date(2025, 9, 2), "A", 1, midnight, midnight),
    ]


def test_rewrite_hazards(run):
    assets = [
        *TABLES["asset"],
        asset(
            "twice",
            "/data/upload/A/data/upload/A/1",
            encodedVideoPath="/data/encoded-video/a",
        ),
        asset("by id", "/data/library/B", "B"),
        asset("unowned", "/data/other/1", "nobody"),
    ]
    assert run(
        audits.rewrite_hazards, asset=assets, asset_file=TABLES["asset_file"]
    ) == [
        ("a2", "stranded_sidecar", "A"),
        ("a3", "stranded_thumb", "A"),
        ("a4", "partial_name", "A"),
        ("a5", "no_folder", "A"),
        ("twice", "inner_match", "A"),
        ("twice", "stranded_encoded", "A"),
    ]


def test_verify_migration(run):
    statuses = ["both_places", "catalog_differs", "lost", "not_moved", "ok", "row_gone"]
    ledger = [
        make_file_move(id, f"old {id}", id, is_file_moved=id == "lost")
        for id in statuses
    ]
    ledger += [
        make_file_move("same", "same", "same"),
        make_file_move("pending", "a", "b", is_db_migrated=False),
        make_file_move("no command", "a", "b", mv_command_thumb=None),
        make_file_move("empty", "", "b"),
    ]
    files = [
        {"id": id, "path": id.replace("cat", "Cat")} for id in (*statuses[:-1], "same")
    ]
    media_files = listing(
        "ok", "ok", "same", "both_places", "old both_places", "old not_moved", "Lost"
    )
    actual = run(
        storage.verify_migration,
        file_ledger=ledger,
        asset_file=files,
        media_file=media_files,
    )
    expected = [("thumb", id, id, id, id == "lost") for id in statuses]
    assert actual == [*expected, ("thumb", "same", "same", "ok", False)]


def test_request_resets(run):
    request_rows = [
        make_request(9, op="apply", requested_at=NOON - DAY),
        *[make_request(1, asset_filter="1=1")] * 2,
        make_request(2, op=" PLAN ", batch_size=7),
        make_request(3, op="apply", dest_user=CAROL),
        make_request(4, dest_user="nobody"),
        make_request(5, op="apply"),
        make_request(6, asset_filter="1 = 1"),
        make_request(7, asset_filter="1 = 1", src_user=CAROL),
    ]
    assert run(requests.request_resets, migration_request=request_rows) == [
        (1, "plan", None, True),
        (2, "plan", 1, False),
        (3, "apply", 2, True),
        (5, "apply", 2, False),
        (6, "plan", 2, True),
        (7, "plan", 6, True),
        (9, "apply", None, True),
    ]


@pytest.mark.parametrize(("saved_rows", "changing"), [(1, [3, 4]), (0, [1, 2, 3, 4])])
def test_args_changed(run, saved_rows, changing):
    state = [{"src_user": ALICE, "dest_user": BOB, "asset_filter": "1=1"}] * saved_rows
    request_rows = [
        make_request(1),
        make_request(2, batch_size=9),
        make_request(3, asset_filter="1=1 "),
        make_request(4, dest_user=CAROL),
    ]
    request_rows += [
        make_request(5, dest_user="nobody"),
        make_request(6, dest_user=CAROL, op="undo"),
    ]
    actual = run(
        steps.args_changed, migration_request=request_rows, migration_state=state
    )
    assert actual == [(id, id in changing) for id in range(1, 7)]


def test_orphan_files(run):
    assets = [asset("a", "original", sidecarPath="sidecar", encodedVideoPath="video")]
    ledger = [
        make_file_move("1", "due", "x", mv_command_thumb=None),
        make_file_move("2", "flagged", "x", is_file_moved=True),
        make_file_move("3", "pending", "x", is_db_migrated=False),
    ]
    referenced_paths = "original", "sidecar", "video", "thumb"
    actual = run(
        storage.orphan_files,
        asset=assets,
        asset_file=[{"path": "thumb"}],
        asset_ledger=[{"old_sidecar_path": "Sidecar", "is_db_migrated": True}],
        file_ledger=ledger,
        media_file=listing(
            *referenced_paths, "Sidecar", "flagged", "pending", due=[3, None, 5]
        ),
    )
    assert actual == [
        ("Sidecar", None, True),
        ("due", 5, True),
        ("flagged", None, False),
        ("pending", None, False),
    ]


def test_lost_file_candidates(run):
    asset_paths = [
        "upload/A/x/1",
        "upload/B/x/1",
        "upload/A/2",
        "backup/A/3",
        "upload//4",
    ]
    disk_paths = [f"upload/{folder}/x/1" for folder in "BaDD"]
    disk_paths += [
        "thumbs/C/x/1",
        "upload/C/X/1",
        "library/C/2",
        "backup/C/3",
        "upload/C/4",
    ]
    actual = run(
        storage.lost_file_candidates,
        asset=[asset(path, f"/data/{path}") for path in asset_paths],
        media_file=listing(*(f"/data/{path}" for path in disk_paths)),
    )
    assert actual == [
        ("original", asset_paths[0], "/data/upload/A/x/1", "/data/upload/D/x/1", 2)
    ]


def test_storage_by_owner(run):
    assets = [
        asset("1", "shared", sidecarPath=""),
        asset("2", "shared", deletedAt=NOON, sidecarPath="absent"),
        asset("3", "unsized"),
        asset("4", "shared", "B"),
        asset("5", "outside", isExternal=True),
    ]
    files = [
        {"assetId": "4", "path": "/data/thumbs/A/1"},
        {"assetId": "5", "path": "outside"},
    ]
    media_files = listing("unsized", "/data/thumbs/A/1", shared=[4, 10], outside=[99])
    assert run(
        storage.storage_by_owner, asset=assets, asset_file=files, media_file=media_files
    ) == [
        ("A", "original", 2, 2, 10),
        ("A", "sidecar", 1, 0, 0),
        ("B", "original", 1, 1, 10),
        ("B", "thumb", 1, 1, 0),
    ]


def test_move_retry_list(run):
    def make_attempt(attempt_id, old_path, exit_code, **overrides):
        row = {
            "attempt_id": attempt_id,
            "old_path": old_path,
            "new_path": "new",
            "exit_code": exit_code,
        }
        return row | overrides

    ledger = [
        make_file_move(name, name, "new")
        for name in ("failing", "once done", "untried")
    ]
    ledger += [
        make_file_move("flagged", "a", "b", is_file_moved=True),
        make_file_move("pending", "a", "b", is_db_migrated=False),
        make_file_move("no command", "a", "b", mv_command_thumb=None),
        make_file_move("same", "a", "a"),
        make_file_move("no target", "a", None),
    ]
    attempts = [
        *[make_attempt(1, "failing", 1, message="denied")] * 2,
        make_attempt(2, "failing", None),
        make_attempt(3, "failing", 1, started_at=NOON - DAY),
        make_attempt(4, "once done", 0),
        make_attempt(5, "once done", 1),
        make_attempt(6, "untried", 0, new_path="New"),
    ]
    assert run(moves.move_retry_list, file_ledger=ledger, move_log=attempts) == [
        ("thumb", "failing", "failing", "new", 3, NOON, None, None),
        ("thumb", "untried", "untried", "new", 0, None, None, None),
    ]


def test_target_directories(run):
    assets = [
        *TABLES["asset"],
        asset("b1", "/data/upload/A/x/"),
        asset("b2", "/data/upload/A//y"),
    ]
    media_files = listing("/data/upload/B/z", "/data/thumbs/B/below/z")
    tables = TABLES | {"asset": assets, "media_file": media_files}
    assert run(audits.target_directories, alice_to_bob(), **tables) == [
        ("/data/encoded-video/B", 1, False),
        ("/data/library/B", 1, False),
        ("/data/library/B2", 1, False),
        ("/data/thumbs/B", 2, False),
        ("/data/upload/B", 5, True),
    ]


def test_label_prefix_clashes(run):
    labels = {"1": "an", "2": "an", "ann": None, "4": "Ann", "5": "a_", "6": ""}
    users = [{"id": id, "storageLabel": label} for id, label in labels.items()]
    assert run(audits.label_prefix_clashes, app_user=users) == [
        ("1", "2", "an", "an"),
        ("1", "ann", "an", "ann"),
        ("2", "1", "an", "an"),
        ("2", "ann", "an", "ann"),
        *(("6", id, "", labels[id] or id) for id in ("1", "2", "4", "5", "ann")),
    ]


def test_order_children_sorts_file_ids_in_byte_order(spark, tmp_path):
    ledger = [{"asset_file_id": id} for id in ("b", "é", "10", "B", "9", "a")]
    sorted_df = steps.order_children(
        spark, write_tables(tmp_path, {"file_ledger": ledger})
    )
    assert [row.asset_file_id for row in sorted_df.collect()] == [
        "10",
        "9",
        "B",
        "a",
        "b",
        "é",
    ]
