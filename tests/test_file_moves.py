"""File moves are idempotent, never overwrite or lose files, and stay inside the media root."""

import errno
import os
import shutil
from datetime import timedelta
from functools import partial

import pytest

from ownershift import InvalidArgument, Workspace, move_files
from ownershift.operators.move_history import run_summary
from ownershift.sources.media_tree import MediaTree, list_files
from tests.support import (
    create_media_files,
    create_df,
    collect_as_dict,
    read_tree_contents,
)

# old path, new path, expected status
MOVES = {
    "plain": ("/data/a/1", "/data/new/deep/1", "moved"),
    "odd name": ("/data/a/_x: \n*%20é", "/data/.b/_x: \n*%20é", "moved"),
    "done before": ("/data/a/2", "/data/b/2", "already_moved"),
    "both there": ("/data/a/3", "/data/b/3", "conflict"),
    "neither there": ("/data/a/4", "/data/b/4", "missing"),
    "same target": ("/data/a/5", "/data/b/same", "conflict"),
    "same target too": ("/data/a/6", "/data/b/same", "conflict"),
    "spelling 1": ("/data/a/15", "/data/b/twice", "moved"),
    "spelling 2": ("/data/a/16", "/data/b/.//twice", "error"),
    "spelling 0, without a file": ("/data/a/17", "/data/b//twice", "missing"),
    "respelled, without a file": ("/data/d//y", "/data/d/y", "missing"),
    "respelled": ("/data/a//18", "/data/a/18", "already_moved"),
    "chain start": ("/data/a/7", "/data/a/8", "conflict"),
    "chain end": ("/data/a/8", "/data/a/9", "conflict"),
    "onto itself": ("/data/a/1", "/data/a/1", "noop"),
    "empty": ("", "", "noop"),
    "no target": ("/data/a/10", None, "error"),
    "climbs out": ("/data/a/10", "/data/../outside/10", "error"),
    "other root": ("/data2/a/10", "/data/b/10", "error"),
    "through a link": ("/data/a/11", "/data/link/11", "error"),
    "below a file": ("/data/a/12", "/data/b/3/12", "error"),
    "onto a folder": ("/data/a/13", "/data/b", "error"),
    "name too long": ("/data/a/14", "/data/b/" + "x" * 300, "error"),
    "a folder is no file": ("/data/a", "/data/c", "missing"),
}
FILES = [
    *(
        f"/data/a/{number}"
        for number in (1, 3, 5, 6, 7, 8, 10, 11, 12, 13, 14, 15, 16, 18)
    ),
    "/data/b/2",
    "/data/b/3",
    MOVES["odd name"][0],
]


@pytest.fixture
def workspace(spark, tmp_path):
    files = [
        {"asset_file_id": name, "old_path": old, "new_path": new}
        | {"mv_command_thumb": "mv", "is_db_migrated": True}
        for name, (old, new, _) in MOVES.items()
    ]
    partially_moved = {
        "asset_id": "half done",
        "is_db_migrated": True,
        **{
            "old_original_path": "",
            "new_original_path": "",
            "mv_command_original": "mv",
        },
        **{
            "old_sidecar_path": "/data/x",
            "new_sidecar_path": "/data/y",
            "mv_command_sidecar": "mv",
        },
    }
    assets = [
        partially_moved,
        partially_moved | {"asset_id": "pending", "is_db_migrated": False},
    ]
    workspace = Workspace(spark, str(tmp_path / "workspace"))
    with workspace.change() as draft:
        draft.replace("asset_ledger", create_df(spark, "asset_ledger", assets))
        draft.replace("file_ledger", create_df(spark, "file_ledger", files))
    return workspace


def test_move_files_reports_statuses_and_is_idempotent(workspace, tmp_path, caplog):
    media_dir = create_media_files(tmp_path / "media", FILES)
    outside_dir = tmp_path / "outside"
    outside_dir.mkdir()
    (tmp_path / "media" / "link").symlink_to(outside_dir)

    outcomes = move_files(workspace, media_dir)
    statuses = {name: status for name, (*_, status) in MOVES.items()}
    assert (
        collect_as_dict(outcomes.where("kind = 'thumb'"), "row_id", "status")
        == statuses
    )
    moved = {old: new for old, new, status in MOVES.values() if status == "moved"}
    expected_tree = {moved.get(path, path): path for path in FILES}
    assert read_tree_contents(media_dir) == expected_tree and not any(
        outside_dir.iterdir()
    )
    assert "moves failed" in caplog.text
    assert (
        "outside the media tree"
        in collect_as_dict(outcomes, "row_id", "message")["through a link"]
    )

    assets, files = workspace.latest().ledgers()
    moved_flags = {
        name: status in ("moved", "already_moved", "noop")
        for name, status in statuses.items()
    }
    assert collect_as_dict(files, "asset_file_id", "is_file_moved") == moved_flags
    assert collect_as_dict(assets, "asset_id", "is_file_moved") == {
        "half done": False,
        "pending": False,
    }

    assert move_files(workspace, media_dir).where("status = 'moved'").isEmpty()
    assert read_tree_contents(media_dir) == expected_tree

    runs = run_summary(workspace.read("move_log")).orderBy("run_id").collect()
    failures = sum(not is_moved for is_moved in moved_flags.values()) + 1
    moved_bytes = sum(len(path.encode()) for path in moved)
    totals = [(run.succeeded, run.failed, run.bytes_moved) for run in runs]
    # On the second run, a non-normalized target path resolves to a file moved by the first run.
    assert totals == [(5, failures, moved_bytes), (1, failures - 1, 0)]
    assert runs[1].last_at - runs[0].first_at < timedelta(minutes=10)


def test_missing_media_root_raises(workspace, tmp_path):
    with pytest.raises(InvalidArgument, match="media"):
        move_files(workspace, str(tmp_path / "not mounted"))


def test_retried_task_reports_same_status(tmp_path):
    tree = MediaTree(create_media_files(tmp_path, ["/data/a"]))
    assert [tree.move("/data/a", "/data/b/a") for _ in range(2)] == ["moved", "moved"]
    assert read_tree_contents(tmp_path) == {"/data/b/a": "/data/a"}


def test_target_created_after_precheck_is_not_overwritten(tmp_path):
    tree = MediaTree(create_media_files(tmp_path, ["/data/a", "/data/b"]))
    with pytest.raises(FileExistsError):
        tree.move("/data/a", "/data/b")
    assert read_tree_contents(tmp_path) == {"/data/a": "/data/a", "/data/b": "/data/b"}


@pytest.fixture
def two_volumes():
    """Return a MediaTree subclass that treats directory ``a`` as a separate file system."""

    class TwoVolumeMediaTree(MediaTree):
        def volume(self, location):
            return location.startswith(self.locate("/data/a/"))

        def rename(self, old, new):
            if self.volume(old) != self.volume(new):
                raise OSError(errno.EXDEV, "made up for the test")
            super().rename(old, new)

    return TwoVolumeMediaTree


@pytest.mark.parametrize(("remove", "status"), [(os.remove, "moved"), (None, "copied")])
def test_cross_volume_move_deletes_source_only_with_remove_callback(
    workspace, tmp_path, two_volumes, remove, status
):
    media_dir = create_media_files(tmp_path / "media", ["/data/a/1"])
    source_file = tmp_path / "media/a/1"
    source_file.chmod(0o640)
    os.utime(source_file, ns=(5, 123_456_789))
    outcomes = move_files(
        workspace, media_dir, partial(two_volumes, remove_original=remove)
    )
    assert collect_as_dict(outcomes, "row_id", "status")["plain"] == status
    assert collect_as_dict(
        workspace.read("file_ledger"), "asset_file_id", "is_file_moved"
    )["plain"]
    expected_paths = (
        ["/data/new/deep/1"] if remove else ["/data/new/deep/1", "/data/a/1"]
    )
    assert read_tree_contents(media_dir) == dict.fromkeys(expected_paths, "/data/a/1")
    target_stat = (tmp_path / "media/new/deep/1").stat()
    assert (target_stat.st_mode & 0o777, target_stat.st_mtime_ns) == (
        0o640,
        123_456_789,
    )


@pytest.mark.parametrize("failure", [OSError, KeyboardInterrupt])
def test_retry_completes_interrupted_cross_volume_move(tmp_path, two_volumes, failure):
    def fail(*_):
        raise failure

    def write_oversized_copy_and_fail(source, target):
        target.write(b"x" * 100)
        fail()

    media_dir = create_media_files(tmp_path, ["/data/a/1"])
    paths = ("/data/a/1", "/data/b/1")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(failure):
        patch.setattr(shutil, "copyfileobj", write_oversized_copy_and_fail)
        two_volumes(media_dir, remove_original=os.remove).move(*paths)
    assert "/data/b/1" not in read_tree_contents(media_dir)
    with pytest.raises(failure):
        two_volumes(media_dir, remove_original=fail).move(*paths)
    assert read_tree_contents(media_dir) == dict.fromkeys(paths, "/data/a/1")

    tree = two_volumes(media_dir, remove_original=os.remove)
    assert [tree.judge(*paths), tree.move(*paths), tree.move(*paths)] == ["moved"] * 3
    assert read_tree_contents(media_dir) == {"/data/b/1": "/data/a/1"}


def test_different_file_on_target_volume_is_a_conflict(tmp_path, two_volumes):
    paths = "/data/a/1", "/data/b/1"
    tree = two_volumes(create_media_files(tmp_path, paths), remove_original=os.remove)
    for path in paths:
        os.utime(tree.locate(path), ns=(0, 0))
    with pytest.raises(FileExistsError):
        tree.move(*paths)
    assert tree.judge(*paths) == "conflict" and read_tree_contents(tmp_path) == dict(
        zip(paths, paths)
    )


def test_listing_finds_files_at_every_depth(spark, tmp_path):
    user_dir_by_path = {
        "/data/top": None,
        "/data/upload/loose": None,
        "/data/upload/A/_hidden": "A",
        "/data/library/a b/1/2/3/4/.x:\n": "a b",
        "/data/backups/A/1": None,
    }
    (tmp_path / "loop").symlink_to(tmp_path)
    rows = list_files(spark, create_media_files(tmp_path, user_dir_by_path)).collect()
    assert {row[:3] for row in rows} == {
        (path, user_dir, len(path)) for path, user_dir in user_dir_by_path.items()
    }
    assert len(rows) == len(user_dir_by_path) and all(row.modified_at for row in rows)
