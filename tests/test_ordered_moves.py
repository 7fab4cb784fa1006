"""Move chains, swaps and cycles run in dependency order and are safe to interrupt or rerun."""

from functools import partial

import pytest

from ownershift import (
    InvalidTable,
    MediaTree,
    Workspace,
    move_in_phases,
    plan_move_order,
)
from ownershift.distributed.sizes import HOT_KEY_ROWS
from ownershift.plans.ordered_moves import park_files
from ownershift.session import scoped_settings
from ownershift.sources.move_chains import run_chains
from tests.support import (
    create_media_files,
    create_df,
    collect_as_dict,
    read_tree_contents,
)

# Move ID -> (old name, new name, expected status, expected phase).
MOVES = {
    1: ("c1", "c2", "ready", 3),
    2: ("c3", "new/c4", "ready", 1),
    3: ("c2", "c3", "ready", 2),
    4: ("s1", "s2", "ready", 2),
    5: ("s2", "s1", "ready", 1),
    6: ("r2", "r3", "ready", 3),
    7: ("r1", "r2", "ready", 1),
    8: ("r3", "r1", "ready", 2),
    9: ("s1", "s2", "repeat", None),
    10: ("c1", "c1", "noop", None),
    11: ("c1", "x//y", "invalid", None),
    12: ("absent", "c2", "missing", None),
    13: ("torn", "t1", "conflict", None),
    14: ("torn", "t2", "conflict", None),
    15: ("b1", "torn", "blocked", None),
    16: ("b2", "b1", "blocked", None),
    17: ("b3", "stays", "blocked", None),
}
FILES = {f"/data/{old}" for old, *_ in MOVES.values()} - {"/data/absent"} | {
    "/data/stays"
}
TARGETS = {
    f"/data/{old}": f"/data/{new}" for old, new, _, phase in MOVES.values() if phase
}
EXPECTED_TREE = {TARGETS.get(path, path): path for path in FILES}


@pytest.fixture
def tables(spark):
    queue = [
        {"move_id": move_id, "old_path": f"/data/{old}", "new_path": f"/data/{new}"}
        for move_id, (old, new, *_) in MOVES.items()
    ]
    listing = [{"path": path} for path in FILES] * 2
    return create_df(spark, "move_queue", queue), create_df(
        spark, "media_file", listing
    )


@pytest.fixture
def workspace(spark, tables):
    workspace = Workspace.new(spark)
    plan_move_order(workspace, *tables)
    return workspace


def test_assigns_status_and_phase_to_each_move(workspace):
    ordered = workspace.read("ordered_move").collect()
    assert {r.move_id: (r.status, r.phase) for r in ordered} == {
        n: m[2:] for n, m in MOVES.items()
    }
    assert {row.move_id for row in ordered if row.parked} == {4, 6}
    move_id_by_temp_path = collect_as_dict(
        workspace.read("move_step").where("phase = 0"), "new_path", "move_id"
    )
    assert (
        sorted(move_id_by_temp_path.values()) == [4, 6]
        and not FILES & move_id_by_temp_path.keys()
    )
    assert workspace.read("set_aside_move").count() == 9


@pytest.mark.parametrize("last_phase", [1, 3])
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    workspace, tables, tmp_path, last_phase
):
    media_dir = create_media_files(tmp_path, FILES)
    park_files(workspace, media_dir)
    steps_before_failure = workspace.read("move_step").where(
        f"phase BETWEEN 1 AND {last_phase}"
    )
    run_chains(steps_before_failure, partial(MediaTree, media_dir)).collect()
    with pytest.raises(InvalidTable, match="stopped midway"):
        plan_move_order(workspace, *tables)
    for _ in range(2):
        outcomes = move_in_phases(Workspace(workspace.spark, workspace.root), media_dir)
        assert read_tree_contents(media_dir) == EXPECTED_TREE
    assert outcomes.where("status = 'moved'").count() == len(TARGETS)


def test_long_chains_and_cycles_are_split_into_segments(spark, tables, tmp_path):
    workspace = Workspace.new(spark)
    with scoped_settings(spark, {HOT_KEY_ROWS: "2"}):
        plan_move_order(workspace, *tables)
    steps = workspace.read("move_step").where("phase > 0")
    assert (
        steps.groupBy("chain_id", "stretch").count().agg({"count": "max"}).first()[0]
        == 2
    )
    move_in_phases(workspace, create_media_files(tmp_path, FILES))
    assert read_tree_contents(tmp_path) == EXPECTED_TREE


def test_failed_move_blocks_only_dependent_moves(workspace, tmp_path):
    media_dir = create_media_files(tmp_path, [*FILES, "/data/new/c4"])
    statuses = collect_as_dict(
        move_in_phases(workspace, media_dir), "move_id", "status"
    )
    assert [statuses[move_id] for move_id in (2, 3, 1)] == [
        "error",
        "held_back",
        "held_back",
    ]
    assert {statuses[move_id] for move_id in range(4, 9)} == {"moved"}
    assert read_tree_contents(media_dir)["/data/new/c4"] == "/data/new/c4"
    (tmp_path / "new" / "c4").unlink()
    move_in_phases(workspace, media_dir)
    assert read_tree_contents(media_dir) == EXPECTED_TREE
