"""Sort a queue of file moves into dependency order and execute it as a resumable job."""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.sizes import hot_key_rows
from ownershift.distributed.skew import lookup_join
from ownershift.errors import InvalidTable
from ownershift.operators.move_order import READY, build_move_steps, order_moves
from ownershift.schemas import CHAIN_PROGRESS
from ownershift.sources.media_tree import MediaTree, require_media_root
from ownershift.sources.move_chains import SEGMENT_KEY, run_chains
from ownershift.sources.scratch import scratch_scope, stage, store_with_metrics
from ownershift.sources.tables import empty_table
from ownershift.sources.workspace import DraftVersion, Workspace

log = logging.getLogger(__name__)

# Workspace note that stays set from the first rename of a run until its outcomes are committed.
_IN_PROGRESS_NOTE = "ordered_moves_under_way"


@scratch_scope()
def plan_move_order(
    workspace: Workspace, move_queue: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Write and return the ``ordered_move`` table without moving any files.

    All renames, including temporary ones, go to ``move_step``; moves that cannot run go to
    ``set_aside_move``. An interrupted run must finish first, as files may be at temporary paths.
    """
    with workspace.change() as draft:
        if draft.notes.get(_IN_PROGRESS_NOTE):
            raise InvalidTable(
                "the stored order of moves was stopped midway; finish it first"
            )
        ordered = draft.replace("ordered_move", order_moves(move_queue, media_file))
        not_ready = ordered.where(F.col("status") != READY)
        draft.replace_all(
            move_step=build_move_steps(
                ordered, uuid.uuid4().hex, hot_key_rows(draft.spark)
            ),
            set_aside_move=not_ready.select(
                "move_id", "old_path", "new_path", "status"
            ),
            chain_progress=empty_table(draft.spark, CHAIN_PROGRESS),
        )
    return ordered


def _run_pending_steps(draft: DraftVersion, steps: DataFrame, media_dir: str) -> None:
    """Run the ``steps`` that each chain segment has not completed yet and record its progress."""
    progress = draft.read("chain_progress")
    pending = steps.join(progress, SEGMENT_KEY, "left").where(
        "reached IS NULL OR phase > reached"
    )
    updates = stage(run_chains(pending, partial(MediaTree, media_dir)))
    draft.replace(
        "chain_progress",
        progress.join(updates, SEGMENT_KEY, "left_anti").union(updates),
    )


@scratch_scope()
def park_files(workspace: Workspace, media_dir: str) -> None:
    """Run phase 0: break cycles and split very long chains by moving files to temporary paths.

    This is committed separately because completed and unstarted cycles look the same on disk.
    """
    require_media_root(workspace.spark, media_dir)
    with workspace.change() as draft:
        temp_moves = draft.read("move_step").where("phase = 0")
        draft.notes[_IN_PROGRESS_NOTE] = True
    with workspace.change() as draft:
        _run_pending_steps(draft, temp_moves, media_dir)


def _get_move_outcomes(steps: DataFrame, progress: DataFrame) -> DataFrame:
    """Aggregate the one or two steps of each ready move into ``(move_id, status, message)``."""
    phase = F.col("phase")
    completed_phase = F.col("reached")
    message = F.max(F.when(phase == completed_phase + 1, F.col("message")))
    status = (
        F.when(message.isNotNull(), "error")
        .when(F.bool_and(phase <= completed_phase), "moved")
        .otherwise("held_back")
    )
    by_move = steps.join(progress, SEGMENT_KEY, "left").groupBy("move_id")
    return by_move.agg(status.alias("status"), message.alias("message"))


@scratch_scope()
def move_in_phases(workspace: Workspace, media_dir: str) -> DataFrame:
    """Execute the moves in the stored order and return the ``ordered_move_outcome`` table.

    A ready move ends as ``moved``, as ``error`` with a ``message``, or as ``held_back`` if a
    dependency failed; other moves keep their status. After an interruption or failure, a rerun
    resumes from the recorded progress, and rerunning a completed job moves nothing. Until then,
    files moved in phase 0 may remain at the temporary paths listed in ``move_step``.
    """
    park_files(workspace, media_dir)
    with workspace.change() as draft:
        steps = draft.read("move_step").where("phase > 0")
        blocked_chains = (
            draft.read("chain_progress")
            .where("reached < 0")
            .select("chain_id")
            .distinct()
        )
        _run_pending_steps(
            draft,
            lookup_join(steps, blocked_chains, "chain_id", "left_anti"),
            media_dir,
        )
        results = _get_move_outcomes(
            draft.read("move_step"), draft.read("chain_progress")
        )
        paths = draft.read("ordered_move").select("move_id", "old_path", "new_path")
        not_ready = draft.read("set_aside_move")
        outcomes, metrics = store_with_metrics(
            paths.join(results, "move_id").unionByName(
                not_ready, allowMissingColumns=True
            ),
            partial(draft.replace, "ordered_move_outcome"),
            failed=F.count_if(F.col("status") == "error"),
        )
        draft.notes[_IN_PROGRESS_NOTE] = False
    if metrics["failed"]:
        log.warning(
            "%(failed)d moves failed; run the job again once the cause is gone", metrics
        )
    return outcomes
