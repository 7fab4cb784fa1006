"""Move the files of applied ledger rows and record completed moves."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.functions.paths import MEDIA_ROOT
from ownershift.operators.manifest import get_outstanding_moves
from ownershift.operators.move_history import get_logged_progress
from ownershift.operators.moves import (
    build_log_rows,
    has_non_canonical_path,
    is_done,
    record_progress,
    validate_move_paths,
    reject_aliased_moves,
)
from ownershift.plans.steps import unmoved_note_key
from ownershift.schemas import LEDGER_TABLES
from ownershift.session import run_concurrently
from ownershift.sources.media_tree import (
    MediaTree,
    TreeConstructor,
    check_moves,
    execute_moves,
    require_media_root,
)
from ownershift.sources.scratch import stage, store_with_metrics
from ownershift.sources.workspace import DraftVersion, Workspace

log = logging.getLogger(__name__)


def run_moves(
    moves: DataFrame,
    media_dir: str,
    write_outcomes: Callable[[DataFrame], DataFrame],
    media_root: str = MEDIA_ROOT,
    tree_factory: TreeConstructor = MediaTree,
) -> DataFrame:
    """Execute ``(kind, row_id, old_path, new_path)`` moves, saving statuses via ``write_outcomes``.

    All moves are validated and the results materialized before any file is touched, so a retried
    task reports what the first attempt would have. No file is overwritten, and a failed move does
    not stop the others.
    """
    require_media_root(moves.sparkSession, media_dir)
    media_root = media_root.rstrip("/")
    open_tree = partial(tree_factory, media_dir, media_root)
    is_runnable = F.col("status") == "moved"
    checked_moves, check_metrics = store_with_metrics(
        check_moves(validate_move_paths(moves, media_root), open_tree),
        odd=F.count_if(is_runnable & has_non_canonical_path()),
    )
    if check_metrics["odd"]:
        checked_moves = stage(reject_aliased_moves(checked_moves))
    runnable_moves = checked_moves.where(is_runnable).withColumn(
        "status", F.lit(None).cast("string")
    )
    outcomes, counts = store_with_metrics(
        execute_moves(runnable_moves, open_tree).union(
            checked_moves.where(~is_runnable)
        ),
        write_outcomes,
        all=F.count("*"),
        failed=F.count_if(~is_done()),
    )
    if not counts["all"]:
        log.warning("there were no files to move")
    elif counts["failed"]:
        log.warning("%(failed)d of %(all)d moves failed; their status says why", counts)
    return outcomes


def _flag_moved_rows(draft: DraftVersion, progress: DataFrame) -> list[DataFrame]:
    ledgers_with_counts = [
        record_progress(ledger, progress) for ledger in draft.ledgers()
    ]
    updated_ledgers = (
        ledger.drop("moves", "moves_done") for ledger in ledgers_with_counts
    )
    draft.replace_all(**dict(zip(LEDGER_TABLES, updated_ledgers)))
    return ledgers_with_counts


def _log_attempts(draft: DraftVersion, outcomes: DataFrame) -> None:
    """Append to ``move_log``, using a timestamp run id to avoid collisions with an attached log."""
    draft.append("move_log", build_log_rows(outcomes, run_id=time.time_ns() // 10**6))


def move_files(
    workspace: Workspace, media_dir: str, tree_factory: TreeConstructor = MediaTree
) -> DataFrame:
    """Move files to their paths in the committed catalog and return each move's status.

    Depends only on the ledgers and the media tree, so it is safe to rerun after an interruption: a
    file already at its destination counts as done. Every attempt is appended to ``move_log``.
    ``tree_factory`` opens the media tree in each task; see ``MediaTree`` for cross-filesystem moves.
    """
    with workspace.change() as draft:
        moves = get_outstanding_moves(*draft.ledgers())
        media_root = draft.notes.get("media_root", MEDIA_ROOT)
        outcomes = run_moves(
            moves,
            media_dir,
            partial(draft.replace, "move_outcome"),
            media_root,
            tree_factory,
        )
        run_concurrently(
            draft.spark,
            lambda: _flag_moved_rows(draft, outcomes.withColumn("is_done", is_done())),
            lambda: _log_attempts(draft, outcomes),
        )
    return outcomes


def move_listed_files(
    workspace: Workspace,
    table: str,
    media_dir: str,
    version: int | None = None,
    media_root: str = MEDIA_ROOT,
    tree_factory: TreeConstructor = MediaTree,
) -> DataFrame:
    """Execute a stored move manifest, such as one from a rollback or bulk job; safe to rerun.

    Use ``version`` to read a manifest that a later job has replaced. If the manifest covers several
    media roots, only the moves for ``media_root`` are executed.
    """
    manifest = workspace.read(table, version)
    if "media_root" in manifest.columns:
        manifest = manifest.where(F.col("media_root") == media_root)
    moves = manifest.select("kind", "row_id", "old_path", "new_path")
    with workspace.change() as draft:
        if version is None:
            draft.notes.pop(unmoved_note_key(table), None)
        write_outcomes = partial(draft.replace, "move_outcome")
        outcomes = run_moves(moves, media_dir, write_outcomes, media_root, tree_factory)
        _log_attempts(draft, outcomes)
    return outcomes


def record_logged_moves(workspace: Workspace, move_log: DataFrame) -> list[DataFrame]:
    """Flag the ledger rows whose moves an external process has logged as complete.

    Returns both ledgers with each row's ``moves`` and ``moves_done`` counts.
    """
    with workspace.change() as draft:
        return _flag_moved_rows(
            draft, stage(get_logged_progress(*draft.ledgers(), move_log))
        )
