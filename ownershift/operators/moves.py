"""Validate file moves and track their progress."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.skew import lookup_join
from ownershift.functions.paths import (
    MEDIA_ROOT,
    normalize_path,
    has_parent_segment,
    is_under,
)
from ownershift.operators.ledger import get_ledger_key
from ownershift.schemas import MOVE_LOG, THUMB


def is_done() -> Column:
    """Check whether a move's ``status`` means that the file is at its catalog path."""
    return F.col("status").isin("noop", "moved", "copied", "already_moved")


def is_within_root(*columns: str, root: str = MEDIA_ROOT) -> Column:
    """Check that every path in ``columns`` is under the media root and has no ``..`` segment."""
    paths = map(F.col, columns)
    return reduce(
        and_, (is_under(path, root) & ~has_parent_segment(path) for path in paths)
    )


def validate_move_paths(moves: DataFrame, root: str = MEDIA_ROOT) -> DataFrame:
    """Add a ``status`` based on the paths alone; null means that a file system check is needed.

    ``error``: a path is null or escapes the media root. ``noop``: the paths are equal.
    ``conflict``: another move uses either path (exact match).
    """
    old_path = F.col("old_path")
    new_path = F.col("new_path")
    status = (
        F.when(old_path.isNull() | new_path.isNull(), "error")
        .when(old_path == new_path, "noop")
        .when(~is_within_root("old_path", "new_path", root=root), "error")
    )
    with_status = moves.withColumn("status", status)
    path_refs = with_status.where(F.col("status").isNull()).select(
        "kind", "row_id", F.explode(F.array(old_path, new_path)).alias("path")
    )
    shared_paths = (
        path_refs.groupBy("path").count().where(F.col("count") > 1).select("path")
    )
    conflict_keys = (
        lookup_join(path_refs, shared_paths, "path", "left_semi")
        .select("kind", "row_id")
        .distinct()
    )
    conflicts = conflict_keys.withColumn("clash", F.lit("conflict"))
    with_conflicts = with_status.join(conflicts, ["kind", "row_id"], "left")
    return with_conflicts.select(
        *moves.columns, F.coalesce("status", "clash").alias("status")
    )


def has_non_canonical_path() -> Column:
    """Check whether either path has an empty or ``.`` segment, which file systems ignore."""
    old_path = F.col("old_path")
    new_path = F.col("new_path")
    return (normalize_path(old_path) != old_path) | (
        normalize_path(new_path) != new_path
    )


def reject_aliased_moves(checked_moves: DataFrame) -> DataFrame:
    """Reject all but the first of any runnable moves that share a normalized path.

    Rejected moves get the status ``error``. The remaining moves touch disjoint files, so tasks can
    execute them in any order without locks.
    """
    move_key = F.struct("kind", "row_id").alias("move")
    normalized_paths = F.explode(
        F.array(normalize_path(F.col("old_path")), normalize_path(F.col("new_path")))
    )
    path_refs = checked_moves.where(F.col("status") == "moved").select(
        move_key, normalized_paths.alias("file")
    )
    first_moves = path_refs.groupBy("file").agg(F.min("move").alias("first"))
    rejected_keys = (
        lookup_join(path_refs, first_moves, "file")
        .where("move != first")
        .select("move.*")
        .distinct()
    )
    reason = F.lit("another move uses this file under a different spelling")
    with_reason = checked_moves.join(
        rejected_keys.withColumn("reason", reason), ["kind", "row_id"], "left"
    )
    status = F.when(F.isnull("reason"), F.col("status")).otherwise("error")
    updated_moves = with_reason.withColumns(
        {"status": status, "message": F.coalesce("reason", "message")}
    )
    return updated_moves.select(checked_moves.columns)


def build_log_rows(outcomes: DataFrame, run_id: int) -> DataFrame:
    """Build the ``move_log`` rows for one run, excluding no-op moves."""
    column_exprs = {
        "attempt_id": F.xxhash64(F.lit(run_id), "kind", "row_id"),
        "run_id": F.lit(run_id).cast("long"),
        "volume": F.lit(None).cast("string"),
        "exit_code": (~is_done()).cast("int"),
        "message": F.coalesce("message", "status"),
        "started_at": F.coalesce("started_at", F.current_timestamp()),
        "logged_at": F.current_timestamp(),
    }
    return (
        outcomes.where(F.col("status") != "noop")
        .withColumns(column_exprs)
        .select(MOVE_LOG.names)
    )


def record_progress(ledger: DataFrame, moves: DataFrame) -> DataFrame:
    """Count each ledger row's ``moves`` and ``moves_done`` from ``(kind, row_id, is_done)``.

    ``is_file_moved`` is set on an applied row once all its moves are done, and is never cleared.
    """
    key = get_ledger_key(ledger)
    ledger_moves = moves.where(
        (F.col("kind") == THUMB.name) == (key == "asset_file_id")
    )
    counts = ledger_moves.groupBy(F.col("row_id").alias(key)).agg(
        F.count("*").cast("int").alias("moves"),
        F.count_if("is_done").cast("int").alias("moves_done"),
    )
    is_complete = F.col("is_db_migrated") & (F.col("moves") == F.col("moves_done"))
    return (
        ledger.join(counts, key, "left")
        .fillna(0, ["moves", "moves_done"])
        .withColumn("is_file_moved", F.col("is_file_moved") | is_complete)
    )
