"""Analyze the log of past move attempts. Rows with the same ``attempt_id`` are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.skew import lookup_join
from ownershift.operators.manifest import get_ledger_moves, get_outstanding_moves

_PATH_PAIR_COLUMNS = ["old_path", "new_path"]


def succeeded() -> Column:
    """Return true if an attempt exited with code 0, and false if it failed or was killed."""
    return F.col("exit_code").eqNullSafe(0)


def deduplicate_attempts(move_log: DataFrame, *columns: str) -> DataFrame:
    """Return ``(attempt_id, *columns)`` with redelivered log rows removed."""
    return move_log.select("attempt_id", *columns).distinct()


def _sum_bytes_moved() -> Column:
    total = F.sum(F.when(succeeded(), F.col("size_bytes")))
    return F.coalesce(total, F.lit(0)).alias("bytes_moved")


def get_logged_progress(
    asset_ledger: DataFrame, file_ledger: DataFrame, move_log: DataFrame
) -> DataFrame:
    """Return ``(kind, row_id, is_done)``. A move is done if it is a no-op or has ever succeeded."""
    successes = (
        move_log.where(succeeded())
        .select(*_PATH_PAIR_COLUMNS, F.lit(True).alias("logged"))
        .distinct()
    )
    is_done = F.coalesce("logged", F.col("old_path") == F.col("new_path"), F.lit(False))
    moves = lookup_join(
        get_ledger_moves(asset_ledger, file_ledger),
        successes,
        _PATH_PAIR_COLUMNS,
        spread_by=["row_id"],
    )
    return moves.select("kind", "row_id", is_done.alias("is_done"))


def retry_list(
    asset_ledger: DataFrame, file_ledger: DataFrame, move_log: DataFrame
) -> DataFrame:
    """Return outstanding moves that never succeeded, with their attempt count and last attempt."""
    outstanding = get_outstanding_moves(asset_ledger, file_ledger).where(
        F.col("old_path") != F.col("new_path")
    )
    filtered_log = prefilter_by_keys(move_log, outstanding.select(_PATH_PAIR_COLUMNS))
    attempts = deduplicate_attempts(
        filtered_log, *_PATH_PAIR_COLUMNS, "started_at", "exit_code", "message"
    )
    history = attempts.groupBy(*_PATH_PAIR_COLUMNS).agg(
        F.count("*").alias("attempts"),
        F.count_if(succeeded()).alias("successes"),
        F.max(F.struct("started_at", "attempt_id", "exit_code", "message")).alias(
            "last"
        ),
    )
    return (
        lookup_join(outstanding, history, _PATH_PAIR_COLUMNS)
        .fillna(0, ["attempts", "successes"])
        .where(F.col("successes") == 0)
        .select(
            *outstanding.columns,
            "attempts",
            F.col("last.started_at").alias("last_started_at"),
            F.col("last.exit_code").alias("last_exit_code"),
            F.col("last.message").alias("last_message"),
        )
    )


def run_summary(move_log: DataFrame) -> DataFrame:
    """Summarize each run. ``repeats`` counts attempts at moves that had already succeeded."""
    sort_key = F.struct("started_at", "attempt_id")
    successes = move_log.where(succeeded())
    first_successes = successes.groupBy(*_PATH_PAIR_COLUMNS).agg(
        F.min(sort_key).alias("done_at")
    )
    attempts = deduplicate_attempts(
        move_log, "run_id", *_PATH_PAIR_COLUMNS, "started_at", "exit_code", "size_bytes"
    )
    return (
        lookup_join(
            attempts,
            first_successes,
            _PATH_PAIR_COLUMNS,
            spread_by=["attempt_id"],
            like=move_log,
        )
        .groupBy("run_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(succeeded()).alias("succeeded"),
            F.count_if(F.col("exit_code") != 0).alias("failed"),
            F.count_if(F.col("exit_code").isNull()).alias("killed"),
            F.count_if(F.col("done_at") < sort_key).alias("repeats"),
            _sum_bytes_moved(),
            F.min("started_at").alias("first_at"),
            F.max("started_at").alias("last_at"),
        )
    )


def aggregate_progress_by_window(
    attempts: DataFrame, window_duration: str
) -> DataFrame:
    """Aggregate outcomes and bytes per run and time window. ``attempts`` must be deduplicated."""
    grouped = attempts.groupBy(
        "run_id", F.window("started_at", window_duration).start.alias("window_start")
    )
    return grouped.agg(
        F.count_if(succeeded()).alias("succeeded"),
        F.count_if(~succeeded()).alias("not_succeeded"),
        _sum_bytes_moved(),
    )
