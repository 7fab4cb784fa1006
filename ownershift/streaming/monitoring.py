"""Streaming aggregations over the request queue, in-progress file moves and uploads."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ownershift.operators.move_history import aggregate_progress_by_window
from ownershift.operators.requests import (
    filter_handover_plans,
    latest_call,
    validate_calls,
)
from ownershift.operators.sessions import (
    SESSION_GAP,
    UPLOADER_KEY,
    merge_sessions,
    to_single_upload_sessions,
)
from ownershift.session import run_concurrently
from ownershift.sources.workspace import DraftVersion, Workspace
from ownershift.streaming.deliveries import deduplicate_stream
from ownershift.streaming.sink import start_merge_stream, upsert


def track_saved_arguments(
    workspace: Workspace, calls: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain each source user's latest plan call and plan call count in ``source_arguments``.

    A late-arriving older call never overwrites a newer one. Calls with an invalid op or an unknown
    account are appended to ``quarantined_call``.
    """

    def aggregate_calls(df: DataFrame) -> DataFrame:
        latest = latest_call("dest_user", "asset_filter", "batch_size").alias("latest")
        per_source = df.groupBy("src_user").agg(
            latest, F.sum("plan_calls").alias("plan_calls")
        )
        return per_source.select("src_user", "latest.*", "plan_calls")

    def merge_batch(draft: DraftVersion, batch: DataFrame) -> None:
        validated = validate_calls(batch, draft.read("app_user"))
        plans = filter_handover_plans(validated).select(batch.columns)
        updates = plans.drop("op").withColumn("plan_calls", F.lit(1))
        invalid_calls = validated.where(~F.col("status").isin("ok", "invalid_batch"))
        run_concurrently(
            draft.spark,
            lambda: upsert(
                draft, "source_arguments", updates, ["src_user"], aggregate_calls
            ),
            lambda: draft.append("quarantined_call", invalid_calls),
        )

    return start_merge_stream(
        deduplicate_stream(calls), workspace, "saved_arguments", merge_batch, every
    )


def track_move_progress(
    workspace: Workspace,
    move_log: DataFrame,
    width: str = "5 minutes",
    every: str | None = None,
) -> StreamingQuery:
    """Maintain success, failure and byte counts per run and time window in ``move_progress``."""
    key_columns = ["run_id", "window_start"]

    def sum_counters(df: DataFrame) -> DataFrame:
        counters = (
            F.sum(name).alias(name) for name in df.columns if name not in key_columns
        )
        return df.groupBy(*key_columns).agg(*counters)

    def merge_batch(draft: DraftVersion, batch: DataFrame) -> None:
        upsert(
            draft,
            "move_progress",
            aggregate_progress_by_window(batch, width),
            key_columns,
            sum_counters,
        )

    attempts = move_log.select(
        "attempt_id", "run_id", "started_at", "exit_code", "size_bytes"
    )
    return start_merge_stream(
        deduplicate_stream(attempts), workspace, "move_progress", merge_batch, every
    )


def track_upload_sessions(
    workspace: Workspace,
    assets: DataFrame,
    gap: timedelta = SESSION_GAP,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize uploads by owner and device, and upsert the sessions into ``upload_session``.

    The stored sessions are the only state, so a late upload can still merge two of them.
    """

    def merge_batch(draft: DraftVersion, batch: DataFrame) -> None:
        upsert(
            draft,
            "upload_session",
            batch,
            UPLOADER_KEY,
            partial(merge_sessions, gap=gap),
        )

    return start_merge_stream(
        to_single_upload_sessions(assets),
        workspace,
        "upload_sessions",
        merge_batch,
        every,
    )
