"""Queries that run each streaming job until it has processed all files in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownershift.arguments import Migration
from ownershift.operators.apply import with_current_values
from ownershift.plans.migration import MigrationJob
from ownershift.queries import examples
from ownershift.schemas import ASSET_PATH_COLUMNS, ASSET_PATHS
from ownershift.sources.tables import read_table_stream
from ownershift.sources.workspace import Workspace
from ownershift.streaming import applying, monitoring, planning


def stream_plan_assets(
    spark: SparkSession, data_dir: str, migration: Migration = examples.RECENT_UPLOADS
) -> DataFrame:
    """Incrementally plan the source account's uploads as they arrive."""
    job = MigrationJob(Workspace.over(spark, data_dir, ["app_user"]), migration)
    planning.start_asset_planning_stream(
        job, read_table_stream(spark, data_dir, "asset")
    ).awaitTermination()
    new_path_columns = (kind.new for kind in ASSET_PATHS)
    ledger_df = job.workspace.read("asset_ledger")
    return ledger_df.select(
        "asset_id", "new_owner_id", "old_original_path", *new_path_columns
    )


def stream_plan_files(
    spark: SparkSession, data_dir: str, migration: Migration = examples.WHOLE_ACCOUNT
) -> DataFrame:
    """Plan derived files as they arrive, whether they come before their asset or long after it."""
    job = MigrationJob(Workspace.over(spark, data_dir, ["app_user"]), migration)
    asset_stream, file_stream = (
        read_table_stream(spark, data_dir, name) for name in ("asset", "asset_file")
    )
    planning.start_file_planning_stream(
        job, asset_stream, file_stream
    ).awaitTermination()
    ledger_df = job.workspace.read("file_ledger")
    return ledger_df.select("asset_file_id", "asset_id", "old_path", "new_path")


def stream_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed ledger rows into the asset table, quarantining any that cannot be applied."""
    workspace = Workspace.over(spark, data_dir, ["asset"])
    ledger_stream = read_table_stream(spark, data_dir, "asset_ledger")
    applying.apply_arriving_rows(workspace, ledger_stream).awaitTermination()
    outcomes_df = workspace.read("applied_row").union(workspace.read("quarantined_row"))
    result_df = with_current_values(
        outcomes_df, "asset_id", workspace.read("asset"), "ownerId", *ASSET_PATH_COLUMNS
    )
    return result_df.select("asset_id", "outcome", "current.*")


def stream_saved_arguments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the migration request stream and track each source account's latest arguments."""
    workspace = Workspace.over(spark, data_dir, ["app_user"])
    request_stream = read_table_stream(spark, data_dir, "migration_request")
    monitoring.track_saved_arguments(workspace, request_stream).awaitTermination()
    request_columns = (
        "request_id",
        "dest_user",
        "asset_filter",
        "batch_size",
        "requested_at",
    )
    return workspace.read("source_arguments").select(
        "src_user", *request_columns, "plan_calls"
    )


def stream_move_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate file move attempts, failures and bytes moved over five-minute windows."""
    workspace = Workspace.new(spark)
    move_log_stream = read_table_stream(spark, data_dir, "move_log")
    monitoring.track_move_progress(workspace, move_log_stream).awaitTermination()
    return workspace.read("move_progress")


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming uploads so that a bulk import can be identified by its time range."""
    workspace = Workspace.new(spark)
    asset_stream = read_table_stream(spark, data_dir, "asset")
    monitoring.track_upload_sessions(workspace, asset_stream).awaitTermination()
    return workspace.read("upload_session")
