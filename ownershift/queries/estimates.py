"""Estimates, samples and a duration model for migrations too large to measure or review in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownershift.operators import duration_model, estimates
from ownershift.operators.manifest import move_manifest
from ownershift.operators.requests import get_active_requests
from ownershift.plans.durations import train_duration_model
from ownershift.schemas import LEDGER_TABLES
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table, read_tables
from ownershift.sources.workspace import Workspace


def approx_batch_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each large account into eight id ranges of approximately equal size."""
    return estimates.batch_boundaries(read_table(spark, data_dir, "asset"))


def approx_duplicate_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen active migration requests for content that may already exist in the destination."""
    queue, app_user, asset = read_tables(
        spark, data_dir, "migration_request", "app_user", "asset"
    )
    active_requests = stage(
        get_active_requests(queue, app_user).select("src_id", "dest_id")
    )
    return estimates.screen_duplicates(asset, active_requests)


def approx_file_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate file size quantiles for each directory tree."""
    return estimates.file_size_quantiles(read_table(spark, data_dir, "media_file"))


def approx_directory_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of files and directories to move for each account folder."""
    return estimates.directory_counts(read_table(spark, data_dir, "media_file"))


def plan_review_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample pending moves, stratified by kind, for a plan too large to review in full."""
    return estimates.sample_for_review(
        *read_tables(spark, data_dir, *LEDGER_TABLES), size, seed
    )


def move_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a duration model on past moves and return predictions for the held-out attempts."""
    predictions = train_duration_model(
        Workspace.new(spark), read_table(spark, data_dir, "move_log")
    )
    return predictions.select("attempt_id", "duration_ms", "predicted_ms")


def move_time_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the duration of the stored ledgers' outstanding moves from the move history."""
    moves = move_manifest(*read_tables(spark, data_dir, *LEDGER_TABLES))
    return duration_model.forecast(
        moves, *read_tables(spark, data_dir, "media_file", "move_log")
    )
