"""Queries that run individual migration steps over full tables.

Use them to trace, step by step, why an asset was excluded or how a path was derived.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.arguments import APPLY, Migration
from ownershift.errors import ApplyRefused
from ownershift.functions import commands, folders, paths
from ownershift.operators import (
    accounts,
    filters,
    guards,
    ledger,
    manifest,
    planning,
    reports,
    requests,
    selection,
)
from ownershift.plans import migration as phases
from ownershift.queries import examples
from ownershift.schemas import CATALOG_TABLES, LEDGER_TABLES, WORK_TABLES
from ownershift.sources.tables import read_table, read_tables
from ownershift.sources.workspace import Workspace

_ASSET_SUMMARY_COLUMNS = ("id", "ownerId", "originalPath")
_LEDGER_SUMMARY_COLUMNS = ("old_path", "new_path", "is_db_migrated", "is_file_moved")


def _resolve_handover(
    spark: SparkSession, data_dir: str, migration: Migration
) -> folders.OwnershipTransfer:
    return accounts.resolve_users(read_table(spark, data_dir, "app_user"), migration)


def _load_saved_migration(spark: SparkSession, data_dir: str) -> Migration:
    return ledger.require_saved_migration(
        read_table(spark, data_dir, "migration_state")
    )


def _plan_assets(spark: SparkSession, data_dir: str, migration: Migration) -> DataFrame:
    load_table = partial(read_table, spark, data_dir)
    transfer = _resolve_handover(spark, data_dir, migration)
    selected_df = selection.select_assets(
        load_table("asset"),
        transfer.src,
        migration.asset_filter,
        migration.batch_size,
        load_table,
    )
    return planning.plan_assets(selected_df, transfer)


def _transform_ledgers(
    spark: SparkSession, data_dir: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    ledgers = read_tables(spark, data_dir, *LEDGER_TABLES)
    return ledger.union_ledgers(*map(transform, ledgers), *_LEDGER_SUMMARY_COLUMNS)


def _rewrite_path_column(
    spark: SparkSession,
    data_dir: str,
    table: str,
    column: str,
    rewrite: Callable[[Column, folders.OwnershipTransfer], Column],
) -> DataFrame:
    new_path = rewrite(
        F.col(column), _resolve_handover(spark, data_dir, examples.WHOLE_ACCOUNT)
    )
    df = read_table(spark, data_dir, table)
    return df.select("id", column, new_path).toDF("id", "old_path", "new_path")


def scan_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each catalog table with its schema and return its row count and ID range."""
    summaries = (
        df.agg(F.lit(name), F.count("*"), F.min("id"), F.max("id"))
        for name, df in zip(
            CATALOG_TABLES, read_tables(spark, data_dir, *CATALOG_TABLES)
        )
    )
    return reduce(DataFrame.union, summaries).toDF(
        "table_name", "row_count", "first_id", "last_id"
    )


def filter_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all assets owned by the source account."""
    src_account = _resolve_handover(spark, data_dir, examples.WHOLE_ACCOUNT).src
    src_assets_df = selection.filter_owner(
        read_table(spark, data_dir, "asset"), src_account
    )
    return src_assets_df.select(*_ASSET_SUMMARY_COLUMNS)


def filter_expression(
    spark: SparkSession, data_dir: str, asset_filter: str = examples.RECENT
) -> DataFrame:
    """Return the assets that match a filter expression, regardless of owner."""
    load_table = partial(read_table, spark, data_dir)
    filtered_df = filters.filter_expression(
        load_table("asset"), asset_filter, load_table
    )
    return filtered_df.select(*_ASSET_SUMMARY_COLUMNS)


def filter_internal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that are not in an external library."""
    return selection.filter_internal(read_table(spark, data_dir, "asset")).select(
        *_ASSET_SUMMARY_COLUMNS
    )


def filter_media_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets whose original path is under the media root."""
    return selection.filter_media_root(read_table(spark, data_dir, "asset")).select(
        *_ASSET_SUMMARY_COLUMNS
    )


def next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assets that the saved migration's next plan would select."""
    plan_df = _plan_assets(spark, data_dir, _load_saved_migration(spark, data_dir))
    return plan_df.select("asset_id", "old_original_path")


def join_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each asset to its owner's email and storage label."""
    joined_df = accounts.join_owner(*read_tables(spark, data_dir, "asset", "app_user"))
    return joined_df.select("id", "ownerId", "email", "label")


def join_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the derived files of all assets in the stored ledger."""
    derived_files_df = selection.join_children(
        *read_tables(spark, data_dir, "asset_file", "asset_ledger")
    )
    return derived_files_df.select("id", "assetId", "type", "path")


def owner_overview(
    spark: SparkSession, data_dir: str, migration: Migration = examples.RECENT_UPLOADS
) -> DataFrame:
    """Count the source account's assets that match the migration's filter."""
    asset_df, user_df = read_tables(spark, data_dir, "asset", "app_user")
    return reports.count_assets_by_owner(
        asset_df, user_df, migration.asset_filter, migration.src_user
    )


def rewrite_original(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and rewritten original path of each asset."""
    return _rewrite_path_column(
        spark, data_dir, "asset", "originalPath", folders.rewrite_original
    )


def rewrite_encoded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and rewritten transcoded video path of each asset."""
    return _rewrite_path_column(
        spark, data_dir, "asset", "encodedVideoPath", folders.rewrite_encoded
    )


def rewrite_sidecar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and rewritten sidecar path of each asset."""
    return _rewrite_path_column(
        spark, data_dir, "asset", "sidecarPath", folders.rewrite_sidecar
    )


def rewrite_thumb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and rewritten path of each derived file."""
    return _rewrite_path_column(
        spark, data_dir, "asset_file", "path", folders.rewrite_thumb
    )


def dirname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog path with its parent directory."""
    paths_df = manifest.get_catalog_paths(
        *read_tables(spark, data_dir, "asset", "asset_file")
    )
    return paths_df.withColumn("directory", paths.dirname(F.col("path")))


def move_command(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each move command with shell escaping and flag whether the stored command matches."""
    moves_df = manifest.get_ledger_moves(*read_tables(spark, data_dir, *LEDGER_TABLES))
    safe_command = commands.move_command(F.col("old_path"), F.col("new_path"))
    stored_is_safe = safe_command.eqNullSafe(F.col("command")).alias("stored_is_safe")
    return moves_df.select(
        "kind", "row_id", safe_command.alias("safe_command"), stored_is_safe
    )


def optional_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each planned asset's sidecar and transcoded video move commands, if any."""
    plan_df = _plan_assets(spark, data_dir, examples.WHOLE_ACCOUNT)
    return plan_df.select("asset_id", "mv_command_sidecar", "mv_command_encoded")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored asset ledger plus any new rows from the saved migration's next plan."""
    plan_df = _plan_assets(spark, data_dir, _load_saved_migration(spark, data_dir))
    merged_df = ledger.insert_if_absent(
        read_table(spark, data_dir, "asset_ledger"), plan_df
    )
    return merged_df.drop("created_at")


def args_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each queued request would reset the stored ledgers if it ran now.

    Invalid requests never trigger a reset. Before the first plan, every valid request does.
    """
    request_df, user_df = read_tables(spark, data_dir, "migration_request", "app_user")
    saved_migration = ledger.get_saved_migration(
        read_table(spark, data_dir, "migration_state")
    )
    validated_df = requests.validate_calls(request_df, user_df)
    return validated_df.select(
        "request_id", requests.would_reset(saved_migration).alias("changed")
    )


def filter_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending ledger rows that the next apply would write."""
    return _transform_ledgers(spark, data_dir, ledger.filter_pending)


def filter_unmoved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger rows whose files are not marked as moved."""
    return _transform_ledgers(spark, data_dir, ledger.filter_unmoved)


def mark_migrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both ledgers marked as migrated, as they would be after an apply."""
    return _transform_ledgers(spark, data_dir, ledger.mark_migrated)


def order_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file ledger sorted in export order."""
    sorted_df = read_table(spark, data_dir, "file_ledger").orderBy("asset_file_id")
    return sorted_df.select("asset_file_id", "asset_id", "old_path", "new_path")


def move_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored move manifest with each move's old path, new path and migration status."""
    return manifest.move_manifest(*read_tables(spark, data_dir, *LEDGER_TABLES))


def plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the assets, derived files and moves to review."""
    stats_df = reports.compute_plan_stats(*read_tables(spark, data_dir, *LEDGER_TABLES))
    counts_df = stats_df.select("asset_pending", "asset_file_pending", "move_count")
    return counts_df.toDF("asset_count", "asset_file_count", "move_count")


def duplicate_guard(
    spark: SparkSession,
    data_dir: str,
    migration: Migration = examples.OVERLAPPING_ACCOUNTS,
) -> DataFrame:
    """Return the violations that would block a migration's apply, without writing anything."""
    asset_df, asset_file_df = read_tables(spark, data_dir, "asset", "asset_file")
    transfer = _resolve_handover(spark, data_dir, migration)
    asset_plan_df = _plan_assets(spark, data_dir, migration)
    file_plan_df = planning.plan_asset_files(
        selection.join_children(asset_file_df, asset_plan_df), transfer
    )
    return guards.find_apply_violations(
        asset_df, asset_file_df, asset_plan_df, file_plan_df, transfer
    )


def migrate(spark: SparkSession, data_dir: str, op: str = APPLY) -> DataFrame:
    """Run one phase of the saved migration through the entry point and return its move manifest."""
    workspace = Workspace.over(spark, data_dir, (*CATALOG_TABLES, *WORK_TABLES))
    with suppress(ApplyRefused):
        return phases.migrate(workspace, _load_saved_migration(spark, data_dir), op)
    return manifest.move_manifest(*workspace.latest().ledgers())
