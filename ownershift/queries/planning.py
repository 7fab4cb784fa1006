"""Dry-run queries that write ledgers and review files without modifying the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.arguments import Migration
from ownershift.operators.ledger import union_ledgers, get_ledger_key
from ownershift.plans.migration import MigrationJob, migrate
from ownershift.plans.steps import export_review, read_exported_review
from ownershift.queries import examples
from ownershift.schemas import ASSET_PATHS, CATALOG_TABLES, LEDGER_TABLES, WORK_TABLES
from ownershift.sources.workspace import Workspace


def _flag_new_rows(ledger: DataFrame, new_rows: DataFrame) -> DataFrame:
    join_key = get_ledger_key(ledger)
    flags = new_rows.select(join_key, F.lit(True).alias("is_new"))
    return ledger.join(flags, join_key, "left").fillna({"is_new": False})


def plan_assets(
    spark: SparkSession, data_dir: str, migration: Migration = examples.WHOLE_ACCOUNT
) -> DataFrame:
    """Record the old and new owner, paths and move commands for each asset in a migration."""
    workspace = Workspace.over(spark, data_dir, ("app_user", "asset"))
    MigrationJob(workspace, migration).plan()
    return workspace.read("asset_ledger").select(
        "asset_id",
        "old_owner_id",
        "new_owner_id",
        "old_original_path",
        "new_original_path",
        "old_encoded_video_path",
        "new_encoded_video_path",
        "old_sidecar_path",
        "new_sidecar_path",
        "mv_command_original",
        "mv_command_sidecar",
        "mv_command_encoded",
        "is_db_migrated",
        "is_file_moved",
    )


def plan_asset_files(
    spark: SparkSession, data_dir: str, migration: Migration = examples.WHOLE_ACCOUNT
) -> DataFrame:
    """Plan a migration and return the ledger rows for its assets' thumbnails and previews."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    MigrationJob(workspace, migration).plan()
    return workspace.read("file_ledger").select(
        "asset_file_id",
        "asset_id",
        "old_path",
        "new_path",
        "mv_command_thumb",
        "is_db_migrated",
        "is_file_moved",
    )


def plan_move_commands(
    spark: SparkSession,
    data_dir: str,
    migration: Migration = examples.RECENT_UPLOADS,
    op: str = " PLAN ",
) -> DataFrame:
    """Call the plan-or-apply entry point and return the file move commands."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    return migrate(workspace, migration, op).select("kind", "row_id", "command")


def plan_resume_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the saved migration's next batch to its asset ledger and flag the new rows."""
    tables = ("app_user", "asset", "migration_state", "asset_ledger")
    workspace = Workspace.over(spark, data_dir, tables)
    new_rows = MigrationJob.from_saved(workspace).plan().assets
    new_path_columns = (kind.new for kind in ASSET_PATHS)
    return _flag_new_rows(workspace.read("asset_ledger"), new_rows).select(
        "asset_id", "old_original_path", *new_path_columns, "is_db_migrated", "is_new"
    )


def plan_resume_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan derived files added since the last plan, including those of already migrated assets."""
    workspace = Workspace.over(
        spark, data_dir, ("app_user", "asset_file", *WORK_TABLES)
    )
    job = MigrationJob.from_saved(workspace)
    with workspace.change() as draft:
        new_rows = job.add_ledger_files(draft)
    return _flag_new_rows(workspace.read("file_ledger"), new_rows).select(
        "asset_file_id", "asset_id", "old_path", "new_path", "is_db_migrated", "is_new"
    )


def plan_changed_arguments(
    spark: SparkSession, data_dir: str, migration: Migration = examples.NEW_DESTINATION
) -> DataFrame:
    """Plan a migration with new arguments, which first truncates the existing work tables."""
    workspace = Workspace.over(spark, data_dir, (*CATALOG_TABLES, *WORK_TABLES))
    MigrationJob(workspace, migration).plan()
    return union_ledgers(
        *workspace.latest().ledgers(), "old_path", "new_path", "is_db_migrated"
    )


def plan_with_skips(
    spark: SparkSession,
    data_dir: str,
    migration: Migration = examples.OVERLAPPING_ACCOUNTS,
) -> DataFrame:
    """Plan a migration, skipping duplicates and unsafe paths so that the rest can be applied."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    planned = MigrationJob(workspace, migration).plan_with_skips()
    assets = planned.assets.unionByName(workspace.read("skipped_asset"))
    files = planned.files.unionByName(workspace.read("skipped_file"))
    return union_ledgers(assets, files, "asset_id", "is_skipped", "skip_reason")


def plan_with_linked_assets(
    spark: SparkSession, data_dir: str, migration: Migration = examples.RECENT_UPLOADS
) -> DataFrame:
    """Expand a selection so that no live photo, stack or duplicate group is split, then plan it."""
    workspace = Workspace.over(spark, data_dir, ("app_user", "asset"))
    hop_counts = MigrationJob(workspace, migration).plan_with_linked_assets()
    planned = workspace.read("asset_ledger").select("asset_id", "new_original_path")
    return hop_counts.join(planned, "asset_id")


def plan_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pending rows of both ledgers to review files and read them back."""
    workspace = Workspace.over(spark, data_dir, LEDGER_TABLES)
    with workspace.change() as draft:
        export_review(draft, *draft.ledgers())
    output_columns = (
        "asset_id",
        "old_path",
        "new_path",
        "new_sidecar_path",
        "new_encoded_video_path",
    )
    return union_ledgers(*read_exported_review(workspace.latest()), *output_columns)
