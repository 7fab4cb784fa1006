"""Queries that repair audit findings and list the directories a migration leaves empty."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownershift.arguments import Migration
from ownershift.operators import repairs
from ownershift.operators.ledger import union_ledgers
from ownershift.operators.manifest import get_outstanding_moves
from ownershift.plans import repairs as jobs
from ownershift.plans.migration import MigrationJob
from ownershift.queries import examples
from ownershift.schemas import CATALOG_TABLES, LEDGER_TABLES, WORK_TABLES
from ownershift.sources.tables import read_table, read_tables
from ownershift.sources.workspace import Workspace


def refresh_stale_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replan or drop pending rows made stale by catalog edits and return their new paths."""
    workspace = Workspace.over(spark, data_dir, (*CATALOG_TABLES, *WORK_TABLES))
    actions = jobs.refresh_plan(MigrationJob.from_saved(workspace))
    ledger_rows = union_ledgers(*workspace.latest().ledgers(), "old_path", "new_path")
    return actions.join(ledger_rows, ["ledger", "row_id"], "left")


def plan_with_free_targets(
    spark: SparkSession,
    data_dir: str,
    migration: Migration = examples.OVERLAPPING_ACCOUNTS,
) -> DataFrame:
    """Plan a migration and resolve target path collisions by renaming the affected files."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    MigrationJob(workspace, migration).plan()
    return jobs.resolve_target_collisions(
        workspace, read_table(spark, data_dir, "media_file")
    )


def repair_misplaced_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each misplaced file a path in its owner's folder, or report why that is unsafe."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    return jobs.relocate_misplaced_files(
        workspace, read_table(spark, data_dir, "media_file")
    )


def recover_lost_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the moves that restore files to their catalog paths after a failed move."""
    workspace = Workspace.over(
        spark, data_dir, ("asset", "asset_file", *LEDGER_TABLES, "move_log")
    )
    return jobs.plan_recovery(workspace, read_table(spark, data_dir, "media_file"))


def emptied_directories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the topmost directories that will contain no files once all outstanding moves finish."""
    moves = get_outstanding_moves(*read_tables(spark, data_dir, *LEDGER_TABLES))
    return repairs.emptied_directories(moves, read_table(spark, data_dir, "media_file"))
