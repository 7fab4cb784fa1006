"""Queries that modify the catalog. Each result is read back from the tables the job committed.

A rejected apply is logged and stored in the workspace; the query then returns the unchanged catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.arguments import Migration
from ownershift.distributed.sizes import stage_unless_small
from ownershift.errors import ApplyRefused
from ownershift.operators.apply import diff_table_versions, with_current_values
from ownershift.operators.guards import find_duplicate_conflicts
from ownershift.operators.ledger import filter_applied
from ownershift.operators.manifest import get_asset_paths
from ownershift.operators.selection import filter_owner
from ownershift.plans import batches, media_roots
from ownershift.plans.apply import write_assets
from ownershift.plans.catalog import load_catalog
from ownershift.plans.migration import MigrationJob
from ownershift.plans.rollback import roll_back
from ownershift.queries import examples
from ownershift.schemas import (
    ASSET_PATH_COLUMNS,
    CATALOG_TABLES,
    LEDGER_TABLES,
    WORK_TABLES,
)
from ownershift.sources.tables import read_table
from ownershift.sources.workspace import Workspace

_ASSET_RESULT_COLUMNS = ("id", "ownerId", *ASSET_PATH_COLUMNS, "updatedAt")


def _load_saved_job(spark: SparkSession, data_dir: str) -> MigrationJob:
    workspace = Workspace.over(spark, data_dir, (*CATALOG_TABLES, *WORK_TABLES))
    return MigrationJob.from_saved(workspace)


def _try_apply(job: MigrationJob) -> Workspace:
    with suppress(ApplyRefused):
        job.apply()
    return job.workspace


def _run_migration(
    spark: SparkSession, data_dir: str, migration: Migration
) -> MigrationJob:
    job = MigrationJob(Workspace.over(spark, data_dir, CATALOG_TABLES), migration)
    job.plan()
    _try_apply(job)
    return job


def catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalog tables, store the baseline version, and return any issues found."""
    return load_catalog(Workspace.new(spark), data_dir)


def migrate_account(
    spark: SparkSession, data_dir: str, migration: Migration = examples.WHOLE_ACCOUNT
) -> DataFrame:
    """Migrate an entire account's assets to another account and return the updated asset table."""
    return (
        _run_migration(spark, data_dir, migration)
        .workspace.read("asset")
        .select(*_ASSET_RESULT_COLUMNS)
    )


def migrate_filtered(
    spark: SparkSession, data_dir: str, migration: Migration = examples.SCREENSHOTS
) -> DataFrame:
    """Migrate the assets matching a SQL predicate and return their new file paths."""
    job = _run_migration(spark, data_dir, migration)
    catalog = job.workspace.latest()
    applied_ids = filter_applied(catalog.read("asset_ledger")).selectExpr(
        "asset_id AS id"
    )
    dest_assets = filter_owner(catalog.read("asset"), job.handover.dest)
    migrated = stage_unless_small(
        dest_assets.select("id", "ownerId", *ASSET_PATH_COLUMNS).join(
            applied_ids, "id", "semi"
        )
    )
    paths = get_asset_paths(migrated, catalog.read("asset_file"), "ownerId")
    return paths.select(
        "kind", "row_id", "asset_id", F.col("ownerId").alias("owner_id"), "path"
    )


def migrate_by_related_tables(
    spark: SparkSession, data_dir: str, migration: Migration = examples.NEW_TO_FAMILY
) -> DataFrame:
    """Migrate with a filter that references other catalog tables and return the migrated assets.

    The plan is reviewed before it is applied, which logs how many source assets match the filter.
    """
    job = MigrationJob(Workspace.over(spark, data_dir, CATALOG_TABLES), migration)
    job.plan()
    batches.review_plan(job)
    catalog = _try_apply(job).latest()
    applied_assets, applied_files = map(filter_applied, catalog.ledgers())
    changed_file_counts = (
        applied_files.where("old_path != new_path").groupBy("asset_id").count()
    )
    migrated = with_current_values(
        applied_assets,
        "asset_id",
        catalog.read("asset"),
        "ownerId",
        *ASSET_PATH_COLUMNS,
    )
    return migrated.join(changed_file_counts, "asset_id", "left").selectExpr(
        "asset_id AS id", "current.*", "coalesce(count, 0) AS files_changed"
    )


def migrate_media_roots(
    spark: SparkSession,
    data_dir: str,
    migration: Migration = examples.WITHOUT_SAME_SHOTS,
    roots: Sequence[str] = examples.MEDIA_ROOTS,
) -> DataFrame:
    """Migrate an account one media root at a time and return each planned asset's final state."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    planned = media_roots.migrate_media_roots(workspace, migration, roots)
    asset = workspace.read("asset")
    return with_current_values(
        planned, "asset_id", asset, "ownerId", *ASSET_PATH_COLUMNS
    ).selectExpr(
        "asset_id AS id", "media_root", "new_original_path", "held", "current.*"
    )


def migrate_in_rounds(
    spark: SparkSession, data_dir: str, migration: Migration = examples.WHOLE_ACCOUNT
) -> DataFrame:
    """Migrate an account in batches of increasing size until done and return per-batch stats."""
    return batches.migrate_in_rounds(
        Workspace.over(spark, data_dir, CATALOG_TABLES), migration
    )


def migrate_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finish an interrupted migration from its saved arguments and return the destination's paths."""
    job = _load_saved_job(spark, data_dir).with_batch_size(None)
    job.plan()
    catalog = _try_apply(job).latest()
    dest_assets = filter_owner(catalog.read("asset"), job.handover.dest).select(
        "id", *ASSET_PATH_COLUMNS
    )
    paths = get_asset_paths(stage_unless_small(dest_assets), catalog.read("asset_file"))
    return paths.select("kind", "row_id", "asset_id", "path")


def apply_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored plan and return the asset table."""
    return (
        _try_apply(_load_saved_job(spark, data_dir))
        .read("asset")
        .select(*_ASSET_RESULT_COLUMNS)
    )


def apply_asset_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the stored plan and return the table of derived files."""
    asset_file = _try_apply(_load_saved_job(spark, data_dir)).read("asset_file")
    return asset_file.select("id", "assetId", "type", "path", "updatedAt")


def apply_duplicate_guard(
    spark: SparkSession,
    data_dir: str,
    migration: Migration = examples.OVERLAPPING_ACCOUNTS,
) -> DataFrame:
    """Attempt a migration and return any duplicate-content conflicts with the destination."""
    job = _run_migration(spark, data_dir, migration)
    with job.workspace.change() as draft:
        conflicts = find_duplicate_conflicts(
            draft.read("asset"), draft.read("apply_refusal"), job.handover
        )
        return draft.replace("duplicate_clash", conflicts)


def apply_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: interrupt an apply after one table, restart, and return the diff."""
    interrupted_job = _load_saved_job(spark, data_dir)
    uncommitted_draft = interrupted_job.workspace.draft()
    write_assets(
        uncommitted_draft,
        uncommitted_draft.read("asset_ledger"),
        interrupted_job.handover,
    )

    recovered_workspace = _try_apply(
        MigrationJob.from_saved(Workspace(spark, interrupted_job.workspace.root))
    )
    asset_diff, file_diff = (
        diff_table_versions(
            read_table(spark, data_dir, name), recovered_workspace.read(name), name
        )
        for name in ("asset", "asset_file")
    )
    return asset_diff.union(file_diff)


def rollback_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back applied batches to the ledgers' old values, skipping rows modified since."""
    return roll_back(
        Workspace.over(spark, data_dir, ("asset", "asset_file", *LEDGER_TABLES))
    )
