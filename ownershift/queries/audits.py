"""Catalog and plan audits to run before an apply."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ownershift.arguments import Migration
from ownershift.operators import catalog_checks, hazards, links, overlap, preflight
from ownershift.operators.accounts import resolve_users
from ownershift.operators.ledger import require_saved_migration
from ownershift.operators.manifest import get_changed_paths
from ownershift.operators.planning import plan_asset_files, plan_assets
from ownershift.operators.selection import join_children, select_assets
from ownershift.queries import examples
from ownershift.schemas import CATALOG_TABLES, LEDGER_TABLES
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table, read_tables


def _get_planned_moves(
    spark: SparkSession, data_dir: str, migration: Migration
) -> DataFrame:
    app_user, asset, asset_file = read_tables(spark, data_dir, *CATALOG_TABLES)
    handover = resolve_users(app_user, migration)
    src = handover.src
    read = partial(read_table, spark, data_dir)
    selected = select_assets(
        asset, src, migration.asset_filter, migration.batch_size, read
    )
    assets = plan_assets(selected, handover)
    return get_changed_paths(
        assets, plan_asset_files(join_children(asset_file, assets), handover)
    )


def plan_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored plan's pending rows before an apply and list every problem found."""
    app_user, state = read_tables(spark, data_dir, "app_user", "migration_state")
    handover = resolve_users(app_user, require_saved_migration(state))
    tables = read_tables(
        spark, data_dir, "asset", "asset_file", *LEDGER_TABLES, "media_file"
    )
    return preflight.run_preflight_checks(*tables, handover)


def target_directories(
    spark: SparkSession, data_dir: str, migration: Migration = examples.WHOLE_ACCOUNT
) -> DataFrame:
    """List a migration's distinct target directories, so that each is created only once."""
    moves = _get_planned_moves(spark, data_dir, migration)
    return hazards.target_directories(moves, read_table(spark, data_dir, "media_file"))


def target_collisions(
    spark: SparkSession,
    data_dir: str,
    migration: Migration = examples.OVERLAPPING_ACCOUNTS,
) -> DataFrame:
    """Find planned moves that would overwrite a file or whose target path is already in use."""
    moves = stage(_get_planned_moves(spark, data_dir, migration))
    tables = read_tables(spark, data_dir, "asset", "asset_file", "media_file")
    return hazards.target_collisions(moves, *tables)


def unsafe_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the catalog paths that could break or exploit an unescaped move command."""
    return hazards.unsafe_paths(*read_tables(spark, data_dir, "asset", "asset_file"))


def label_prefix_clashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose library folder is a prefix of another's, as a rewrite matches both."""
    return hazards.label_prefix_clashes(read_table(spark, data_dir, "app_user"))


def rewrite_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find assets in any account whose paths a migration would rewrite incorrectly or miss."""
    return hazards.rewrite_hazards(*read_tables(spark, data_dir, *CATALOG_TABLES))


def stale_plan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the edits made since planning that an apply would silently overwrite."""
    tables = read_tables(spark, data_dir, "asset", "asset_file", *LEDGER_TABLES)
    return hazards.stale_plan_rows(*tables)


def split_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live photos, stacks and duplicate groups the pending plan would split across owners."""
    return links.split_links(*read_tables(spark, data_dir, "asset", "asset_ledger"))


def linked_asset_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the catalog into connected components of linked assets that should migrate together."""
    return links.linked_groups(read_table(spark, data_dir, "asset"))


def shared_content_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with shared content that would cause duplicates in a full migration."""
    return overlap.shared_content_pairs(read_table(spark, data_dir, "asset"))


def misfiled_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that probably went to the wrong account, grouped by day and device."""
    return catalog_checks.misfiled_imports(read_table(spark, data_dir, "asset"))
