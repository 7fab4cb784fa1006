"""Read-only reports for scoping migrations and tracking their progress."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ownershift.operators import accounts, reports
from ownershift.operators.filters import filter_expression
from ownershift.operators.manifest import move_manifest
from ownershift.operators.selection import is_eligible
from ownershift.queries import examples
from ownershift.schemas import LEDGER_TABLES
from ownershift.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)


def migration_overview(
    spark: SparkSession,
    data_dir: str,
    asset_filter: str = examples.RECENT,
    src_user: str | None = None,
) -> DataFrame:
    """Count the assets matching a filter per account, optionally restricted to ``src_user``."""
    read = partial(read_table, spark, data_dir)
    return reports.count_assets_by_owner(
        read("asset"), read("app_user"), asset_filter, src_user, read
    )


def plan_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a migration's progress and its number of outstanding file moves."""
    ledgers = read_tables(spark, data_dir, *LEDGER_TABLES)
    if move_manifest(*ledgers).isEmpty():
        log.warning("the ledgers hold no outstanding file move")
    return reports.compute_plan_stats(*ledgers)


def user_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's storage label and its four storage folders."""
    return accounts.user_folders(read_table(spark, data_dir, "app_user"))


def filter_assets(
    spark: SparkSession, data_dir: str, asset_filter: str = examples.RECENT_SCREENSHOTS
) -> DataFrame:
    """Apply a filter to the whole catalog and return the matching assets with their owners."""
    read = partial(read_table, spark, data_dir)
    matching_assets = filter_expression(read("asset"), asset_filter, read)
    return accounts.join_owner(matching_assets, read("app_user")).select(
        "id", "email", "originalFileName", "createdAt", is_eligible().alias("eligible")
    )


def next_batch_per_owner(
    spark: SparkSession, data_dir: str, batch_size: int = 10
) -> DataFrame:
    """Return the assets in each account's next batch."""
    return reports.select_next_batch_per_owner(
        read_table(spark, data_dir, "asset"), batch_size
    )


def batch_schedule(
    spark: SparkSession, data_dir: str, batch_size: int = 100
) -> DataFrame:
    """Return the full schedule of batches needed to migrate each account."""
    return reports.build_batch_schedule(
        *read_tables(spark, data_dir, "asset", "asset_file"), batch_size
    )


def eligibility_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's eligible assets and break down the ineligible ones by reason."""
    return reports.eligibility_by_owner(
        *read_tables(spark, data_dir, "asset", "app_user")
    )
