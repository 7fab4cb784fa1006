"""Queries that reconcile the catalog with media storage after files have been moved."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ownershift.operators import reconcile
from ownershift.schemas import CATALOG_TABLES, LEDGER_TABLES
from ownershift.sources.exports import write_review
from ownershift.sources.tables import read_tables
from ownershift.sources.workspace import Workspace

_CATALOG_AND_LISTING_TABLES = ("asset", "asset_file", "media_file")
_TABLES_WITH_LEDGERS = ("asset", "asset_file", *LEDGER_TABLES, "media_file")


def verify_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every applied move against both the catalog and media storage."""
    return reconcile.verify_moves(*read_tables(spark, data_dir, *_TABLES_WITH_LEDGERS))


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog rows that reference files missing from media storage."""
    return reconcile.missing_files(
        *read_tables(spark, data_dir, *_CATALOG_AND_LISTING_TABLES)
    )


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that no catalog row references and flag those with a pending move."""
    return reconcile.orphan_files(*read_tables(spark, data_dir, *_TABLES_WITH_LEDGERS))


def lost_file_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate missing files that a failed move left in another account's folder."""
    return reconcile.lost_file_candidates(
        *read_tables(spark, data_dir, *_CATALOG_AND_LISTING_TABLES)
    )


def misplaced_file_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan moves of misplaced files into their owner's folder and save the plan for review."""
    moves_df = reconcile.misplaced_files(*read_tables(spark, data_dir, *CATALOG_TABLES))
    with Workspace.new(spark).change() as transaction:
        stored_df = transaction.replace("misplaced_file", moves_df)
        transaction.export(
            "misplaced_file_review",
            partial(write_review, stored_df, ["row_id", "kind"]),
        )
    return stored_df


def storage_by_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each account's file count and total bytes after an ownership transfer."""
    return reconcile.storage_by_owner(
        *read_tables(spark, data_dir, *_CATALOG_AND_LISTING_TABLES)
    )
