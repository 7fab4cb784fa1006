"""Determine which applied ledger rows can be rolled back, and build the updates and moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.sizes import stage_unless_small
from ownershift.distributed.skew import lookup_join
from ownershift.functions.commands import move_command
from ownershift.operators.apply import with_current_values
from ownershift.operators.ledger import filter_applied
from ownershift.operators.manifest import get_ledger_moves
from ownershift.schemas import NEW_ASSET_VALUES, OLD_ASSET_VALUES


def _rollback_outcome(can_restore: Column) -> Column:
    is_deleted = F.col("current").isNull()
    return (
        F.when(is_deleted, "gone")
        .when(can_restore, "restored")
        .otherwise("kept")
        .alias("outcome")
    )


def filter_restored(judged: DataFrame) -> DataFrame:
    """Return the classified rows that the rollback restores."""
    return judged.where(F.col("outcome") == "restored")


def classify_asset_rollbacks(asset: DataFrame, asset_ledger: DataFrame) -> DataFrame:
    """Return applied rows with an ``outcome``: ``restored`` only if unchanged since the apply."""
    applied = filter_applied(asset_ledger)
    rows = with_current_values(applied, "asset_id", asset, *NEW_ASSET_VALUES)
    current = F.array(*(F.col("current")[name] for name in NEW_ASSET_VALUES))
    can_restore = F.isnotnull("old_owner_id") & (
        current == F.array(*NEW_ASSET_VALUES.values())
    )
    return rows.select(*applied.columns, _rollback_outcome(can_restore))


def classify_file_rollbacks(
    asset_file: DataFrame, file_ledger: DataFrame, classified_assets: DataFrame
) -> DataFrame:
    """Return applied rows with an ``outcome``; an unchanged file is restored only if its asset is."""
    applied = filter_applied(file_ledger)
    parents = classified_assets.select(
        F.col("asset_id").alias("assetId"), F.col("outcome").alias("parent_outcome")
    )
    rows = stage_unless_small(
        with_current_values(applied, "asset_file_id", asset_file, "assetId", "path")
    )
    can_restore = (F.col("path") == F.col("new_path")) & (
        F.col("parent_outcome") == "restored"
    )
    joined = lookup_join(
        rows.select("*", "current.*"), parents, "assetId", spread_by=["asset_file_id"]
    )
    return joined.select(*applied.columns, _rollback_outcome(can_restore))


def build_asset_rollback_updates(ledger_rows: DataFrame) -> DataFrame:
    """Build the ``asset`` updates that roll back the given asset ledger rows."""
    values = (F.col(old).alias(name) for name, old in OLD_ASSET_VALUES.items())
    return ledger_rows.select(F.col("asset_id").alias("id"), *values)


def build_file_rollback_updates(ledger_rows: DataFrame) -> DataFrame:
    """Build the ``asset_file`` updates that roll back the given file ledger rows."""
    return ledger_rows.select(
        F.col("asset_file_id").alias("id"), F.col("old_path").alias("path")
    )


def reverse_moves(asset_rows: DataFrame, file_rows: DataFrame) -> DataFrame:
    """Build the moves that restore the ledger rows' files to their original paths."""
    forward = get_ledger_moves(asset_rows, file_rows)
    return forward.select(
        "kind",
        "row_id",
        F.col("new_path").alias("old_path"),
        F.col("old_path").alias("new_path"),
        move_command(F.col("new_path"), F.col("old_path")).alias("command"),
    )
