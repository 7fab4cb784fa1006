"""Build ledger rows from selected assets: old and new owner, paths and move commands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.skew import lookup_join
from ownershift.functions.commands import move_command
from ownershift.functions.folders import (
    OwnershipTransfer,
    rewrite_encoded,
    rewrite_original,
    rewrite_sidecar,
    rewrite_thumb,
)
from ownershift.functions.paths import has_control_char, has_shell_special, is_present
from ownershift.operators.guards import content_key
from ownershift.operators.selection import filter_owner
from ownershift.schemas import (
    ASSET_LEDGER,
    ASSET_PATH_COLUMNS,
    ASSET_PATHS,
    ENCODED,
    FILE_LEDGER,
    ORIGINAL,
    SIDECAR,
    THUMB,
    PathKind,
)


def rewrite_asset_paths(handover: OwnershipTransfer) -> dict[PathKind, Column]:
    """Return expressions for an asset's three paths after the ownership transfer."""
    return {
        ORIGINAL: rewrite_original(F.col(ORIGINAL.column), handover),
        ENCODED: rewrite_encoded(F.col(ENCODED.column), handover),
        SIDECAR: rewrite_sidecar(F.col(SIDECAR.column), handover),
    }


def _build_command(kind: PathKind) -> Column:
    """Build the move command, or null for a null path or an empty encoded path ("no video")."""
    command = move_command(F.col(kind.old), F.col(kind.new))
    return F.when(is_present(F.col(kind.old)), command) if kind is ENCODED else command


def _initial_state_columns(df: DataFrame) -> dict[str, Column]:
    reason = (
        F.col("skip_reason")
        if "skip_reason" in df.columns
        else F.lit(None).cast("string")
    )
    return {
        "is_skipped": reason.isNotNull(),
        "skip_reason": reason,
        "is_db_migrated": F.lit(False),
        "is_file_moved": F.lit(False),
        "created_at": F.current_timestamp(),
    }


def plan_assets(
    selected: DataFrame, handover: OwnershipTransfer, *extra_columns: str
) -> DataFrame:
    """Build one pending asset ledger row per selected asset, appending ``extra_columns``."""
    column_exprs = {
        "asset_id": F.col("id"),
        "old_owner_id": F.col("ownerId"),
        "new_owner_id": F.lit(handover.dest.id),
        **{kind.old: F.col(kind.column) for kind in ASSET_PATHS},
        **{kind.new: path for kind, path in rewrite_asset_paths(handover).items()},
        **_initial_state_columns(selected),
    }
    commands = {kind.command: _build_command(kind) for kind in ASSET_PATHS}
    return (
        selected.withColumns(column_exprs)
        .withColumns(commands)
        .select(*ASSET_LEDGER.names, *extra_columns)
    )


def plan_asset_files(
    asset_files: DataFrame, handover: OwnershipTransfer, *extra_columns: str
) -> DataFrame:
    """Build one pending file ledger row per ``asset_file`` row, appending ``extra_columns``."""
    column_exprs = {
        "asset_file_id": F.col("id"),
        "asset_id": F.col("assetId"),
        THUMB.old: F.col(THUMB.column),
        THUMB.new: rewrite_thumb(F.col(THUMB.column), handover),
        **_initial_state_columns(asset_files),
    }
    planned_rows = asset_files.withColumns(column_exprs).withColumn(
        THUMB.command, _build_command(THUMB)
    )
    return planned_rows.select(*FILE_LEDGER.names, *extra_columns)


def with_skip_reason(
    selected: DataFrame, asset: DataFrame, handover: OwnershipTransfer
) -> DataFrame:
    """Add ``skip_reason``: ``duplicate``, ``unsafe_path`` or null, in that order of precedence.

    A duplicate would make the whole apply fail; an unsafe path would break other tools' scripts.
    """
    join_key = content_key(handover.duplicate_key)
    exists_in_dest = F.lit(True).alias("is_held")
    dest_keys = (
        filter_owner(asset, handover.dest).select(join_key, exists_in_dest).distinct()
    )
    paths = F.concat_ws("", *ASSET_PATH_COLUMNS)
    reason = F.when(F.col("is_held"), "duplicate").when(
        has_shell_special(paths) | has_control_char(paths), "unsafe_path"
    )
    joined = lookup_join(
        selected.select("*", join_key), dest_keys, "content", spread_by=["id"]
    )
    return joined.select(*selected.columns, reason.alias("skip_reason"))
