"""Run chained transfer requests in waves, so that received assets can be transferred again."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.skew import lookup_join
from ownershift.functions.commands import move_command
from ownershift.functions.folders import OwnershipTransfer, Owner, rewrite_thumb
from ownershift.functions.paths import MEDIA_ROOT
from ownershift.operators.bulk import BulkRequests, select_batches, drop_conflicts
from ownershift.operators.manifest import get_changed_paths
from ownershift.operators.planning import rewrite_asset_paths
from ownershift.operators.selection import join_children
from ownershift.schemas import ASSET_PATH_COLUMNS, ASSET_PATHS
from ownershift.sources.scratch import StagedUnion, stage, store_with_metrics


def _get_last_waves(requests: DataFrame) -> DataFrame:
    """Return ``(ownerId, last_wave)``: each account's last wave as a source or destination."""
    participants = requests.select(
        F.explode(F.array("src_id", "dest_id")).alias("ownerId"), "wave"
    )
    return participants.groupBy("ownerId").agg(F.max("wave").alias("last_wave"))


def _stage_participating_assets(requests: BulkRequests, asset: DataFrame) -> DataFrame:
    """Stage participating accounts' assets, sorted by ``last_wave`` for per-wave data skipping."""
    projected = asset.select(requests.columns_used(asset))
    participating_assets = lookup_join(
        projected, _get_last_waves(requests.rows), "ownerId", "inner", spread_by=["id"]
    )
    initial_paths = {kind.old: F.col(kind.column) for kind in ASSET_PATHS}
    staged = stage(participating_assets.sortWithinPartitions("last_wave"))
    return staged.withColumns({"route": F.array("ownerId"), **initial_paths})


def _transfer_ownership(selected: DataFrame, handover: OwnershipTransfer) -> DataFrame:
    paths = rewrite_asset_paths(handover)
    return selected.withColumns(
        {
            "ownerId": F.col("dest_id"),
            "last_wave": F.col("dest_last_wave"),
            "route": F.array_append("route", F.col("dest_id")),
            **{kind.column: path for kind, path in paths.items()},
        }
    )


def run_waves(requests: BulkRequests, asset: DataFrame) -> DataFrame:
    """Run requests in ``wave`` order and return the transferred assets.

    Each row has the final owner and paths, the ``route`` of owner ids and the initial paths under
    the ledger's ``old_`` column names. A conflicting asset stays with its current owner.

    An account is a source only once, in its last wave. When a wave reads an account, it therefore
    holds its initial assets plus all those received so far. No wave rewrites the catalog: each
    reads the accounts that are still active and stages only the assets that it moved.
    """
    participating_assets = _stage_participating_assets(requests, asset)
    transfer = OwnershipTransfer.per_row(requests.options)
    dest_last_waves = _get_last_waves(requests.rows).toDF("dest_id", "dest_last_wave")
    request_rows, request_metrics = store_with_metrics(
        lookup_join(
            requests.rows, dest_last_waves, "dest_id", spread_by=["request_id"]
        ),
        waves=F.max("wave"),
    )
    staged_moves = StagedUnion(asset.sparkSession, participating_assets.schema)
    batch_last_waves = []
    for wave in range(1, (request_metrics["waves"] or 0) + 1):
        wave_requests = replace(
            requests, rows=request_rows.where(F.col("wave") == wave)
        )
        received_assets = staged_moves.read(
            last_wave >= wave for last_wave in batch_last_waves
        )
        active_assets = participating_assets.union(received_assets).where(
            F.col("last_wave") >= wave
        )
        candidate_assets = active_assets.where(F.col("last_wave") == wave)
        selected = stage(
            select_batches(
                wave_requests,
                candidate_assets,
                *participating_assets.columns,
                "dest_last_wave",
            )
        )
        moved = _transfer_ownership(
            drop_conflicts(selected, active_assets, transfer.duplicate_key), transfer
        )
        moved = moved.select(participating_assets.columns).sortWithinPartitions(
            "last_wave"
        )
        _, batch_metrics = store_with_metrics(
            moved, staged_moves.add, last=F.max("last_wave")
        )
        batch_last_waves.append(batch_metrics["last"] or 0)

    initial_paths = (kind.old for kind in ASSET_PATHS)
    asset_state = F.struct("ownerId", *ASSET_PATH_COLUMNS, "route", *initial_paths)
    latest = (
        staged_moves.read()
        .groupBy("id")
        .agg(F.max_by(asset_state, F.size("route")).alias("final"))
    )
    return latest.select("id", "final.*")


def rewrite_file_paths_by_route(
    asset_file: DataFrame, moved: DataFrame, root: str = MEDIA_ROOT
) -> DataFrame:
    """Return old and new paths for moved assets' derived files, rewriting once per transfer."""
    route = F.col("route")

    def apply_transfer(path: Column, step: Column) -> Column:
        src, dest = route[step - 1], route[step]
        return rewrite_thumb(
            path, OwnershipTransfer(Owner(src, src, root), Owner(dest, dest, root))
        )

    final_path = F.aggregate(
        F.sequence(F.lit(1), F.size(route) - 1), F.col("path"), apply_transfer
    )
    children = join_children(
        asset_file, moved.withColumnRenamed("id", "asset_id"), "route"
    )
    return children.select("id", "path", final_path).toDF(
        "asset_file_id", "old_path", "new_path"
    )


def build_direct_moves(moved: DataFrame, files: DataFrame) -> DataFrame:
    """Build one move command per changed path, directly from its initial to its final location."""
    ledger_names = {kind.column: kind.new for kind in ASSET_PATHS}
    assets = moved.withColumnsRenamed({"id": "asset_id", **ledger_names})
    command = move_command(F.col("old_path"), F.col("new_path"))
    return get_changed_paths(assets, files).withColumn("command", command)
