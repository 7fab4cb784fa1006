"""Run all preflight checks on a pending plan and combine their findings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.skew import lookup_join
from ownershift.functions.folders import OwnershipTransfer
from ownershift.operators.guards import find_apply_violations
from ownershift.operators.hazards import stale_plan_rows, target_collisions
from ownershift.operators.manifest import pending_changes
from ownershift.operators.moves import is_within_root
from ownershift.operators.reconcile import filter_listed_paths
from ownershift.schemas import THUMB


def _to_findings(moves: DataFrame, problem: str) -> DataFrame:
    ledger_name = F.when(F.col("kind") == THUMB.name, "asset_file").otherwise("asset")
    return moves.select(ledger_name, "row_id", F.lit(problem))


def run_preflight_checks(
    asset: DataFrame,
    asset_file: DataFrame,
    asset_ledger: DataFrame,
    file_ledger: DataFrame,
    media_file: DataFrame,
    handover: OwnershipTransfer,
) -> DataFrame:
    """Return ``(ledger, row_id, problem)`` for pending rows; empty if the plan is safe to apply.

    ``duplicate`` and ``null_path`` make the apply fail. With the other problems it succeeds, but
    overwrites a later edit (``stale``) or records a path that the file cannot be moved to
    (``target_taken``, ``file_missing``, ``leaves_tree``).
    """
    tables = asset, asset_file, asset_ledger, file_ledger
    moves = pending_changes(asset_ledger, file_ledger)
    existing_paths = filter_listed_paths(moves.select("old_path"), media_file).toDF(
        "old_path"
    )
    findings = (
        find_apply_violations(*tables, handover),
        stale_plan_rows(*tables).select("ledger", "row_id", F.lit("stale")),
        _to_findings(
            target_collisions(moves, asset, asset_file, media_file), "target_taken"
        ),
        _to_findings(
            lookup_join(moves, existing_paths, "old_path", "left_anti"), "file_missing"
        ),
        _to_findings(
            moves.where(~is_within_root("old_path", "new_path")), "leaves_tree"
        ),
    )
    return (
        reduce(DataFrame.union, findings).toDF("ledger", "row_id", "problem").distinct()
    )
