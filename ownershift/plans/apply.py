"""Validate a workspace's pending ledger rows and apply them to its catalog."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.errors import ApplyRefused
from ownershift.functions.folders import OwnershipTransfer
from ownershift.operators.apply import apply_asset_files, apply_assets, may_change_files
from ownershift.operators.guards import REFUSAL_CAUSES, find_apply_violations
from ownershift.operators.ledger import filter_pending, mark_migrated
from ownershift.operators.manifest import move_manifest
from ownershift.operators.selection import is_owned_by, is_in_owner_folder
from ownershift.plans.steps import export_move_script
from ownershift.session import run_concurrently
from ownershift.sources.scratch import store_with_metrics
from ownershift.sources.workspace import DraftVersion

log = logging.getLogger(__name__)


def apply_pending(
    draft: DraftVersion,
    handover: OwnershipTransfer,
    duplicate_counts: DataFrame | None = None,
    source_apart: bool = False,
) -> ApplyRefused | None:
    """Update both catalog tables, mark the ledger rows as migrated and export the move manifest.

    ``ApplyRefused`` is returned rather than raised so the caller can still commit its report. See
    ``find_apply_violations`` for ``duplicate_counts``. Set ``source_apart`` when more applies for
    the same source follow: its rows are written to separate data files, so those applies do not
    rewrite other accounts' rows.
    """
    if error := check_pending(draft, handover, duplicate_counts):
        return error
    asset_ledger, file_ledger = draft.ledgers()
    run_concurrently(
        draft.spark,
        lambda: write_assets(draft, asset_ledger, handover, source_apart),
        lambda: write_files(draft, file_ledger, handover, source_apart),
        lambda: draft.replace("asset_ledger", mark_migrated(asset_ledger)),
        lambda: draft.replace("file_ledger", mark_migrated(file_ledger)),
        lambda: export_move_script(draft, move_manifest(asset_ledger, file_ledger)),
    )
    return None


def check_pending(
    draft: DraftVersion,
    handover: OwnershipTransfer,
    duplicate_counts: DataFrame | None = None,
) -> ApplyRefused | None:
    """Write violations to ``apply_refusal``; if any exist, return an error with counts by cause."""
    catalog = draft.read("asset"), draft.read("asset_file")
    violations = find_apply_violations(
        *catalog, *draft.ledgers(), handover, duplicate_counts
    )
    count_exprs = {
        cause: F.count_if(F.col("cause") == cause) for cause in REFUSAL_CAUSES
    }
    _, counts = store_with_metrics(
        violations, partial(draft.replace, "apply_refusal"), **count_exprs
    )
    if not any(counts.values()):
        return None
    error = ApplyRefused({cause: count for cause, count in counts.items() if count})
    log.warning("%s; the table apply_refusal lists the rows", error)
    return error


def write_assets(
    draft: DraftVersion,
    asset_ledger: DataFrame,
    handover: OwnershipTransfer,
    source_apart: bool = False,
) -> None:
    """Rewrite the ``asset`` data files that contain a pending asset."""
    pending_ids = filter_pending(asset_ledger).selectExpr("asset_id AS id")
    transform = partial(
        apply_assets,
        asset_ledger=asset_ledger,
        handover=handover,
        source_apart=source_apart,
    )
    draft.rewrite(
        "asset", pending_ids, transform, likely=is_owned_by(handover.src), unique=True
    )


def write_files(
    draft: DraftVersion,
    file_ledger: DataFrame,
    handover: OwnershipTransfer,
    source_apart: bool = False,
) -> None:
    """Rewrite the ``asset_file`` data files with pending rows, unless no row would change."""
    pending_ids = filter_pending(file_ledger).selectExpr("asset_file_id AS id")
    if not may_change_files(draft.read("asset_file"), file_ledger):
        pending_ids = pending_ids.limit(0)
    transform = partial(
        apply_asset_files,
        file_ledger=file_ledger,
        handover=handover,
        source_apart=source_apart,
    )
    draft.rewrite(
        "asset_file",
        pending_ids,
        transform,
        likely=is_in_owner_folder(handover.src),
        unique=True,
    )
