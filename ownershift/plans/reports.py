"""Registry of read-only reports on the current tables of a workspace."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ownershift.operators import (
    accounts,
    catalog_checks,
    duration_model,
    estimates,
    hazards,
    links,
    move_history,
    overlap,
    reconcile,
    repairs,
    reports,
    requests,
)
from ownershift.operators.manifest import move_manifest, pending_changes
from ownershift.schemas import CATALOG_TABLES, LEDGER_TABLES
from ownershift.sources.workspace import Workspace

_ASSET_TABLES = ("asset", "asset_file")

# Views derived from the asset and file ledgers.
_VIEWS = {"pending_change": pending_changes, "listed_move": move_manifest}

# Report name -> (operator, input tables).
REPORTS = {
    "folders": (accounts.user_folders, ["app_user"]),
    "eligibility": (reports.eligibility_by_owner, ["asset", "app_user"]),
    "batch-boundaries": (estimates.batch_boundaries, ["asset"]),
    "misfiled-imports": (catalog_checks.misfiled_imports, ["asset"]),
    "shared-content": (overlap.shared_content_pairs, ["asset"]),
    "linked-groups": (links.linked_groups, ["asset"]),
    "split-links": (links.split_links, ["asset", "asset_ledger"]),
    "label-clashes": (hazards.label_prefix_clashes, ["app_user"]),
    "unsafe-paths": (hazards.unsafe_paths, _ASSET_TABLES),
    "rewrite-hazards": (hazards.rewrite_hazards, CATALOG_TABLES),
    "stale-rows": (hazards.stale_plan_rows, [*_ASSET_TABLES, *LEDGER_TABLES]),
    "collisions": (
        hazards.target_collisions,
        ["pending_change", *_ASSET_TABLES, "media_file"],
    ),
    "target-directories": (
        hazards.target_directories,
        ["pending_change", "media_file"],
    ),
    "emptied-directories": (repairs.emptied_directories, ["listed_move", "media_file"]),
    "move-time": (duration_model.forecast, ["listed_move", "media_file", "move_log"]),
    "requests": (requests.validate_calls, ["migration_request", "app_user"]),
    "verify": (reconcile.verify_moves, [*_ASSET_TABLES, *LEDGER_TABLES, "media_file"]),
    "missing-files": (reconcile.missing_files, [*_ASSET_TABLES, "media_file"]),
    "orphan-files": (
        reconcile.orphan_files,
        [*_ASSET_TABLES, *LEDGER_TABLES, "media_file"],
    ),
    "lost-files": (reconcile.lost_file_candidates, [*_ASSET_TABLES, "media_file"]),
    "misplaced-files": (reconcile.misplaced_files, CATALOG_TABLES),
    "storage": (reconcile.storage_by_owner, [*_ASSET_TABLES, "media_file"]),
    "file-sizes": (estimates.file_size_quantiles, ["media_file"]),
    "folder-sizes": (estimates.directory_counts, ["media_file"]),
    "move-runs": (move_history.run_summary, ["move_log"]),
    "move-retries": (move_history.retry_list, [*LEDGER_TABLES, "move_log"]),
}


def run_report(workspace: Workspace, name: str) -> DataFrame:
    """Run a report from ``REPORTS``, reading all its inputs from the same workspace version."""
    operator, tables = REPORTS[name]
    version = workspace.latest()

    def read(table: str) -> DataFrame:
        return (
            _VIEWS[table](*version.ledgers())
            if table in _VIEWS
            else version.read(table)
        )

    return operator(*map(read, tables))
