"""Roll back the applied batches of a migration."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ownershift.operators import rollback
from ownershift.operators.apply import with_current_values
from ownershift.operators.ledger import union_ledgers, filter_not_in_ledger
from ownershift.plans.steps import write_changes
from ownershift.session import run_concurrently
from ownershift.sources.workspace import Version, Workspace


def roll_back(workspace: Workspace) -> DataFrame:
    """Restore applied rows to their previous values, skipping any modified since the apply.

    A single commit updates both catalog tables, removes the restored rows from the ledgers, and
    writes the reverse file moves to the ``reverse_move`` table (for ``move_listed_files``) and the
    ``move_script`` export. Returns each applied row's outcome with its current owner and path.
    """
    with workspace.change() as draft:
        asset_ledger, file_ledger = draft.ledgers()
        classified_assets = rollback.classify_asset_rollbacks(
            draft.read("asset"), asset_ledger
        )
        assets = draft.replace("asset_rollback", classified_assets)
        classified_files = rollback.classify_file_rollbacks(
            draft.read("asset_file"), file_ledger, assets
        )
        files = draft.replace("file_rollback", classified_files)
        restored_assets, restored_files = map(rollback.filter_restored, (assets, files))
        updates = rollback.build_asset_rollback_updates(
            restored_assets
        ), rollback.build_file_rollback_updates(restored_files)
        moves = rollback.reverse_moves(restored_assets, restored_files)
        run_concurrently(
            draft.spark,
            lambda: write_changes(draft, *updates, "reverse_move", moves),
            lambda: draft.replace_all(
                asset_ledger=filter_not_in_ledger(
                    asset_ledger, restored_assets, "asset_id"
                ),
                file_ledger=filter_not_in_ledger(
                    file_ledger, restored_files, "asset_file_id"
                ),
            ),
        )
    return _get_current_values(workspace.latest(), assets, files)


def _get_current_values(
    catalog: Version, assets: DataFrame, files: DataFrame
) -> DataFrame:
    asset = catalog.read("asset").selectExpr(
        "id", "ownerId AS owner_id", "originalPath AS path"
    )
    assets = with_current_values(assets, "asset_id", asset, "owner_id", "path")
    files = with_current_values(
        files, "asset_file_id", catalog.read("asset_file"), "path"
    )
    flattened = (df.select("*", "current.*").drop("current") for df in (assets, files))
    return union_ledgers(*flattened, "outcome", "owner_id", "path")
