"""Jobs that fix problems found by the audits. They update plans and the catalog, never files."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ownershift.distributed.sizes import stage_unless_small
from ownershift.operators import reconcile, repairs
from ownershift.operators.ledger import union_ledgers
from ownershift.operators.manifest import get_changed_paths, pending_changes
from ownershift.operators.planning import plan_asset_files, plan_assets
from ownershift.plans.migration import MigrationJob
from ownershift.plans.steps import export_move_script, write_changes
from ownershift.schemas import ASSET_PATHS, THUMB
from ownershift.sources.scratch import stage
from ownershift.sources.workspace import Workspace


def refresh_plan(job: MigrationJob) -> DataFrame:
    """Refresh the saved migration's stale pending rows so that later edits are not overwritten.

    Returns ``(ledger, row_id, action)`` for each row that was ``dropped`` or ``replanned``. Applied
    rows, and pending rows that still match the catalog, are left unchanged.
    """
    with job.workspace.change() as draft:
        job.reset_if_changed(draft)
        asset_ledger, file_ledger = draft.ledgers()
        assets = stage(
            repairs.find_stale_assets(
                draft.read("asset"), asset_ledger, job.handover.src
            )
        )
        files = stage(
            repairs.find_stale_files(draft.read("asset_file"), file_ledger, assets)
        )
        new_assets = plan_assets(assets.where("action = 'replanned'"), job.handover)
        new_files = plan_asset_files(files.where("action = 'replanned'"), job.handover)
        assets = assets.withColumnRenamed("id", "asset_id")
        files = files.withColumnRenamed("id", "asset_file_id")
        draft.replace_all(
            asset_ledger=asset_ledger.join(assets, "asset_id", "left_anti").union(
                new_assets
            ),
            file_ledger=file_ledger.join(files, "asset_file_id", "left_anti").union(
                new_files
            ),
        )
    return union_ledgers(assets, files, "action")


def resolve_target_collisions(workspace: Workspace, media_file: DataFrame) -> DataFrame:
    """Assign an unused name to each pending move whose target collides with another file.

    Otherwise the applied row would point to the wrong file, and its own file could not be moved.
    Returns the ``renamed_target`` table.
    """
    with workspace.change() as draft:
        asset_ledger, file_ledger = draft.ledgers()
        moves = pending_changes(asset_ledger, file_ledger)
        path_tables = draft.read("asset"), draft.read("asset_file"), media_file
        renamed = draft.replace(
            "renamed_target", repairs.rename_colliding_targets(moves, *path_tables)
        )
        draft.replace_all(
            asset_ledger=repairs.update_ledger_targets(
                asset_ledger, renamed, *ASSET_PATHS
            ),
            file_ledger=repairs.update_ledger_targets(file_ledger, renamed, THUMB),
        )
    return renamed


def relocate_misplaced_files(workspace: Workspace, media_file: DataFrame) -> DataFrame:
    """Update each misplaced file's catalog path to its owner's folder, where that is safe.

    The required file moves are written to ``repair_move`` for ``move_listed_files``. Returns the
    ``relocation`` table: every misplaced file with its ``outcome``.
    """
    with workspace.change() as draft:
        asset = draft.read("asset")
        asset_file = draft.read("asset_file")
        misplaced = stage(
            reconcile.misplaced_files(draft.read("app_user"), asset, asset_file)
        )
        classified = repairs.classify_relocations(
            misplaced, asset, asset_file, media_file
        )
        outcomes = draft.replace("relocation", classified)
        moves = repairs.with_command(outcomes.where("outcome = 'repaired'"))
        asset_updates = stage_unless_small(repairs.build_asset_updates(asset, moves))
        write_changes(
            draft,
            asset_updates,
            repairs.build_file_updates(moves),
            "repair_move",
            moves,
        )
    return outcomes


def plan_recovery(workspace: Workspace, media_file: DataFrame) -> DataFrame:
    """Write and return ``recovery_move``, the moves that restore lost files to their catalog paths.

    The ledgers and any ``move_log`` identify which accounts have exchanged files. Uncertain
    matches are written to ``doubtful_recovery`` for manual review.
    """
    with workspace.change() as draft:
        asset = draft.read("asset")
        asset_file = draft.read("asset_file")
        known_moves = get_changed_paths(*draft.ledgers()).select("old_path", "new_path")
        if "move_log" in draft:
            known_moves = known_moves.union(
                draft.read("move_log").select(known_moves.columns)
            )
        candidates = reconcile.lost_file_candidates(asset, asset_file, media_file)
        classified = stage(repairs.classify_recoveries(candidates, known_moves))
        draft.replace("doubtful_recovery", classified.where("doubt IS NOT NULL"))
        moves = draft.replace(
            "recovery_move", repairs.with_command(classified.where("doubt IS NULL"))
        )
        export_move_script(draft, moves)
    return moves
