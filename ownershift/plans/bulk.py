"""Bulk jobs that process the entire request queue.

These jobs use their own ledgers, ``bulk_asset_ledger`` and ``bulk_file_ledger``, where each row
references its request. They do not modify the single-migration work tables in the same workspace.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.arguments import QueueOptions
from ownershift.distributed.sizes import stage_unless_small
from ownershift.operators import bulk, waves
from ownershift.operators.apply import asset_changes, file_changes
from ownershift.operators.ledger import mark_migrated
from ownershift.operators.manifest import get_ledger_moves
from ownershift.operators.requests import (
    filter_accepted,
    resolve_transfer_chains,
    validate_calls,
)
from ownershift.plans.steps import write_changes
from ownershift.schemas import ASSET_PATH_COLUMNS
from ownershift.sources.scratch import stage
from ownershift.sources.workspace import DraftVersion, Workspace


def triage_calls(workspace: Workspace, migration_request: DataFrame) -> DataFrame:
    """Split the queue into ``accepted_call`` and ``quarantined_call``, and return their union."""
    with workspace.change() as draft:
        calls = stage_unless_small(
            validate_calls(migration_request, draft.read("app_user"))
        )
        draft.replace_all(
            accepted_call=filter_accepted(calls),
            quarantined_call=calls.where("status != 'ok'"),
        )
    return draft.read("accepted_call").union(draft.read("quarantined_call"))


def _build_bulk_requests(
    draft: DraftVersion, queue: DataFrame, options: QueueOptions
) -> bulk.BulkRequests:
    app_user = draft.read("app_user")
    asset = draft.read("asset")
    return bulk.BulkRequests.from_queue(queue, app_user, asset, options)


def plan_all(
    workspace: Workspace,
    migration_request: DataFrame,
    options: QueueOptions = QueueOptions(),
) -> DataFrame:
    """Dry-run the next batch of every active request and return the stored asset ledger.

    Requests with an invalid filter or a negative batch size go to ``quarantined_request``.
    """
    with workspace.change() as draft:
        requests = _build_bulk_requests(draft, migration_request, options)
        selected = bulk.select_batches(
            requests, draft.read("asset"), *ASSET_PATH_COLUMNS
        )
        draft.replace_all(
            bulk_asset_ledger=bulk.asset_ledger(selected, options),
            quarantined_request=requests.rejected(),
        )
        draft.truncate("bulk_file_ledger")
    return draft.read("bulk_asset_ledger")


def migrate_all(
    workspace: Workspace,
    migration_request: DataFrame,
    options: QueueOptions = QueueOptions(),
) -> None:
    """Plan and apply one batch of every active request against the same catalog snapshot.

    Each asset is transferred at most once. A request that would create a duplicate at its
    destination is rejected entirely and written to ``quarantined_request``. File moves are stored
    in ``bulk_move``.
    """
    with workspace.change() as draft:
        asset = draft.read("asset")
        requests = _build_bulk_requests(draft, migration_request, options)
        asset_file = draft.read("asset_file")
        duplicate_key = options.duplicate_key
        selected = stage(
            bulk.select_batches(requests, asset, *duplicate_key, *ASSET_PATH_COLUMNS)
        )
        rejected = stage(bulk.find_rejected_requests(selected, asset, duplicate_key))
        accepted = bulk.filter_accepted_assets(selected, rejected)
        conflicting_requests = requests.rows.join(rejected, "request_id", "left_semi")
        draft.replace_all(
            bulk_asset_ledger=mark_migrated(bulk.asset_ledger(accepted, options)),
            bulk_file_ledger=mark_migrated(
                bulk.file_ledger(accepted, asset_file, options=options)
            ),
            quarantined_request=requests.rejected().unionByName(
                conflicting_requests.withColumn("cause", F.lit("duplicate"))
            ),
        )
        asset_ledger = draft.read("bulk_asset_ledger")
        file_ledger = draft.read("bulk_file_ledger")
        moves = get_ledger_moves(asset_ledger, file_ledger)
        write_changes(
            draft,
            asset_changes(asset_ledger),
            file_changes(file_ledger),
            "bulk_move",
            moves,
        )


def migrate_in_waves(
    workspace: Workspace,
    migration_request: DataFrame,
    options: QueueOptions = QueueOptions(),
) -> DataFrame:
    """Merge accounts along request chains and return the stored ``wave_transfer`` table.

    The catalog is rewritten once, after the last wave, and each file has one move in ``bulk_move``
    from its initial to its final path. Requests in a cycle cannot be ordered; they are written to
    ``quarantined_request`` with the cause ``ring``.
    """
    with workspace.change() as draft:
        requests = _build_bulk_requests(draft, migration_request, options)
        wave_order = resolve_transfer_chains(requests.rows).select("src_user", "wave")
        ordered = replace(
            requests, rows=stage(requests.rows.join(wave_order, "src_user"))
        )
        cyclic_requests = ordered.rows.where(F.isnull("wave")).withColumn(
            "cause", F.lit("ring")
        )
        runnable = ordered.where(F.isnotnull("wave"))
        draft.replace_all(
            wave_transfer=waves.run_waves(runnable, draft.read("asset")),
            quarantined_request=runnable.rejected()
            .unionByName(cyclic_requests)
            .drop("wave"),
        )
        transfers = draft.read("wave_transfer")
        files = stage(
            waves.rewrite_file_paths_by_route(
                draft.read("asset_file"), transfers, options.media_root
            )
        )
        assets = transfers.select("id", "ownerId", *ASSET_PATH_COLUMNS)
        moves = waves.build_direct_moves(transfers, files)
        write_changes(draft, assets, file_changes(files), "bulk_move", moves)
    return transfers
