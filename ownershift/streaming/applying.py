"""Merge a stream of planned asset ledger rows into the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ownershift.distributed.bloom import build_in_filter
from ownershift.operators.apply import asset_changes
from ownershift.operators.guards import classify_pending_rows
from ownershift.operators.ledger import filter_pending, mark_migrated
from ownershift.plans.steps import update_table
from ownershift.session import run_concurrently
from ownershift.sources.scratch import stage
from ownershift.sources.workspace import DraftVersion, Workspace
from ownershift.streaming.sink import start_merge_stream


def apply_arriving_rows(
    workspace: Workspace, ledger_rows: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Apply each incoming pending asset ledger row to ``asset``, or quarantine it.

    Applied rows are appended to ``applied_row`` and the rest, with their outcome, to
    ``quarantined_row``. Rows are validated against a catalog snapshot from the stream's first run,
    so the outcome does not depend on arrival order. The snapshot's owners and checksums are stored
    twice, sorted by id and by owner and checksum, so a small micro-batch can skip most of the data.
    """

    def merge_batch(draft: DraftVersion, batch: DataFrame) -> None:
        if "baseline_by_id" not in draft:
            baseline = draft.read("asset").select("id", "ownerId", "checksum")
            draft.replace_all(
                baseline_by_id=baseline.orderBy("id"),
                baseline_by_content=baseline.orderBy("ownerId", "checksum", "id").drop(
                    "id"
                ),
            )
        by_id = draft.read("baseline_by_id")
        by_content = draft.read("baseline_by_content")
        classified = stage(
            classify_pending_rows(by_id, batch.dropDuplicates(["asset_id"]), by_content)
        )
        applied = classified.where("outcome = 'applied'")
        old_owner_filter = build_in_filter(
            applied.selectExpr("old_owner_id AS ownerId").distinct()
        )
        run_concurrently(
            draft.spark,
            lambda: update_table(
                draft, "asset", asset_changes(applied), old_owner_filter
            ),
            lambda: draft.append("applied_row", mark_migrated(applied)),
            lambda: draft.append(
                "quarantined_row", classified.where("outcome != 'applied'")
            ),
        )

    return start_merge_stream(
        filter_pending(ledger_rows), workspace, "apply", merge_batch, every
    )
