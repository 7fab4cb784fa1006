"""Run a migration end to end, as one confirmed batch or as growing batches until complete."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ownershift.arguments import DEFAULT_BATCH_SIZE, Migration
from ownershift.operators.manifest import move_manifest
from ownershift.operators.reports import compute_plan_stats
from ownershift.plans.apply import apply_pending
from ownershift.plans.catalog import write_clustered_by_owner
from ownershift.plans.file_moves import move_files
from ownershift.plans.in_database import DatabaseMigration
from ownershift.plans.migration import PROGRESS_NOTE, MigrationJob
from ownershift.plans.steps import export_move_script, export_review
from ownershift.schemas import BATCH_REPORT
from ownershift.session import run_concurrently
from ownershift.sources.media_tree import require_media_root
from ownershift.sources.scratch import scratch_scope
from ownershift.sources.tables import create_small_df
from ownershift.sources.workspace import DraftVersion, Workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReview:
    """Counts and export directories for the manual review of a planned batch."""

    num_assets: int
    stats: dict[str, int]
    asset_review: str
    file_review: str
    move_script: str


Confirm = Callable[[BatchReview], bool]


def _write_review(
    draft: DraftVersion, num_assets: int, ledgers: list[DataFrame]
) -> BatchReview:
    stats, *_ = run_concurrently(
        draft.spark,
        compute_plan_stats(*ledgers).first,
        lambda: export_review(draft, *ledgers),
        lambda: export_move_script(draft, move_manifest(*ledgers)),
    )
    export_paths = map(
        draft.export_path, ("asset_ledger_review", "file_ledger_review", "move_script")
    )
    review = BatchReview(num_assets, stats.asDict(), *export_paths)
    log.info("planned: %s", review)
    return review


def review_plan(job: MigrationJob) -> BatchReview:
    """Export the currently stored pending rows and move manifest, and return a summary."""
    with job.workspace.change() as draft:
        return _write_review(draft, job.matching(draft).count(), draft.ledgers())


def review_database_plan(job: DatabaseMigration, workspace: Workspace) -> BatchReview:
    """Like ``review_plan``, for database ledgers; the workspace stores only the review files."""
    with workspace.change() as draft:
        return _write_review(draft, job.matching().count(), job.ledgers())


def migrate_batch(
    workspace: Workspace, migration: Migration, media_dir: str, confirm: Confirm
) -> DataFrame | None:
    """Plan one batch and, if ``confirm`` returns true, apply it and then move its files.

    Returns the status of each move, or ``None`` if the plan was declined and remains pending.
    Calling it again processes the next batch. A rejected apply raises before any file is moved,
    and a missing media root raises before the apply.
    """
    job = MigrationJob(workspace, migration)
    run_concurrently(
        workspace.spark,
        job.plan,
        lambda: require_media_root(workspace.spark, media_dir),
    )
    if not confirm(review_plan(job)):
        return None
    job.apply()
    return move_files(workspace, media_dir)


def migrate_database_batch(
    job: DatabaseMigration, workspace: Workspace, media_dir: str, confirm: Confirm
) -> DataFrame | None:
    """Like ``migrate_batch``, for a catalog stored in a database."""
    run_concurrently(
        workspace.spark,
        job.plan,
        lambda: require_media_root(workspace.spark, media_dir),
    )
    if not confirm(review_database_plan(job, workspace)):
        return None
    job.apply()
    return job.move_files(media_dir)


def growing_batch_size(number: int) -> int:
    """Return the size for a batch number: 2, 10, 100 and so on.

    Small early batches limit the impact of mistakes; exponential growth keeps the batch count low.
    """
    return max(DEFAULT_BATCH_SIZE, 10 ** (number - 1))


def migrate_in_rounds(
    workspace: Workspace,
    migration: Migration,
    batch_size: Callable[[int], int] = growing_batch_size,
) -> DataFrame:
    """Plan and apply successive batches, and return the ``batch_report`` table.

    Each batch is one commit, so an interrupted job resumes after the last committed batch. The job
    ends when a plan has no pending rows or a batch is rejected. A rejected batch is reported and
    left pending.
    """
    job = MigrationJob(workspace, migration)
    job.check_filter()
    if workspace.latest().is_attached("asset"):
        # Cluster by owner once; otherwise every batch would rewrite the whole catalog.
        with workspace.change() as draft:
            write_clustered_by_owner(
                draft, draft.read("asset"), draft.read("asset_file")
            )
    while True:
        with scratch_scope(), workspace.change() as draft:
            job.reset_if_changed(draft)
            number = draft.notes.get(PROGRESS_NOTE, 0) + 1
            has_pending = _plan_and_report(
                job.with_batch_size(batch_size(number)), draft, number
            )
            if not has_pending or apply_pending(draft, job.handover) is not None:
                return draft.read("batch_report")
            draft.notes[PROGRESS_NOTE] = number


def _plan_and_report(job: MigrationJob, draft: DraftVersion, number: int) -> bool:
    """Plan batch ``number``; if any rows are pending, add it to the report and return true."""
    spark, selected = draft.spark, job.select(draft)
    num_assets, _ = run_concurrently(
        spark, job.matching(draft).count, lambda: job.extend(draft, selected)
    )
    stats = compute_plan_stats(*draft.ledgers()).first().asDict()
    stats.update(
        round_no=number, batch_size=job.migration.batch_size, num_assets=num_assets
    )
    has_pending = stats["asset_pending"] + stats["asset_file_pending"] > 0
    report = create_small_df(spark, [stats] if has_pending else [], BATCH_REPORT)
    if number > 1:
        report = draft.read("batch_report").where(f"round_no < {number}").union(report)
    draft.replace("batch_report", report)
    return has_pending
