"""Migrate an account whose files span multiple media roots."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.arguments import Migration
from ownershift.operators.guards import (
    find_duplicate_conflicts,
    find_destination_duplicates,
)
from ownershift.operators.manifest import move_manifest
from ownershift.plans.apply import apply_pending
from ownershift.plans.migration import MigrationJob
from ownershift.sources.scratch import scratch_scope
from ownershift.sources.workspace import DraftVersion, Workspace

_REPORT_TABLES = ("root_plan", "root_clash", "root_move")


def migrate_media_roots(
    workspace: Workspace, migration: Migration, media_roots: Iterable[str]
) -> DataFrame:
    """Plan and apply each root in its own commit, starting from the previous run's output.

    Returns the ``root_plan`` table: each planned asset with its ``media_root``, its new original
    path and its duplicate count at the destination (``held``). A run with any duplicates is
    rejected entirely and its conflicts are written to ``root_clash``; later runs still proceed. The
    ledgers cover one run at a time, so the moves of all applied runs accumulate in ``root_move``.
    """
    roots = list(media_roots)
    for index, root in enumerate(roots):
        job = MigrationJob(workspace, replace(migration, media_root=root))
        with scratch_scope(), workspace.change() as draft:
            for name in () if index else _REPORT_TABLES:
                draft.truncate(name)
            job.plan_into(draft, job.select(draft))
            asset, ledgers = draft.read("asset"), draft.ledgers()
            planned = find_destination_duplicates(
                asset, ledgers[0], job.handover, "new_original_path"
            )
            duplicate_counts = _append_report(draft, "root_plan", planned, root)
            if apply_pending(
                draft,
                job.handover,
                duplicate_counts,
                source_apart=index + 1 < len(roots),
            ):
                conflicts = find_duplicate_conflicts(
                    asset, draft.read("apply_refusal"), job.handover
                )
                _append_report(draft, "root_clash", conflicts, root)
            else:
                _append_report(
                    draft, "root_move", move_manifest(*draft.ledgers()), root
                )
    return workspace.read("root_plan")


def _append_report(
    draft: DraftVersion, name: str, df: DataFrame, root: str
) -> DataFrame:
    """Append one root's rows to a report table and return the stored rows."""
    return draft.append(name, df.withColumn("media_root", F.lit(root)))
