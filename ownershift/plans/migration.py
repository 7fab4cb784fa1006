"""The two phases of a migration: plan changes in the ledgers, then apply them to the catalog."""

from __future__ import annotations

import copy
import logging
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame

from ownershift.arguments import PLAN, Migration, parse_operation
from ownershift.errors import InvalidTable
from ownershift.operators import ledger
from ownershift.operators.accounts import resolve_users
from ownershift.operators.filters import filter_expression
from ownershift.operators.guards import check_duplicate_key
from ownershift.operators.links import expand_to_linked_assets
from ownershift.operators.manifest import move_manifest
from ownershift.operators.planning import (
    plan_asset_files,
    plan_assets,
    with_skip_reason,
)
from ownershift.operators.selection import (
    filter_owner,
    join_child_paths,
    join_children,
    select_next_batch,
    select_assets,
)
from ownershift.plans.apply import apply_pending
from ownershift.schemas import ASSET, LEDGER_TABLES
from ownershift.session import run_concurrently
from ownershift.sources.workspace import DraftVersion, Version, Workspace

log = logging.getLogger(__name__)

# Workspace note keys: the version that last truncated the ledgers, the batches applied since, and
# the arguments whose state table column is missing or too narrow.
RESET_NOTE = "ledgers_emptied_in"
PROGRESS_NOTE = "applied_batches"
_NOTED_ARGUMENTS = ("batch_size", "library_sidecars", "media_root", "duplicate_key")


def saved_arguments(version: Version) -> Migration | None:
    """Return the arguments of the latest plan, or ``None`` if nothing has been planned yet."""
    saved = ledger.get_saved_migration(version.read("migration_state"))
    if saved is None or version.is_attached("migration_state"):
        return saved
    overrides = {
        name: version.notes[name] for name in _NOTED_ARGUMENTS if name in version.notes
    }
    saved = replace(saved, **overrides)
    return replace(saved, duplicate_key=tuple(saved.duplicate_key))


class PlannedRows(NamedTuple):
    """The rows that one plan appended to the asset and file ledgers."""

    assets: DataFrame
    files: DataFrame


class MigrationJob:
    """Runs a migration in a workspace. The constructor raises on an unknown account or column.

    ``plan`` and ``apply`` each commit one version. Methods that take a draft expose the individual
    steps, so other jobs can combine them with additional writes in a single commit.
    """

    def __init__(self, workspace: Workspace, migration: Migration):
        self.workspace = workspace
        self.migration = migration
        version = workspace.latest()
        self.handover = resolve_users(version.read("app_user"), migration)
        columns = version.read("asset").columns if "asset" in version else ASSET.names
        check_duplicate_key(migration.duplicate_key, columns)

    @classmethod
    def from_saved(cls, workspace: Workspace) -> MigrationJob:
        """Create a job for the most recently planned migration in the workspace."""
        saved = saved_arguments(workspace.latest())
        if saved is None:
            raise InvalidTable(
                "migration_state is empty: no migration has been planned yet"
            )
        return cls(workspace, saved)

    def with_batch_size(self, batch_size: int | None) -> MigrationJob:
        """Return a copy of this job with a new batch size. This does not reset the ledgers."""
        resized = copy.copy(self)
        resized.migration = replace(self.migration, batch_size=batch_size)
        return resized

    def plan(self) -> PlannedRows:
        """Dry run: add the next batch and its files to the ledgers. The catalog is not changed.

        The batch limit is applied before already planned rows are filtered out, so planning is
        idempotent and only an apply advances to the next batch.
        """
        with self.workspace.change() as draft:
            return self.plan_into(draft, self.select(draft))

    def plan_with_linked_assets(self) -> DataFrame:
        """Plan the next batch and every eligible source asset linked to it.

        Returns the ``linked_asset`` table: each ``asset_id`` with ``hops``, the length of its
        shortest path to the batch.
        """
        with self.workspace.change() as draft:
            candidates = select_assets(draft.read("asset"), self.handover.src)
            expanded = expand_to_linked_assets(candidates, self.select(draft))
            linked = draft.replace(
                "linked_asset", expanded.withColumnRenamed("id", "asset_id")
            )
            ids = linked.selectExpr("asset_id AS id")
            self.plan_into(draft, candidates.join(ids, "id", "left_semi"))
        return linked

    def plan_with_skips(self) -> PlannedRows:
        """Plan the next batch, skipping the duplicates and unsafe paths that would block it.

        Skipped assets and their files go to ``skipped_asset`` and ``skipped_file`` with a reason.
        They do not count toward the batch size, so they cannot stall later batches.
        """
        with self.workspace.change() as draft:
            asset = draft.read("asset")
            handover = self.handover
            matching = self.with_batch_size(None).select(draft)
            classified = plan_assets(
                with_skip_reason(matching, asset, handover), handover
            )
            skipped = draft.replace("skipped_asset", classified.where("is_skipped"))
            children = join_children(draft.read("asset_file"), skipped, "skip_reason")
            remaining = matching.join(
                skipped.selectExpr("asset_id AS id"), "id", "left_anti"
            )
            planned, _ = run_concurrently(
                draft.spark,
                lambda: self.plan_into(
                    draft, select_next_batch(remaining, self.migration.batch_size)
                ),
                lambda: draft.replace(
                    "skipped_file", plan_asset_files(children, handover)
                ),
            )
        return planned

    def apply(self) -> None:
        """Write all pending ledger rows to the catalog, mark them applied and list the file moves.

        Raises ``ApplyRefused`` if any row fails validation; only the ``apply_refusal`` report is
        then written. If the arguments have changed, the ledgers are reset and nothing is applied.
        """
        with self.workspace.change() as draft:
            was_reset = self.reset_if_changed(draft)
            error = None if was_reset else apply_pending(draft, self.handover)
        if error:
            raise error

    def check_filter(self) -> None:
        """Fail fast on an invalid filter, for jobs that write before they select assets."""
        self.matching(self.workspace.latest())

    def matching(self, version: Version) -> DataFrame:
        """Return all source assets that match the filter, regardless of eligibility."""
        source_assets = filter_owner(version.read("asset"), self.handover.src)
        return filter_expression(
            source_assets, self.migration.asset_filter, version.read
        )

    def select(self, version: Version) -> DataFrame:
        """Return the next batch. An invalid filter or negative size raises before any write."""
        asset_filter = self.migration.asset_filter
        batch_size = self.migration.batch_size
        asset = version.read("asset")
        return select_assets(
            asset, self.handover.src, asset_filter, batch_size, version.read
        )

    def reset_if_changed(self, draft: DraftVersion) -> bool:
        """Truncate the ledgers unless they belong to this migration. Return ``True`` if reset."""
        saved = saved_arguments(draft)
        if self.migration.continues(saved):
            return False
        if any(name in draft for name in LEDGER_TABLES):
            log.warning("dropping the ledgers of %s to start %s", saved, self.migration)
        for name in LEDGER_TABLES:
            draft.truncate(name)
        draft.notes.update({RESET_NOTE: draft.number, PROGRESS_NOTE: 0})
        return True

    def plan_into(self, draft: DraftVersion, selected: DataFrame) -> PlannedRows:
        """Plan the ``selected`` assets, resetting the ledgers first if the migration is new."""
        self.reset_if_changed(draft)
        return self.extend(draft, selected)

    def extend(self, draft: DraftVersion, selected: DataFrame) -> PlannedRows:
        """Add the ``selected`` assets and any derived files to the ledgers; save the arguments."""

        def extend_ledgers() -> PlannedRows:
            assets = self.add_assets(draft, selected)
            if "asset_file" not in draft:
                return PlannedRows(assets, draft.read("file_ledger").limit(0))
            return PlannedRows(assets, self.add_ledger_files(draft))

        planned, _ = run_concurrently(
            draft.spark, extend_ledgers, lambda: self.save_arguments(draft)
        )
        return planned

    def add_assets(
        self, draft: DraftVersion, selected: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Append the selected assets not yet in the asset ledger and return the new rows."""
        unplanned = ledger.filter_not_in_ledger(selected, draft.read("asset_ledger"))
        return draft.append(
            "asset_ledger", plan_assets(unplanned, self.handover), order
        )

    def add_files(
        self, draft: DraftVersion, children: DataFrame, order: Sequence[str] = ()
    ) -> DataFrame:
        """Append the derived files not yet in the file ledger and return the new rows."""
        unplanned = ledger.filter_not_in_ledger(children, draft.read("file_ledger"))
        return draft.append(
            "file_ledger", plan_asset_files(unplanned, self.handover), order
        )

    def add_ledger_files(self, draft: DraftVersion) -> DataFrame:
        """Call ``add_files`` for all assets in the ledger, including those already migrated."""
        children = join_child_paths(
            draft.read("asset_file"), draft.read("asset_ledger")
        )
        return self.add_files(draft, children)

    def save_arguments(self, draft: DraftVersion) -> None:
        """Overwrite the saved arguments in ``migration_state`` and the workspace notes."""
        batch_size_fits = ledger.fits_state_table(self.migration.batch_size)
        state_args = (
            self.migration
            if batch_size_fits
            else replace(self.migration, batch_size=None)
        )
        draft.replace(
            "migration_state", ledger.build_state_row(draft.spark, state_args)
        )
        draft.notes.update(
            {name: getattr(self.migration, name) for name in _NOTED_ARGUMENTS}
        )


def migrate(
    workspace: Workspace, migration: Migration, op: str | None = PLAN
) -> DataFrame:
    """Run the ``plan`` or ``apply`` phase and return the outstanding file moves."""
    operation = parse_operation(op)
    job = MigrationJob(workspace, migration)
    if operation == PLAN:
        job.plan()
    else:
        job.apply()
    return move_manifest(*workspace.latest().ledgers())
