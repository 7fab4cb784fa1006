"""Write steps shared by several jobs."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import Column, DataFrame

from ownershift.operators.apply import update_by_id
from ownershift.operators.ledger import filter_pending, get_ledger_key
from ownershift.schemas import LEDGER_TABLES
from ownershift.session import run_concurrently
from ownershift.sources.exports import read_review, write_move_script, write_review
from ownershift.sources.workspace import DraftVersion, Version

log = logging.getLogger(__name__)


def update_table(
    draft: DraftVersion, name: str, changes: DataFrame, prefilter: Column | None = None
) -> None:
    """Update the rows of a catalog table with ``changes``, matching on ``id``.

    ``prefilter`` is an optional predicate; see ``prefilter_by_keys``.
    """
    apply_updates = partial(update_by_id, changes=changes)
    draft.rewrite(name, changes.select("id"), apply_updates, prefilter, unique=True)


def export_move_script(draft: DraftVersion, moves: DataFrame) -> None:
    """Overwrite the ``move_script`` export with the commands in ``moves``."""
    draft.export("move_script", partial(write_move_script, moves))


def unmoved_note_key(move_table: str) -> str:
    """Return the note key that records which version wrote ``move_table``, until its moves run."""
    return f"unmoved:{move_table}"


def write_changes(
    draft: DraftVersion,
    assets: DataFrame,
    files: DataFrame,
    move_table: str,
    moves: DataFrame,
) -> None:
    """Update both catalog tables, and write and export the corresponding file moves."""
    if pending_version := draft.notes.get(unmoved_note_key(move_table)):
        log.warning(
            "%s of version %d was not carried out; run it first",
            move_table,
            pending_version,
        )
    draft.notes[unmoved_note_key(move_table)] = draft.number
    run_concurrently(
        draft.spark,
        lambda: update_table(draft, "asset", assets),
        lambda: update_table(draft, "asset_file", files),
        lambda: export_move_script(draft, draft.replace(move_table, moves)),
    )


def export_review(
    draft: DraftVersion, asset_ledger: DataFrame, file_ledger: DataFrame
) -> None:
    """Export the pending rows as ``asset_ledger_review`` and ``file_ledger_review``."""

    def export(name: str, ledger: DataFrame) -> None:
        draft.export(
            name,
            partial(write_review, filter_pending(ledger), [get_ledger_key(ledger)]),
        )

    run_concurrently(
        draft.spark,
        lambda: export("asset_ledger_review", asset_ledger),
        lambda: export("file_ledger_review", file_ledger),
    )


def read_exported_review(version: Version) -> list[DataFrame]:
    """Read the pending rows of both ledgers from the exported review files."""
    return [
        read_review(
            version.spark,
            version.export_path(f"{name}_review"),
            version.read(name).schema,
        )
        for name in LEDGER_TABLES
    ]
