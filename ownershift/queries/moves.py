"""Queries on the move manifest and the move log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownershift.operators import move_history
from ownershift.operators.ledger import union_ledgers
from ownershift.operators.manifest import move_manifest
from ownershift.plans.file_moves import record_logged_moves
from ownershift.plans.ordered_moves import plan_move_order
from ownershift.plans.steps import export_move_script
from ownershift.schemas import LEDGER_TABLES
from ownershift.sources.tables import read_table, read_tables
from ownershift.sources.workspace import Workspace


def move_script_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the stored ledgers' outstanding move commands as text and return them."""
    with Workspace.over(spark, data_dir, LEDGER_TABLES).change() as draft:
        moves = move_manifest(*draft.ledgers())
        export_move_script(draft, moves)
    return moves.select("kind", "row_id", "command")


def move_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order queued moves that form chains, swaps or cycles into phases and store the renames."""
    tables = read_tables(spark, data_dir, "move_queue", "media_file")
    ordered_moves = plan_move_order(Workspace.new(spark), *tables)
    return ordered_moves.select("move_id", "status", "phase", "parked")


def record_moved_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the move log into the ledgers so that completed moves are not listed again."""
    workspace = Workspace.over(spark, data_dir, LEDGER_TABLES)
    ledgers_with_counts = record_logged_moves(
        workspace, read_table(spark, data_dir, "move_log")
    )
    return union_ledgers(*ledgers_with_counts, "moves", "moves_done", "is_file_moved")


def move_retry_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the applied moves that have never succeeded, each with its last failure."""
    retries = move_history.retry_list(
        *read_tables(spark, data_dir, *LEDGER_TABLES, "move_log")
    )
    with Workspace.new(spark).change() as draft:
        return draft.replace("retry_move", retries)


def move_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize file move outcomes per run, including attempts that repeated a completed move."""
    return move_history.run_summary(read_table(spark, data_dir, "move_log"))
