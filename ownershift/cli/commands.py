"""CLI command handlers. Each handler's docstring is also its help text."""

from __future__ import annotations

import sys
from argparse import Namespace
from collections.abc import Mapping
from dataclasses import asdict, fields, replace

from pyspark.sql import DataFrame

from ownershift.arguments import APPLY, Migration, QueueOptions
from ownershift.errors import MigrationError
from ownershift.functions.paths import MEDIA_ROOT
from ownershift.operators.ledger import require_saved_migration
from ownershift.operators.preflight import run_preflight_checks
from ownershift.operators.reports import compute_plan_stats
from ownershift.plans import (
    batches,
    bulk,
    catalog,
    file_moves,
    media_roots,
    ordered_moves,
    repairs,
)
from ownershift.plans.in_database import DatabaseMigration
from ownershift.plans.migration import MigrationJob, saved_arguments
from ownershift.plans.reports import run_report
from ownershift.plans.rollback import roll_back
from ownershift.plans.steps import export_move_script
from ownershift.schemas import LEDGER_TABLES
from ownershift.sources.database import Database
from ownershift.sources.jdbc import JdbcDatabase
from ownershift.sources.media_tree import list_files, require_media_root
from ownershift.sources.sqlite import SqliteDatabase
from ownershift.sources.tables import read_table_stream
from ownershift.sources.workspace import Workspace
from ownershift.streaming import applying, monitoring, planning


def _get_migration_args(options: Namespace) -> dict[str, object]:
    """Return the ``Migration`` arguments specified on the command line."""
    return {
        f.name: getattr(options, f.name) for f in fields(Migration) if f.name in options
    }


def _build_migration(options: Namespace) -> Migration:
    return Migration(**_get_migration_args(options))


def _open_database(workspace: Workspace, options: Namespace) -> Database:
    database_cls = (
        JdbcDatabase if options.database.startswith("jdbc:") else SqliteDatabase
    )
    return database_cls(workspace.spark, options.database)


def _load_database_migration(
    workspace: Workspace, options: Namespace
) -> DatabaseMigration:
    database = _open_database(workspace, options)
    saved_migration = require_saved_migration(database.read("migration_state"))
    return DatabaseMigration(
        database, replace(saved_migration, **_get_migration_args(options))
    )


def _print_values(values: Mapping[str, object]) -> None:
    for name, value in values.items():
        print(f"{name}: {value}")


def _print_counts(df: DataFrame, column: str) -> None:
    """Print row counts grouped by a low-cardinality column, such as a status."""
    _print_values(dict(sorted(df.groupBy(column).count().collect())))


def _print_review(review: batches.BatchReview) -> None:
    _print_values({"num_assets": review.num_assets, **review.stats})
    print(f"assets to review: {review.asset_review}")
    print(f"files to review: {review.file_review}")
    print(f"move list: {review.move_script}")


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.out:
        df.write.format(options.format).option("header", True).save(options.out)
    else:
        df.show(truncate=False)


def load(workspace: Workspace, options: Namespace) -> None:
    """Validate a catalog and load it into the workspace."""
    _print_counts(catalog.load_catalog(workspace, options.data_dir), "problem")


def attach(workspace: Workspace, options: Namespace) -> None:
    """Register external tables, such as a request queue or a move log, without copying them."""
    Workspace.over(workspace.spark, options.data_dir, options.tables, workspace.root)


def scan(workspace: Workspace, options: Namespace) -> None:
    """Scan the media tree and write the file listing to the media_file table."""
    require_media_root(workspace.spark, options.media_dir)
    with workspace.change() as txn:
        listing_df = txn.replace(
            "media_file", list_files(workspace.spark, options.media_dir)
        )
    print(f"files: {listing_df.count()}")


def plan(workspace: Workspace, options: Namespace) -> None:
    """Plan the next batch and write it out for review."""
    if options.database:
        database_job = DatabaseMigration(
            _open_database(workspace, options), _build_migration(options)
        )
        database_job.plan()
        _print_review(batches.review_database_plan(database_job, workspace))
        return
    job = MigrationJob(workspace, _build_migration(options))
    if options.with_linked:
        job.plan_with_linked_assets()
    elif options.with_skips:
        job.plan_with_skips()
        _print_counts(workspace.read("skipped_asset"), "skip_reason")
    else:
        job.plan()
    _print_review(batches.review_plan(job))


def refresh(workspace: Workspace, options: Namespace) -> None:
    """Update the pending plan with changes made since planning, and write it out for review."""
    job = MigrationJob.from_saved(workspace)
    _print_counts(repairs.refresh_plan(job), "action")
    _print_review(batches.review_plan(job))


def check(workspace: Workspace, options: Namespace) -> None:
    """Validate the pending plan against the catalog and the last scan; fail if it has problems."""
    handover = MigrationJob.from_saved(workspace).handover
    with workspace.change() as txn:
        tables = map(txn.read, ("asset", "asset_file", *LEDGER_TABLES, "media_file"))
        findings_df = txn.replace(
            "plan_finding", run_preflight_checks(*tables, handover)
        )
    _print_counts(findings_df, "problem")
    if not findings_df.isEmpty():
        raise MigrationError(
            "the plan has problems; the table plan_finding lists the rows"
        )


def apply(workspace: Workspace, options: Namespace) -> None:
    """Apply the stored plan to the catalog."""
    if options.database:
        job = _load_database_migration(workspace, options)
        with workspace.change() as txn:
            export_move_script(txn, job.run(APPLY))
        _print_values(compute_plan_stats(*job.ledgers()).first().asDict())
        print(f"move list: {txn.export_path('move_script')}")
        return
    saved_migration = MigrationJob.from_saved(workspace).migration
    MigrationJob(
        workspace, replace(saved_migration, **_get_migration_args(options))
    ).apply()
    status(workspace, options)


def move(workspace: Workspace, options: Namespace) -> None:
    """Move the files for applied rows, or the files in another stored move list."""
    if options.table:
        media_root = getattr(options, "media_root", MEDIA_ROOT)
        results_df = file_moves.move_listed_files(
            workspace, options.table, options.media_dir, options.version, media_root
        )
    elif options.database:
        results_df = _load_database_migration(workspace, options).move_files(
            options.media_dir
        )
    else:
        results_df = file_moves.move_files(workspace, options.media_dir)
    _print_counts(results_df, "status")


def reorder(workspace: Workspace, options: Namespace) -> None:
    """Plan or execute the move order for chains, swaps and cycles in move_queue."""
    if options.media_dir:
        results_df = ordered_moves.move_in_phases(workspace, options.media_dir)
    else:
        tables = map(workspace.read, ("move_queue", "media_file"))
        results_df = ordered_moves.plan_move_order(workspace, *tables)
    _print_counts(results_df, "status")


def roots(workspace: Workspace, options: Namespace) -> None:
    """Plan and apply once per media root; "move --table root_move" then moves the files."""
    migration = replace(_build_migration(options), batch_size=None)
    planned_df = media_roots.migrate_media_roots(workspace, migration, options.roots)
    _print_counts(planned_df, "media_root")
    if not planned_df.where("held > 0").isEmpty():
        raise MigrationError(
            "a run was refused; the table root_clash lists the duplicates"
        )


def migrate(workspace: Workspace, options: Namespace) -> None:
    """Plan one batch, ask for confirmation, apply it and move its files."""

    def confirm(review: batches.BatchReview) -> bool:
        _print_review(review)
        if options.yes:
            return True
        print("Apply this plan? [y/N]", flush=True)
        return sys.stdin.readline().strip().lower() in ("y", "yes")

    migration = _build_migration(options)
    if options.database:
        job = DatabaseMigration(_open_database(workspace, options), migration)
        results_df = batches.migrate_database_batch(
            job, workspace, options.media_dir, confirm
        )
    else:
        results_df = batches.migrate_batch(
            workspace, migration, options.media_dir, confirm
        )
    if results_df is None:
        print("The plan stays pending.")
    else:
        _print_counts(results_df, "status")


def drain(workspace: Workspace, options: Namespace) -> None:
    """Plan and apply batches of increasing size until no assets remain, without moving files."""
    migration = _build_migration(options)
    batches.migrate_in_rounds(workspace, migration).orderBy("round_no").show()
    stats = compute_plan_stats(*workspace.latest().ledgers()).first()
    if stats.asset_pending or stats.asset_file_pending:
        raise MigrationError(
            "the last batch was refused; the table apply_refusal lists the rows"
        )


def rollback(workspace: Workspace, options: Namespace) -> None:
    """Roll back the applied batches; "move --table reverse_move" then restores the files."""
    _print_counts(roll_back(workspace), "outcome")


def queue(workspace: Workspace, options: Namespace) -> None:
    """Process all active requests in the queue; "move --table bulk_move" then moves the files."""
    jobs = {
        "plan": bulk.plan_all,
        "apply": bulk.migrate_all,
        "waves": bulk.migrate_in_waves,
    }
    requests_df = workspace.read("migration_request")
    jobs[options.mode](
        workspace, requests_df, QueueOptions(**_get_migration_args(options))
    )
    print("quarantined requests")
    _print_counts(workspace.read("quarantined_request"), "cause")


def repair(workspace: Workspace, options: Namespace) -> None:
    """Rename colliding target paths in the plan, or plan moves for misplaced or lost files."""
    media_file_df = workspace.read("media_file")
    if options.problem == "collisions":
        _print_counts(
            repairs.resolve_target_collisions(workspace, media_file_df), "kind"
        )
    elif options.problem == "misplaced":
        _print_counts(
            repairs.relocate_misplaced_files(workspace, media_file_df), "outcome"
        )
        print(
            'The catalog has changed; "move --table repair_move" lets the files follow.'
        )
    else:
        _print_counts(repairs.plan_recovery(workspace, media_file_df), "kind")
        print('"move --table recovery_move" puts these files back.')


def stream(workspace: Workspace, options: Namespace) -> None:
    """Stream new rows from a data directory; "plan" extends the saved migration."""

    def read_stream(table: str) -> DataFrame:
        return read_table_stream(workspace.spark, options.data_dir, table)

    if options.job == "plan":
        job = MigrationJob.from_saved(workspace)
        assets_df = read_stream("asset")
        files_df = read_stream("asset_file")
        query = planning.start_file_planning_stream(
            job, assets_df, files_df, options.every
        )
    else:
        start_query, table = {
            "apply": (applying.apply_arriving_rows, "asset_ledger"),
            "requests": (monitoring.track_saved_arguments, "migration_request"),
            "moves": (monitoring.track_move_progress, "move_log"),
            "uploads": (monitoring.track_upload_sessions, "asset"),
        }[options.job]
        query = start_query(workspace, read_stream(table), every=options.every)
    query.awaitTermination()


def status(workspace: Workspace, options: Namespace) -> None:
    """Show the saved migration, its applied and pending rows and its outstanding moves."""
    version = workspace.latest()
    print(f"version: {version.number}")
    if saved_migration := saved_arguments(version):
        _print_values(asdict(saved_migration))
    _print_values(compute_plan_stats(*version.ledgers()).first().asDict())


def report(workspace: Workspace, options: Namespace) -> None:
    """Run an audit or report on the current tables."""
    _write_or_show(run_report(workspace, options.name), options)


def show(workspace: Workspace, options: Namespace) -> None:
    """Show or export a workspace table."""
    _write_or_show(workspace.read(options.table, options.version), options)


def compact(workspace: Workspace, options: Namespace) -> None:
    """Compact small files and recluster the catalog by owner."""
    catalog.compact(workspace)
