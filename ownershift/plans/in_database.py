"""Migrate a database catalog in place: Spark plans and validates, the database runs the updates."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from ownershift.arguments import PLAN, Migration, parse_operation
from ownershift.errors import ApplyRefused
from ownershift.operators import ledger
from ownershift.operators.accounts import resolve_users
from ownershift.operators.filters import find_referenced_columns, filter_expression
from ownershift.operators.guards import check_duplicate_key, find_apply_violations
from ownershift.operators.manifest import move_manifest, get_outstanding_moves
from ownershift.operators.moves import is_done, record_progress
from ownershift.operators.planning import plan_asset_files, plan_assets
from ownershift.operators.selection import join_children, select_assets
from ownershift.plans.file_moves import run_moves
from ownershift.schemas import (
    ASSET,
    ASSET_PATH_COLUMNS,
    ASSET_PATHS,
    LEDGER_TABLES,
    SCHEMAS,
    THUMB,
    WORK_TABLES,
    PathKind,
)
from ownershift.session import run_concurrently
from ownershift.sources.database import Database, quote_literal, quote
from ownershift.sources.media_tree import MediaTree, TreeConstructor
from ownershift.sources.scratch import scratch_scope, stage
from ownershift.sources.tables import empty_table

log = logging.getLogger(__name__)

_PLANNED_COLUMNS = ("id", "ownerId", "isExternal", *ASSET_PATH_COLUMNS)
_PENDING_PREDICATE = 'NOT "is_db_migrated"'
_UNMOVED_PREDICATE = 'NOT "is_file_moved"'


class DatabaseMigration:
    """A migration whose ledgers are stored in the catalog database; each phase is one transaction.

    The phases behave like those of ``MigrationJob``. Reads are limited to the rows of the two
    accounts and the ledgers, and to the columns each phase needs. Only the accounts, filter and
    batch size are persisted, so any other argument must be passed to each phase.
    """

    def __init__(self, database: Database, migration: Migration):
        self.database = database
        self.migration = migration
        check_duplicate_key(migration.duplicate_key, ASSET.names)
        src, dest = (
            quote_literal(email or "")
            for email in (migration.src_user, migration.dest_user)
        )
        accounts = database.read("app_user", where=f'"email" IN ({src}, {dest})')
        self.handover = resolve_users(accounts, migration)
        self._owned_by_source = f'"ownerId" = {quote_literal(self.handover.src.id)}'
        for name in WORK_TABLES:
            database.create_if_absent(name)

    def run(self, op: str | None = PLAN) -> DataFrame:
        """Run one phase, ``plan`` or ``apply``, and return the outstanding file moves.

        The phases share state only through the database, so the plan can be reviewed there for as
        long as needed.
        """
        if parse_operation(op) == PLAN:
            self.plan()
        else:
            self.apply()
        return self.moves()

    def matching(self) -> DataFrame:
        """Return all source assets that match the filter, including those that cannot migrate."""
        asset_filter = self.migration.asset_filter
        return filter_expression(
            self._source_assets(), asset_filter, self._for_subquery
        )

    def ledgers(self, where: str = "1=1") -> list[DataFrame]:
        """Read the asset ledger and the file ledger, filtered by a SQL predicate."""
        read_tasks = (
            partial(self.database.read, name, where=where) for name in LEDGER_TABLES
        )
        return run_concurrently(self.database.spark, *read_tasks)

    def moves(self) -> DataFrame:
        """Return the move manifest for all ledger rows not flagged as moved."""
        return move_manifest(*self.ledgers(_UNMOVED_PREDICATE))

    @scratch_scope()
    def plan(self) -> None:
        """Add the next batch and its files to the ledgers, and save the arguments."""
        database = self.database
        migration = self.migration
        transfer = self.handover
        asset, asset_file, is_resuming = run_concurrently(
            database.spark, self._source_assets, self._files_in_reach, self._continues
        )
        selected = select_assets(
            asset,
            transfer.src,
            migration.asset_filter,
            migration.batch_size,
            self._for_subquery,
        )
        if is_resuming:
            asset_ledger, file_ledger = self.ledgers()
        else:
            asset_ledger, file_ledger = (
                empty_table(database.spark, SCHEMAS[name]) for name in LEDGER_TABLES
            )
        new_assets = stage(
            plan_assets(ledger.filter_not_in_ledger(selected, asset_ledger), transfer)
        )
        child_files = join_children(asset_file, asset_ledger.unionByName(new_assets))
        inserts = {
            "asset_ledger": new_assets,
            "file_ledger": plan_asset_files(
                ledger.filter_not_in_ledger(child_files, file_ledger), transfer
            ),
            "migration_state": ledger.build_state_row(database.spark, migration),
        }
        with self._uploaded(
            inserts
        ) as staging_queries, database.transaction() as execute:
            self._empty(execute, ["migration_state"] if is_resuming else WORK_TABLES)
            for name, df in inserts.items():
                columns = ", ".join(map(quote, df.columns))
                execute(
                    f"INSERT INTO {database.table(name)} ({columns}) {staging_queries[name]}"
                )

    @scratch_scope()
    def apply(self) -> None:
        """Apply the pending ledger rows to the catalog, or raise ``ApplyRefused``."""
        database = self.database
        if not self._continues():
            with database.transaction() as execute:
                self._empty(execute, LEDGER_TABLES)
            return
        self._check_pending()
        owner_assignment = f'"ownerId" = {quote_literal(self.handover.dest.id)}'
        with database.transaction() as execute:
            execute(
                self._update("asset", "asset_ledger", ASSET_PATHS, owner_assignment)
            )
            execute(self._update("asset_file", "file_ledger", [THUMB]))
            for table in map(database.table, LEDGER_TABLES):
                execute(
                    f'UPDATE {table} SET "is_db_migrated" = TRUE WHERE {_PENDING_PREDICATE}'
                )

    def move_files(
        self, media_dir: str, tree_factory: TreeConstructor = MediaTree
    ) -> DataFrame:
        """Move the files of applied rows, flag completed rows and return each move's status."""
        ledgers = self.ledgers(_UNMOVED_PREDICATE)
        media_root = self.migration.media_root
        outcomes = run_moves(
            get_outstanding_moves(*ledgers), media_dir, stage, media_root, tree_factory
        )
        progress = outcomes.withColumn("is_done", is_done())
        completed_keys = {
            name: record_progress(df, progress)
            .where("is_file_moved")
            .select(df.columns[0])
            for name, df in zip(LEDGER_TABLES, ledgers)
        }
        with self._uploaded(
            completed_keys
        ) as staging_queries, self.database.transaction() as execute:
            for name, keys in completed_keys.items():
                update_sql = (
                    f'UPDATE {self.database.table(name)} SET "is_file_moved" = TRUE'
                )
                execute(
                    f"{update_sql} WHERE {quote(keys.columns[0])} IN ({staging_queries[name]})"
                )
        return outcomes

    def _continues(self) -> bool:
        """Check whether the stored ledgers belong to this migration; if not, they need clearing."""
        saved = ledger.get_saved_migration(self.database.read("migration_state"))
        saved = saved and replace(saved, media_root=self.migration.media_root)
        if saved and not self.migration.continues(saved):
            log.warning("dropping the ledgers of %s to start %s", saved, self.migration)
        return self.migration.continues(saved)

    def _source_assets(self) -> DataFrame:
        filter_columns = find_referenced_columns(
            ASSET.names, self.migration.asset_filter or ""
        )
        columns = list(dict.fromkeys([*_PLANNED_COLUMNS, *filter_columns]))
        return self.database.read("asset", columns, self._owned_by_source)

    def _for_subquery(self, name: str) -> DataFrame:
        """Read a table used in a filter subquery, pruned to its key and any referenced columns."""
        key, *non_key_columns = SCHEMAS[name].names
        filter_columns = find_referenced_columns(
            non_key_columns, self.migration.asset_filter
        )
        return self.database.read(name, [key, *filter_columns])

    def _files_in_reach(self) -> DataFrame:
        """Read the ``asset_file`` rows of source-owned assets and previously planned assets."""
        table = self.database.table
        parent_ids_sql = (
            f'SELECT "id" FROM {table("asset")} WHERE {self._owned_by_source} '
            f'UNION SELECT "asset_id" FROM {table("asset_ledger")}'
        )
        columns = ["id", "assetId", "path"]
        return self.database.read(
            "asset_file", columns, f'"assetId" IN ({parent_ids_sql})'
        )

    def _check_pending(self) -> None:
        read = self.database.read
        dest = self.handover.dest
        asset_predicate = f'"ownerId" = {quote_literal(dest.id)} OR "id" IN ({self._pending("asset_ledger")})'
        null_path_predicate = (
            f'"id" IN ({self._pending("file_ledger")} AND "new_path" IS NULL)'
        )
        asset_columns = list(
            dict.fromkeys(["id", "ownerId", *self.handover.duplicate_key])
        )
        asset, asset_file, ledgers = run_concurrently(
            self.database.spark,
            lambda: read("asset", asset_columns, asset_predicate),
            lambda: read("asset_file", ["id"], null_path_predicate),
            lambda: self.ledgers(_PENDING_PREDICATE),
        )
        violations = find_apply_violations(asset, asset_file, *ledgers, self.handover)
        if cause_counts := violations.groupBy("cause").count().collect():
            raise ApplyRefused(dict(cause_counts))

    def _pending(self, ledger_name: str) -> str:
        """Build the query that selects the keys of a ledger's pending rows."""
        key = quote(SCHEMAS[ledger_name].names[0])
        return f"SELECT {key} FROM {self.database.table(ledger_name)} WHERE {_PENDING_PREDICATE}"

    def _update(
        self,
        name: str,
        ledger_name: str,
        kinds: Sequence[PathKind],
        *extra_assignments: str,
    ) -> str:
        """Build the UPDATE that copies the new paths of pending rows into a catalog table."""
        target_table = self.database.table(name)
        ledger_table = self.database.table(ledger_name)
        join_condition = f'{ledger_table}.{quote(SCHEMAS[ledger_name].names[0])} = {target_table}."id"'
        path_assignments = (
            f"{quote(kind.column)} = (SELECT {quote(kind.new)} FROM {ledger_table} WHERE {join_condition})"
            for kind in kinds
        )
        assignments = ", ".join([*extra_assignments, *path_assignments])
        return f'UPDATE {target_table} SET {assignments} WHERE "id" IN ({self._pending(ledger_name)})'

    def _empty(self, execute: Callable[[str], int], table_names: Sequence[str]) -> None:
        for name in table_names:
            execute(f"DELETE FROM {self.database.table(name)}")

    @contextmanager
    def _uploaded(self, tables: dict[str, DataFrame]) -> Iterator[dict[str, str]]:
        with ExitStack() as stack:
            yield {
                name: stack.enter_context(self.database.upload(df))
                for name, df in tables.items()
            }
