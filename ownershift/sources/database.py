"""Catalog backed by a SQL database, accessed using only standard SQL.

Executors read and write rows directly. The driver's connection only executes statements, which
allows changes to multiple tables to share one transaction.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import KW_ONLY, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ownershift.schemas import SCHEMAS
from ownershift.sources.scratch import stage

_ID_COLUMNS = frozenset(
    {"id", "asset_id", "asset_file_id", "old_owner_id", "new_owner_id"}
)
_PRIMITIVE_SQL_TYPES = {
    "boolean": "BOOLEAN",
    "int": "INTEGER",
    "timestamp": "TIMESTAMP",
    "binary": "BLOB",
}


def quote(name: str) -> str:
    """Quote a table or column name as a SQL delimited identifier."""
    return '"' + name.replace('"', '""') + '"'


def quote_literal(text: str) -> str:
    """Quote text as a SQL string literal."""
    return "'" + text.replace("'", "''") + "'"


@dataclass(frozen=True)
class Database(ABC):
    """Base class for the database operations a migration needs. Defaults target PostgreSQL.

    ``table_names`` maps logical table names to physical ones, and ``connections`` limits the number
    of tasks that read or write a table concurrently.
    """

    spark: SparkSession
    _: KW_ONLY
    table_names: Mapping[str, str] = field(default_factory=lambda: {"app_user": "user"})
    id_type: str = "UUID"
    text_type: str = "TEXT"
    connections: int = 16

    @abstractmethod
    def transaction(self) -> AbstractContextManager[Callable[[str], int]]:
        """Yield an ``execute(sql)`` function whose statements are committed atomically."""

    @abstractmethod
    def append(self, name: str, df: DataFrame) -> None:
        """Insert rows from the executors, creating the table if it does not exist."""

    @abstractmethod
    def has_table(self, name: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def _fetch(
        self, name: str, schema: StructType, predicates: Sequence[str]
    ) -> DataFrame:
        """Read the columns in ``schema``, using one partition per predicate."""

    def table(self, name: str) -> str:
        """Return the quoted physical table name for use in SQL statements."""
        return quote(self.table_names.get(name, name))

    def read(
        self, name: str, columns: Sequence[str] = (), where: str = "1=1"
    ) -> DataFrame:
        """Read a table with its declared types, optionally selecting columns and filtering rows.

        The read is range-partitioned on the UUID key. The result is staged, so the database is
        queried only once and retried tasks see the same rows.
        """
        declared_schema = SCHEMAS[name]
        key = quote(declared_schema.names[0])
        boundaries = [
            uuid.UUID(int=2**128 * i // self.connections)
            for i in range(1, self.connections)
        ]
        lower_bounds = ["1=1", *(f"{key} >= '{boundary}'" for boundary in boundaries)]
        upper_bounds = [*(f"{key} < '{boundary}'" for boundary in boundaries), "1=1"]
        predicates = [
            f"({where}) AND {lower} AND {upper}"
            for lower, upper in zip(lower_bounds, upper_bounds)
        ]
        schema = StructType(
            [declared_schema[column] for column in columns or declared_schema.names]
        )
        return stage(self._fetch(name, schema, predicates))

    def create_if_absent(self, name: str) -> None:
        """Create a table with its declared schema and primary key if it does not exist."""
        if self.has_table(name):
            return
        schema = SCHEMAS[name]
        column_defs = ", ".join(
            f"{quote(column.name)} {self._type(column)}{'' if column.nullable else ' NOT NULL'}"
            for column in schema
        )
        key = quote(schema.names[0])
        with self.transaction() as execute:
            execute(
                f"CREATE TABLE {self.table(name)} ({column_defs}, PRIMARY KEY ({key}))"
            )

    @contextmanager
    def upload(self, df: DataFrame) -> Iterator[str]:
        """Load rows into a staging table before a transaction, and yield a query that selects them.

        Executors cannot share a transaction, so they write to a staging table unique to this call.
        The query removes any duplicates inserted by task retries.
        """
        staging_table = f"upload_{uuid.uuid4().hex}"
        cast_exprs = (
            f"CAST({quote(column.name)} AS {self._type(column)})"
            for column in df.schema
        )
        try:
            self.append(staging_table, df)
            yield f"SELECT DISTINCT {', '.join(cast_exprs)} FROM {quote(staging_table)}"
        finally:
            if self.has_table(staging_table):
                with self.transaction() as execute:
                    execute(f"DROP TABLE {quote(staging_table)}")

    def _type(self, column: StructField) -> str:
        if column.name in _ID_COLUMNS:
            return self.id_type
        return _PRIMITIVE_SQL_TYPES.get(column.dataType.simpleString(), self.text_type)
