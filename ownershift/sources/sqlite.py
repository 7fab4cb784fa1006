"""Catalog backed by a SQLite file on a shared mount, for testing a migration without a server."""

from __future__ import annotations

import sqlite3
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from dataclasses import KW_ONLY, dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ownershift.sources.database import Database, quote

_ROWS_PER_BATCH = 10_000
_LOCK_WAIT_SECONDS = 3600


def _get_storage_type(column: StructField) -> str:
    """Return the storage type. Booleans and timestamps (in microseconds) are stored as integers."""
    type_name = column.dataType.typeName()
    return type_name if type_name in ("string", "binary") else "long"


def _to_storage_types(df: DataFrame) -> DataFrame:
    timestamp_exprs = {
        name: F.unix_micros(name) for name, dtype in df.dtypes if dtype == "timestamp"
    }
    return df.withColumns(timestamp_exprs)


def _from_storage_types(df: DataFrame, schema: StructType) -> DataFrame:
    timestamp_columns = [
        column.name for column in schema if column.dataType.typeName() == "timestamp"
    ]
    df = df.withColumns({name: F.timestamp_micros(name) for name in timestamp_columns})
    return df.select(*(F.col(column.name).cast(column.dataType) for column in schema))


@dataclass(frozen=True)
class SqliteDatabase(Database):
    """SQLite database at ``path``. Tasks read concurrently, while writes are serialized."""

    path: str
    _: KW_ONLY
    id_type: str = "TEXT"

    @property
    def _connect(self) -> Callable[..., sqlite3.Connection]:
        return partial(sqlite3.connect, self.path, timeout=_LOCK_WAIT_SECONDS)

    @contextmanager
    def transaction(self) -> Iterator[Callable[[str], int]]:
        with closing(self._connect(isolation_level=None)) as connection:
            connection.execute("BEGIN IMMEDIATE")
            yield lambda statement: connection.execute(statement).rowcount
            connection.execute("COMMIT")

    def append(self, name: str, df: DataFrame) -> None:
        table = self.table(name)
        columns = ", ".join(map(quote, df.columns))
        with self.transaction() as execute:
            execute(f"CREATE TABLE IF NOT EXISTS {table} ({columns})")
        placeholders = ", ".join("?" for _ in df.columns)
        # Ignoring conflicts makes task retries idempotent for tables with a primary key.
        statement = f"INSERT INTO {table} ({columns}) VALUES ({placeholders}) ON CONFLICT DO NOTHING"
        connect = self._connect

        def insert_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect(isolation_level="IMMEDIATE")) as connection:
                for batch in batches:
                    with connection:
                        connection.executemany(
                            statement, zip(*batch.to_pydict().values())
                        )
                    yield pa.record_batch({"rows": [batch.num_rows]})

        _to_storage_types(df).mapInArrow(insert_batches, "rows long").write.save(
            format="noop", mode="append"
        )

    def has_table(self, name: str) -> bool:
        with closing(self._connect()) as connection:
            return bool(
                connection.execute(f"PRAGMA table_info({self.table(name)})").fetchall()
            )

    def _fetch(
        self, name: str, schema: StructType, predicates: Sequence[str]
    ) -> DataFrame:
        storage_schema = StructType()
        for column in schema:
            storage_schema.add(column.name, _get_storage_type(column))
        query = f"SELECT {', '.join(map(quote, schema.names))} FROM {self.table(name)} WHERE "
        connect = self._connect
        batch_schema = to_arrow_schema(storage_schema)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                for index in (
                    index for batch in batches for index in batch["id"].to_pylist()
                ):
                    cursor = connection.execute(query + predicates[index])
                    while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                        yield pa.record_batch(
                            list(map(list, zip(*rows))), schema=batch_schema
                        )

        partition_ids_df = self.spark.range(
            len(predicates), numPartitions=len(predicates)
        )
        return _from_storage_types(
            partition_ids_df.mapInArrow(read_partition, storage_schema), schema
        )
