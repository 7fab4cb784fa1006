"""Helpers for building test tables and comparing results."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from ownershift import SqliteDatabase
from ownershift.distributed.sizes import HOT_KEY_ROWS
from ownershift.schemas import CATALOG_TABLES, SCHEMAS
from ownershift.sources.tables import read_table, create_small_df, table_path

FORCE_SKEW_SETTINGS = {HOT_KEY_ROWS: "1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_TABLE_SETTINGS = {
    HOT_KEY_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "2500",
}

NOON = datetime(2025, 9, 1, 12, tzinfo=UTC)
_DEFAULTS_BY_TYPE = {
    "string": "x",
    "binary": b"x",
    "boolean": False,
    "timestamp": NOON,
    "int": 0,
    "bigint": 0,
}


def fill_required_columns(table_name, row):
    """Return the row with missing columns set to a default if required, or null otherwise."""
    defaults = {
        field.name: (
            None if field.nullable else _DEFAULTS_BY_TYPE[field.dataType.simpleString()]
        )
        for field in SCHEMAS[table_name]
    }
    assert row.keys() <= defaults.keys()
    return defaults | row


def create_df(spark, table_name, rows):
    return create_small_df(
        spark,
        [fill_required_columns(table_name, row) for row in rows],
        SCHEMAS[table_name],
    )


def create_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        [fill_required_columns(table_name, row) for row in rows],
        to_arrow_schema(SCHEMAS[table_name]),
    )


def write_tables(data_dir, tables):
    Path(data_dir).mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(create_arrow_table(name, rows), table_path(str(data_dir), name))
    return str(data_dir)


def write_multi_file_tables(data_dir, tables, num_files=2):
    """Like ``write_tables``, but split rows round-robin across files. All columns are nullable."""
    for name, rows in tables.items():
        path = Path(table_path(str(data_dir), name))
        path.mkdir(parents=True)
        schema = pa.schema(
            field.with_nullable(True) for field in to_arrow_schema(SCHEMAS[name])
        )
        for index in range(num_files):
            file_rows = [
                fill_required_columns(name, row) for row in rows[index::num_files]
            ]
            pq.write_table(
                pa.Table.from_pylist(file_rows, schema), path / f"{index}.parquet"
            )
    return str(data_dir)


def sqlite_catalog(spark, data_dir, file):
    database = SqliteDatabase(spark, str(file), connections=3)
    for name in CATALOG_TABLES:
        database.create_if_absent(name)
        database.append(name, read_table(spark, data_dir, name))
    return database


def read_stored_rows(data_dir, table_name):
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def bag(rows):
    """Return the rows as a multiset, ignoring row and column order."""
    rows = rows if isinstance(rows, list) else collect_rows(rows)
    return Counter(tuple(sorted(row.items())) for row in rows)


def column(df, col_name):
    return sorted(row[0] for row in df.select(col_name).collect())


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def run_sql(data_dir, statement, tables=SCHEMAS):
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(statement).to_arrow_table().to_pylist()


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_exported_text(export_dir):
    part_files = sorted(Path(export_dir.removeprefix("file:")).glob("part-*"))
    return b"".join(part_file.read_bytes() for part_file in part_files).decode()


def create_media_files(media_dir, paths):
    """Create a file under ``media_dir`` for each catalog path, with that path as its content."""
    for path in paths:
        file = Path(f"{media_dir}{path.removeprefix('/data')}")
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(path.encode())
    return str(media_dir)


def read_tree_contents(media_dir):
    files = (file for file in Path(media_dir).rglob("*") if file.is_file())
    return {
        f"/data/{file.relative_to(media_dir)}": file.read_bytes().decode()
        for file in files
    }
