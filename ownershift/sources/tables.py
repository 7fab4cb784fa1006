"""Read Parquet tables with their declared schemas, in batch or streaming mode."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ownershift.schemas import SCHEMAS

DEFAULT_BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. The table may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, schema: StructType, paths: Sequence[str]) -> DataFrame:
    """Read zero or more Parquet paths as one DataFrame, without running a schema inference job."""
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else empty_table(spark, schema)
    )


def merge_stored_schema(
    declared_schema: StructType, stored_schema: StructType
) -> StructType:
    """Return the declared schema, followed by any extra columns from the stored schema."""
    declared_names = {name.lower() for name in declared_schema.names}
    return StructType(
        [
            *declared_schema,
            *(
                field
                for field in stored_schema
                if field.name.lower() not in declared_names
            ),
        ]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return scan(spark, SCHEMAS[name], [table_path(data_dir, name)])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables from ``data_dir``, in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    bytes_per_batch: int = DEFAULT_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a table as a file stream, so that a backlog is processed in bounded micro-batches."""
    # The file stream source only accepts a single file when given as a glob pattern.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # By default, Spark ignores files modified more than a week before the newest file.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame that has known size statistics and needs no Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
