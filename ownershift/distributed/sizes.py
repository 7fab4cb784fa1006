"""Size estimates for choosing a query plan. They trigger no Spark job and never affect results."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from ownershift.sources.scratch import stage

# Maximum number of rows of one key, group or component to process in a single task.
HOT_KEY_ROWS = "spark.ownershift.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Parquet sizes: a typical catalog row, and a low estimate for a single value.
_BYTES_PER_ROW = 200
_BYTES_PER_VALUE = 4


def hot_key_rows(spark: SparkSession) -> int:
    """Return the session's ``spark.ownershift.hotKeyRows`` setting."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if it is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit)


def _get_input_stats(df: DataFrame) -> Iterator[tuple[int, int]]:
    """Yield the size in bytes and the column count of each source table of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    for table in map(leaves.apply, range(leaves.size())):
        yield int(table.stats().sizeInBytes()), table.output().size()


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the source tables of ``df``, in bytes."""
    return sum(size for size, _ in _get_input_stats(df))


def may_have_hot_key(df: DataFrame) -> bool:
    """Check if the input may exceed the per-task row limit; narrow rows take fewer bytes."""
    max_rows = sum(
        size / (_BYTES_PER_VALUE * max(num_cols, 1))
        for size, num_cols in _get_input_stats(df)
    )
    return max_rows > hot_key_rows(df.sparkSession)


def is_small(df: DataFrame) -> bool:
    """Check if the input is so small that an extra Spark job would cost more than it saves."""
    return input_bytes(df) < hot_key_rows(df.sparkSession) * _BYTES_PER_ROW


def will_be_broadcast(df: DataFrame) -> bool:
    """Check if Spark's size estimate allows broadcasting ``df`` to avoid a shuffle."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= broadcast_limit(df.sparkSession)


def stage_unless_small(df: DataFrame) -> DataFrame:
    """Stage ``df`` so repeated reads are cheap, unless it is small enough to recompute."""
    return df if is_small(df) else stage(df)
