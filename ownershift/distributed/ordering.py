"""Ranking and cumulative operations that avoid sorting a large group in a single task.

A window function shuffles each group to one task. Potentially large groups are instead split into
ordered slices that are processed independently, with only one summary row per slice propagated to
later slices. ``order`` must uniquely identify the rows within a group.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ownershift.distributed import sizes
from ownershift.distributed.skew import HotKeys, hot_keys
from ownershift.sources.scratch import stage
from ownershift.sources.tables import create_small_df

_BYTES_PER_SCAN_TASK = 128 * 2**20

# Sampled boundaries produce uneven slices, so target a size below a task's capacity.
_SLICES_PER_PART = 4


def _scan_tasks(rows: DataFrame) -> int:
    return max(1, math.ceil(sizes.input_bytes(rows) / _BYTES_PER_SCAN_TASK))


def _top_k_fits_one_task(rows: DataFrame, count: int) -> bool:
    """Check if one task can merge the ``count`` rows that Spark's top-k emits per scan task."""
    return count * _scan_tasks(rows) <= sizes.hot_key_rows(rows.sparkSession)


def _add_range_slices(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition by ``order`` and add the shuffle partition ID as ``_slice``."""
    return rows.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())


def _cumulative_window(
    group_cols: Sequence[str], order: Sequence[str], last: int = 0
) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, last)
    )


def _is_hot(group_cols: Sequence[str], hot: HotKeys) -> Column:
    return F.xxhash64(*group_cols).isin(list(hot.parts))


def _slice_hot_groups(
    rows: DataFrame,
    like: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    hot: HotKeys,
) -> DataFrame:
    """Add a ``_slice`` index that increases with ``order`` in hot groups and is 0 elsewhere.

    Boundaries are sampled from ``like`` by hash, so they are deterministic across tasks and
    retries. There are only a few per shuffle partition, regardless of group size.
    """
    group_hash = F.xxhash64(*group_cols).alias("_group")
    sort_key = F.struct(*order)
    is_boundary = (
        F.xxhash64(*order) % math.ceil(hot.rows_per_part / _SLICES_PER_PART) == 0
    )
    sampled = like.where(_is_hot(group_cols, hot) & is_boundary)
    boundaries = sampled.groupBy(group_hash).agg(
        F.sort_array(F.collect_set(sort_key)).alias("_borders")
    )

    # Binary search over the boundaries, one step per bit of the slice index.
    sliced = rows.select("*", group_hash, F.lit(0).alias("_slice"))
    sliced = sliced.join(F.broadcast(boundaries), "_group", "left")
    max_boundaries = 4 * _SLICES_PER_PART * max(hot.parts.values())
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate = F.col("_slice") + 2**bit
        reaches_boundary = F.get("_borders", candidate - 1) <= sort_key
        sliced = sliced.withColumn(
            "_slice", F.when(reaches_boundary, candidate).otherwise(F.col("_slice"))
        )
    return sliced.select(*rows.columns, "_slice")


def add_running_total(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    weight: Column,
    name: str,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``weight`` within each group, including the current row.

    If ``rows`` is expensive to compute, pass ``like``: a materialized table with the same hot
    groups and a similar distribution of ``order`` within them.
    """
    like = rows if like is None else like
    hot = hot_keys(like, group_cols)
    if not hot.parts:
        return rows.withColumn(
            name, F.sum(weight).over(_cumulative_window(group_cols, order))
        )
    sliced = _slice_hot_groups(rows, like, group_cols, order, hot)
    slice_cols = [*group_cols, "_slice"]
    totals = (
        sliced.where(_is_hot(group_cols, hot))
        .groupBy(*slice_cols)
        .agg(F.sum(weight).alias("_total"))
    )
    offset = F.sum("_total").over(_cumulative_window(group_cols, ["_slice"], last=-1))
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(*slice_cols).alias("_piece")
    slice_offsets = F.broadcast(totals.select(join_key, offset.alias("_before")))
    total = F.coalesce("_before", F.lit(0)) + F.sum(weight).over(
        _cumulative_window(slice_cols, order)
    )
    joined = sliced.select("*", join_key).join(slice_offsets, "_piece", "left")
    return joined.select(*rows.columns, total.alias(name))


def add_row_number(
    rows: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
) -> DataFrame:
    """Add ``position``, the 1-based row number within each group."""
    return add_running_total(rows, group_cols, order, F.lit(1), "position", like)


def _top_k_by_window(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Select the top-k with a window; Spark applies the group limit per task before the shuffle."""
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("position", position).where(F.col("position") <= count)


def _can_use_window_group_limit(rows: DataFrame, count: int) -> bool:
    return count <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )


def _num_merge_buckets(rows: DataFrame) -> int:
    return math.isqrt(_scan_tasks(rows)) + 1


def _partial_top_k(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Run the first level of a two-level top-k merge, each with a fan-in of sqrt(scan tasks)."""
    bucketed = rows.withColumn(
        "_lane", F.spark_partition_id() % _num_merge_buckets(rows)
    )
    return _top_k_by_window(bucketed, [*group_cols, "_lane"], order, count).drop(
        "_lane", "position"
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[str], count: int
) -> DataFrame:
    """Return the first ``count`` rows per group of a scanned table, with their ``position``."""
    if not _can_use_window_group_limit(rows, count):
        return add_row_number(rows, group_cols, order).where(F.col("position") <= count)
    if not _top_k_fits_one_task(rows, count):
        rows = _partial_top_k(rows, group_cols, order, count)
    return _top_k_by_window(rows, group_cols, order, count)


def _slice_with(keys: DataFrame, key: str, rank: int) -> tuple[DataFrame, int] | None:
    """Return a task-sized key range containing the key at ``rank``, and its rank in that range."""
    spark = keys.sparkSession
    while True:
        partitioned = keys.repartitionByRange(
            max(sizes.shuffle_partitions(spark), 2), key
        )
        slices = partitioned.withColumn("_slice", F.spark_partition_id()).groupBy(
            "_slice"
        )
        slice_stats = slices.agg(F.count("*"), F.min(key), F.max(key)).collect()
        for _, row_count, min_key, max_key in sorted(slice_stats):
            if rank <= row_count:
                break
            rank -= row_count
        else:
            return None
        keys = keys.where(F.col(key).between(min_key, max_key))
        if row_count <= sizes.hot_key_rows(spark) or min_key == max_key:
            return keys, rank
        keys = stage(keys)


def top_k_by_key(rows: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``count`` rows with the smallest values of a unique ``key``.

    If the selection is too large to merge in one task, it becomes a range filter on the key, which
    is pushed down to the scan and keeps the rows distributed. Only keys are shuffled to find the
    upper bound: each task's top-k for a small count, otherwise all keys, over successively
    narrower ranges.
    """
    if _top_k_fits_one_task(rows, count):
        return rows.orderBy(key).limit(count)
    keys = rows.select(key)
    if _can_use_window_group_limit(rows, count) and count * _num_merge_buckets(
        rows
    ) <= sizes.hot_key_rows(rows.sparkSession):
        keys = _partial_top_k(keys, [], [key], count)
    elif cutoff_slice := _slice_with(keys, key, count):
        keys, count = cutoff_slice
    else:
        return rows
    return rows.where(
        F.col(key) <= keys.orderBy(key).limit(count).agg(F.max(key)).first()[0]
    )


def forward_fill(
    rows: DataFrame, order: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the last non-null ``value`` strictly before each row in the global sort order."""
    sliced = stage(_add_range_slices(rows, order)).withColumn("_value", value)
    last_in_slice = F.max_by("_value", F.when(F.isnotnull("_value"), F.struct(*order)))
    last_values = sliced.groupBy("_slice").agg(last_in_slice.alias("_carried"))

    initial_values, last_non_null = [], None
    for summary in sorted(
        last_values.toArrow().to_pylist(), key=lambda row: row["_slice"]
    ):
        initial_values.append(summary | {"_carried": last_non_null})
        if summary["_carried"] is not None:
            last_non_null = summary["_carried"]
    initial_df = F.broadcast(
        create_small_df(rows.sparkSession, initial_values, last_values.schema)
    )

    previous_value = F.last("_value", ignorenulls=True).over(
        _cumulative_window(["_slice"], order, last=-1)
    )
    joined = sliced.join(initial_df, "_slice")
    return joined.select(
        *rows.columns, F.coalesce(previous_value, "_carried").alias(name)
    )
