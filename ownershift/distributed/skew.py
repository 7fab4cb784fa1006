"""Skew-aware joins that salt hot keys.

One account can own a third of the catalog, and checksums and paths can be equally skewed. Adaptive
query execution handles skew only when both sides come directly from a shuffle, which is not the
case when joining to an aggregate. These joins detect hot keys first and salt only those.
Hot key detection affects the query plan, never the result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ownershift.distributed import sizes

_PROBE_HITS_PER_HOT_KEY = 100
_HOT_KEY_ENTRIES = "array<struct<_key_hash: long, _parts: long>>"


class HotKeys(NamedTuple):
    """Bucket counts by hot key hash (``parts``) and the target number of rows per bucket."""

    parts: dict[int, int]
    rows_per_part: int


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Detect hot keys by sampling the rows.

    A key is hot if its row count exceeds both ``spark.ownershift.hotKeyRows`` and the average
    shuffle partition size, so there are fewer hot keys than partitions at any data size.
    """
    if not sizes.may_have_hot_key(rows):
        return HotKeys({}, 0)
    num_partitions = sizes.shuffle_partitions(rows.sparkSession)
    row_limit = sizes.hot_key_rows(rows.sparkSession)
    fraction = min(1.0, _PROBE_HITS_PER_HOT_KEY / row_limit)
    sampled = rows.select(F.xxhash64(*keys).alias("key_hash")).sample(fraction, seed=0)
    # The rollup adds the grand total under the key None.
    counts = sampled.rollup("key_hash").agg(F.count("*").alias("hits"))
    frequent = counts.where(F.col("hits") > row_limit * fraction)
    key_counts = dict(frequent.orderBy(F.desc("hits")).take(num_partitions + 1))
    threshold = max(key_counts.pop(None, 0) / num_partitions, row_limit * fraction)
    bucket_counts = {
        key: math.ceil(2 * n / threshold)
        for key, n in key_counts.items()
        if n > threshold
    }
    return HotKeys(bucket_counts, math.ceil(threshold / 2 / fraction))


def _salt(
    skewed_df: DataFrame,
    replicated_df: DataFrame,
    on: Sequence[str],
    hot: dict[int, int],
    spread_by: Sequence[str],
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each hot row of ``skewed_df`` one salt and its matches in ``replicated_df`` all."""
    entries = json.dumps([{"_key_hash": key, "_parts": n} for key, n in hot.items()])
    one_row = skewed_df.sparkSession.range(1, numPartitions=1)
    hot_keys_df = F.broadcast(
        one_row.select(F.inline(F.from_json(F.lit(entries), _HOT_KEY_ENTRIES)))
    )
    num_buckets = F.coalesce("_parts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.withColumn("_key_hash", F.xxhash64(*on)).join(
            hot_keys_df, "_key_hash", "left"
        )
        return joined.select(*df.columns, salt.alias(salt_col))

    # Derive the salt from row values so it is deterministic across task retries.
    return (
        add_salt(skewed_df, F.pmod(F.xxhash64(*spread_by), num_buckets)),
        add_salt(replicated_df, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a lookup ``table`` with one row per join key.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Join keys must have the same
    names and types on both sides. ``spread_by`` lists the columns hashed for the salt (all by
    default), which should distinguish rows that share a key. Hot key detection needs an extra scan
    of the key columns; if ``rows`` is expensive to compute, pass a materialized table with the
    same hot keys as ``like``.
    """
    on = [on] if isinstance(on, str) else list(on)
    if (
        how != "inner"
        and not sizes.is_small(table)
        and sizes.will_be_broadcast(rows.select(on))
    ):
        # Spark cannot broadcast the left side here, so prefilter to avoid shuffling the full table.
        table = table.join(rows.select(on), on, "left_semi")
    sample_source = rows if like is None else like
    may_be_skewed = sizes.may_have_hot_key(
        sample_source
    ) and not sizes.will_be_broadcast(table)
    hot = hot_keys(sample_source, on).parts if may_be_skewed else {}
    if not hot:
        return rows.join(table, on, how)
    rows, table = _salt(rows, table, on, hot, spread_by or rows.columns, "_salt")
    return rows.join(table, [*on, "_salt"], how).drop("_salt")


def _find_skewed_keys(
    left: DataFrame, right: DataFrame, on: Sequence[str], count: int
) -> list[Row]:
    """Return up to ``count`` keys whose ``work`` (input + output rows) exceeds the task limit."""
    key_hash = F.xxhash64(*on)
    tagged_keys = left.select(key_hash, F.lit(1.0)).union(
        right.select(key_hash, F.lit(0.0))
    )
    return (
        tagged_keys.toDF("key_hash", "is_left")
        .groupBy("key_hash")
        .agg(
            F.sum("is_left").alias("lefts"), F.sum(1 - F.col("is_left")).alias("rights")
        )
        .withColumn("work", F.expr("lefts + rights + lefts * rights"))
        .where(F.col("work") > sizes.hot_key_rows(left.sparkSession))
        .orderBy(F.desc("work"))
        .take(count)
    )


def join_many_to_many(
    left: DataFrame, right: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Run a many-to-many inner join, salting each skewed key across a grid of tasks.

    A few thousand rows per side can produce millions of matches, so skew is measured with exact
    counts rather than a sample.
    """
    on = [on] if isinstance(on, str) else list(on)
    num_partitions = sizes.shuffle_partitions(left.sparkSession)
    skewed_keys = _find_skewed_keys(left, right, on, num_partitions)
    work_per_partition = sum(key.work for key in skewed_keys) / num_partitions
    threshold = max(work_per_partition, sizes.hot_key_rows(left.sparkSession))
    grid_rows, grid_columns = {}, {}
    for key in (key for key in skewed_keys if key.work > threshold):
        num_cells = 4 * key.work / threshold
        # Square cells minimize row replication.
        num_grid_rows = min(
            num_cells, math.sqrt(num_cells * (key.lefts + 1) / (key.rights + 1))
        )
        grid_rows[key.key_hash] = math.ceil(num_grid_rows)
        grid_columns[key.key_hash] = math.ceil(num_cells / math.ceil(num_grid_rows))
    if not grid_rows:
        return left.join(right, on)

    join_keys = [*on, "_grid_row", "_grid_column"]
    right_columns = right.columns
    left, right = _salt(left, right, on, grid_rows, left.columns, "_grid_row")
    right, left = _salt(right, left, on, grid_columns, right_columns, "_grid_column")
    # Pin the partition count: Spark would size tasks by the small input, not the join output.
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.hint("merge"), join_keys)
        .drop(*join_keys[-2:])
    )
