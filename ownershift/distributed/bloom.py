"""Bloom filters for pruning a large table before joining it to a small subset of its keys.

A ledger quickly exceeds the broadcast threshold, forcing Spark to shuffle the whole catalog for the
join. A Bloom filter uses under four bytes per key, so it can be broadcast for a ledger 100x larger.

Throughout this module, ``keys_df`` contains only the join key columns, named as in ``df``.
It is evaluated more than once, so it should be materialized or cheap to compute.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed import sizes
from ownershift.distributed.skew import lookup_join
from ownershift.sources.scratch import stage

# Each key sets one bit in each word of one block. At this load factor the false positive rate is
# about 1 in 2,000. The bytes per block include the broadcast hash table overhead.
_WORD_COLUMNS = [f"_word_{i}" for i in range(8)]
_BIT_MASK_EXPRS = [f"shiftleft(1L, int(_hash >>> {6 * i} & 63))" for i in range(8)]
_KEYS_PER_BLOCK = 28
_BYTES_PER_BLOCK = 104

# Maximum number of keys to push down as an IN list, which lets the scan skip non-matching rows.
_MAX_IN_LIST_KEYS = 256


class BloomFilter:
    """A split-block Bloom filter stored as a table of blocks, so it need not fit on one machine."""

    def __init__(self, keys_df: DataFrame):
        self._keys = keys_df
        self.key_count = keys_df.count()
        self._block_count = self.key_count // _KEYS_PER_BLOCK + 1

    @property
    def can_be_broadcast(self) -> bool:
        """Whether the filter is within the session's broadcast threshold."""
        size_bytes = self._block_count * _BYTES_PER_BLOCK
        return size_bytes <= sizes.broadcast_limit(self._keys.sparkSession)

    def flag(
        self, df: DataFrame, flag_col: str, spread_by: Sequence[str] | None = None
    ) -> DataFrame:
        """Add a boolean key membership column, with rare false positives and no false negatives."""
        word_aggs = (
            F.expr(f"bit_or({mask}) AS {word}")
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        )
        blocks_df = self._hashed(self._keys).groupBy("_block").agg(*word_aggs)
        if self.can_be_broadcast:
            joined_df = self._hashed(df).join(F.broadcast(blocks_df), "_block", "left")
        else:
            joined_df = lookup_join(
                self._hashed(df), blocks_df, "_block", spread_by=spread_by
            )
        all_bits_set = " AND ".join(
            f"({word} & {mask}) != 0"
            for word, mask in zip(_WORD_COLUMNS, _BIT_MASK_EXPRS)
        )
        flagged_df = joined_df.withColumn(
            flag_col, F.expr(f"coalesce({all_bits_set}, false)")
        )
        return flagged_df.drop("_hash", "_block", *_WORD_COLUMNS)

    def _hashed(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_hash", F.xxhash64(*self._keys.columns))
        return hashed_df.withColumn(
            "_block", F.pmod(F.xxhash64("_hash"), F.lit(self._block_count))
        )


def build_in_filter(keys_df: DataFrame) -> Column | None:
    """Build an IN predicate that every matching row satisfies.

    Returns ``None`` if there are too many keys or a key column has an unsupported type.
    """
    if any(dtype not in ("string", "binary", "bigint") for _, dtype in keys_df.dtypes):
        return None
    key_rows = keys_df.take(_MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > _MAX_IN_LIST_KEYS:
        return None
    value_sets = ({row[name] for row in key_rows} - {None} for name in keys_df.columns)
    return reduce(
        and_,
        (
            F.col(name).isin(*values)
            for name, values in zip(keys_df.columns, value_sets)
        ),
    )


def _contains_all_keys(df: DataFrame, keys_df: DataFrame) -> bool:
    return keys_df.join(df, keys_df.columns, "anti").isEmpty()


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, filter_hint: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without a shuffle, into candidate matches for ``keys_df`` and non-matches.

    A small key set is pushed down as a scan filter. A larger one is broadcast if it is within the
    session's threshold; otherwise its Bloom filter is, if that fits. If neither fits, every row is
    a candidate and the downstream join shuffles them all.

    If keys are unique in ``df``, ``filter_hint`` can supply a predicate that nearly all matching
    rows satisfy. If it covers all of a small key set, the scan skips the rest of the table. For a
    very large key set, only the keys it does not cover need a filter.
    """
    if sizes.is_small(df):
        return df, df.limit(0)
    if sizes.will_be_broadcast(keys_df):
        if (in_filter := build_in_filter(keys_df)) is not None:
            if filter_hint is not None and _contains_all_keys(
                df.where(in_filter & filter_hint), keys_df
            ):
                in_filter &= filter_hint
            return df.where(in_filter), df.where(~in_filter.eqNullSafe(True))
        candidates_df, unmatched_df = (
            df.join(keys_df, keys_df.columns, how) for how in ("semi", "anti")
        )
        return candidates_df.select(df.columns), unmatched_df.select(df.columns)
    bloom = BloomFilter(keys_df)
    if not bloom.key_count:
        return df.limit(0), df
    if bloom.can_be_broadcast:
        flagged_df = bloom.flag(df, "_passes")
        candidates_df = flagged_df.where("_passes")
        unmatched_df = flagged_df.where("NOT _passes")
        return candidates_df.drop("_passes"), unmatched_df.drop("_passes")
    if filter_hint is None:
        return df, df.limit(0)
    hinted_df = df.where(filter_hint)
    remaining_df = df.where(~filter_hint.eqNullSafe(True))
    candidates_df, unmatched_df = split_by_keys(
        remaining_df, stage(keys_df.join(hinted_df, keys_df.columns, "anti"))
    )
    return hinted_df.union(candidates_df), unmatched_df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, filter_hint: Column | None = None
) -> DataFrame:
    """Prune ``df`` without a shuffle, keeping all key matches and possibly some false positives."""
    return split_by_keys(df, keys_df, filter_hint)[0]
