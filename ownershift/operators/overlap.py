"""Measure content overlap between accounts, which determines whether they can be merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.sizes import stage_unless_small
from ownershift.distributed.skew import lookup_join
from ownershift.sources.scratch import stage

OWNERS_PER_BLOCK = 64


def _build_owner_blocks(owner_checksums: DataFrame, owners_per_block: int) -> DataFrame:
    """Hash-partition the owners of each shared checksum into ``blocks`` small sorted arrays."""
    num_blocks = F.ceil(F.col("count") / owners_per_block).alias("blocks")
    shared_checksums = (
        owner_checksums.groupBy("checksum").count().where(F.col("count") > 1)
    )
    return (
        lookup_join(
            owner_checksums,
            shared_checksums.select("checksum", num_blocks),
            "checksum",
            "inner",
        )
        .groupBy(
            "checksum", "blocks", F.pmod(F.xxhash64("owner"), "blocks").alias("block")
        )
        .agg(F.sort_array(F.collect_list("owner")).alias("owners"))
    )


def _count_shared_checksums(blocks: DataFrame) -> DataFrame:
    """Return ``(owner_a, owner_b, shared)`` by expanding each checksum's block pairs (tiles)."""
    block = F.col("block")
    last_block = F.col("blocks") - 1
    row_blocks = blocks.select(
        "checksum", block, F.explode(F.sequence(block, last_block)), "owners"
    )
    column_blocks = blocks.select(
        "checksum", F.explode(F.sequence(F.lit(0), block)), block, "owners"
    )
    join_keys = ["checksum", "row", "column"]
    tiles = (
        row_blocks.toDF(*join_keys, "row_owners")
        .join(column_blocks.toDF(*join_keys, "column_owners"), join_keys)
        .groupBy(
            "row_owners",
            "column_owners",
            (F.col("row") == F.col("column")).alias("diagonal"),
        )
        .agg(F.count("*").alias("checksums"))
    )
    return (
        tiles.withColumn("x", F.explode("row_owners"))
        .withColumn("y", F.explode("column_owners"))
        .where(~F.col("diagonal") | (F.col("x") < F.col("y")))
        .groupBy(
            F.least("x", "y").alias("owner_a"), F.greatest("x", "y").alias("owner_b")
        )
        .agg(F.sum("checksums").alias("shared"))
    )


def shared_content_pairs(
    asset: DataFrame, owners_per_block: int = OWNERS_PER_BLOCK
) -> DataFrame:
    """Return each pair of owners with shared content and the Jaccard similarity of their checksums.

    The output has a row for every pair of owners that share a checksum. To keep the cost close to
    the output size, owners are partitioned into bounded tiles distributed across the cluster.
    Identical tiles from different checksums are pre-aggregated and exploded only once.
    """
    owner_checksums = stage_unless_small(
        asset.select(F.col("ownerId").alias("owner"), "checksum").distinct()
    )
    pairs = with_counts = stage(
        _count_shared_checksums(_build_owner_blocks(owner_checksums, owners_per_block))
    )
    checksum_counts = owner_checksums.groupBy("owner").count()
    for side in "ab":
        owner_column = f"owner_{side}"
        with_counts = lookup_join(
            with_counts,
            checksum_counts.toDF(owner_column, f"distinct_{side}"),
            owner_column,
            like=pairs,
        )
    similarity = F.col("shared") / (
        F.col("distinct_a") + F.col("distinct_b") - F.col("shared")
    )
    return with_counts.select(
        *pairs.columns, "distinct_a", "distinct_b", similarity.alias("similarity")
    )
