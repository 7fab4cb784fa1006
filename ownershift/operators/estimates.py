"""Low-cost approximations with known error bounds, to size and review very large migrations."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import BloomFilter, prefilter_by_keys
from ownershift.distributed.ordering import top_k_per_group, add_row_number
from ownershift.distributed.sizes import stage_unless_small
from ownershift.distributed.skew import lookup_join
from ownershift.functions.paths import before_last_slash, tree_name
from ownershift.operators.ledger import filter_pending
from ownershift.operators.manifest import get_ledger_moves
from ownershift.operators.reconcile import deduplicate_listing
from ownershift.operators.selection import filter_eligible

# Theta sketches count exactly up to 2**14 values, and with a standard error below 1% beyond.
_THETA_LOG_SIZE = 14


def batch_boundaries(
    asset: DataFrame, ranges: int = 8, min_assets: int = 20, rank_error: float = 0.01
) -> DataFrame:
    """Return the ids that split each large owner's eligible assets into near-equal ``ranges``.

    Spark's quantile sketches do not support string ids, so this ranks a hash-based sample of each
    owner's ids instead. The sample is sized by the Chernoff bound so that a boundary's relative
    rank error exceeds ``rank_error`` with probability below 1e-9. The sample size does not grow
    with the owner's asset count, and owners below that size get exact boundaries.
    """
    ids = filter_eligible(asset).select(F.col("ownerId").alias("owner_id"), "id")
    total = F.col("eligible_assets")
    totals = ids.groupBy("owner_id").agg(F.count("*").alias("eligible_assets"))
    large_owner_assets = lookup_join(
        ids, totals.where(total >= min_assets), "owner_id", "inner"
    )

    sample_size = F.least(
        total, F.lit(math.ceil(2 * math.log(2 / 1e-9) / rank_error**2))
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("id"), 11) / 2**53
    sample = large_owner_assets.where(uniform_hash < sample_size / total)
    ranked = add_row_number(sample, ["owner_id"], ["id"], like=ids)

    first_cut = F.floor((F.col("position") - 1) * ranges / sample_size) + 1
    last_cut = F.least(
        F.floor(F.col("position") * ranges / sample_size), F.lit(ranges - 1)
    )
    cuts = F.explode(F.sequence(first_cut, last_cut).cast("array<int>")).alias("cut_no")
    boundary = F.col("id").alias("boundary_id")
    return ranked.where(first_cut <= last_cut).select("owner_id", cuts, boundary, total)


def screen_duplicates(asset: DataFrame, active_requests: DataFrame) -> DataFrame:
    """Flag requested assets whose content may already exist at the destination.

    A Bloom filter of the destinations' content, a few bytes per asset, replaces their assets in
    the join. There are no false negatives, and the false positive rate is about 1 in 2,000.
    """
    owned_content = asset.select(F.col("ownerId").alias("dest_id"), "checksum")
    bloom_filter = BloomFilter(
        prefilter_by_keys(owned_content, active_requests.select("dest_id"))
    )
    destinations = active_requests.select(F.col("src_id").alias("ownerId"), "dest_id")
    requested = lookup_join(
        filter_eligible(asset), destinations, "ownerId", "inner", spread_by=["id"]
    )
    requested = requested.select(F.col("id").alias("asset_id"), "dest_id", "checksum")
    if not bloom_filter.can_be_broadcast:
        requested = stage_unless_small(requested)
    return bloom_filter.flag(requested, "maybe_held", spread_by=["asset_id"]).drop(
        "checksum"
    )


def file_size_quantiles(media_file: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 file sizes per tree, with relative rank error ``1 / accuracy``."""
    quantiles = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}
    sizes = F.percentile_approx("size_bytes", list(quantiles.values()), accuracy)
    quantile_columns = (
        sizes[index].alias(name) for index, name in enumerate(quantiles)
    )
    return (
        deduplicate_listing(media_file.where(F.isnotnull("size_bytes")))
        .groupBy(tree_name(F.col("path")).alias("subtree"))
        .agg(F.count("*").alias("files"), *quantile_columns)
    )


def directory_counts(media_file: DataFrame) -> DataFrame:
    """Count listing rows and estimate distinct files and directories per account folder.

    Theta sketches stay small for small folders and are unaffected by row order or duplicates.
    """

    def estimate_distinct(column: Column) -> Column:
        # Hash first, because the sketch ignores empty strings.
        return F.theta_sketch_estimate(
            F.theta_sketch_agg(F.xxhash64(column), _THETA_LOG_SIZE)
        )

    folders = media_file.where(F.isnotnull("user_dir")).groupBy("user_dir")
    return folders.agg(
        F.count("*").alias("listed_rows"),
        estimate_distinct(F.col("path")).alias("files"),
        estimate_distinct(before_last_slash(F.col("path"))).alias("directories"),
    )


def sample_for_review(
    asset_ledger: DataFrame, file_ledger: DataFrame, size: int, seed: int
) -> DataFrame:
    """Uniformly sample ``size`` pending moves of each kind, independent of input row order."""
    moves = get_ledger_moves(
        filter_pending(asset_ledger), filter_pending(file_ledger)
    ).drop("command")
    totals = moves.groupBy("kind").agg(F.count("*").alias("kind_total"))
    hashed = moves.withColumn("draw", F.xxhash64(F.lit(seed), "kind", "row_id"))
    sample = top_k_per_group(hashed, ["kind"], ["draw", "row_id"], size)
    return lookup_join(sample, totals, "kind").select(*moves.columns, "kind_total")
