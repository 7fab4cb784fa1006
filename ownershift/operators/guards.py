"""Find planned rows that would violate catalog constraints.

Content must be unique per account, and every original and derived file needs a non-null path.
Parquet enforces neither constraint, so both are checked before anything is written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.sizes import stage_unless_small
from ownershift.distributed.skew import join_many_to_many, lookup_join
from ownershift.errors import InvalidArgument
from ownershift.functions.folders import OwnershipTransfer
from ownershift.operators.apply import file_changes, with_current_values
from ownershift.operators.ledger import filter_pending
from ownershift.operators.selection import filter_owner, is_owned_by
from ownershift.schemas import DUPLICATE_KEY

DUPLICATE, NULL_PATH = REFUSAL_CAUSES = ("duplicate", "null_path")


def check_duplicate_key(key: Sequence[str], columns: Sequence[str]) -> None:
    """Raise if the key is empty or references a column that is not in the asset table."""
    if not key or not set(key) <= set(columns):
        raise InvalidArgument(
            f"the duplicate key must be columns of asset; got {key!r}"
        )


def content_key(key: Sequence[str]) -> Column:
    """The duplicate key as one value. As in a unique index, a key with a null equals no other."""
    if len(key) == 1:
        return F.col(key[0]).alias("content")
    return F.when(F.least(*map(F.isnotnull, key)), F.struct(*key)).alias("content")


def _with_content(
    rows: DataFrame, asset: DataFrame, key: Sequence[str], likely: Column | None = None
) -> DataFrame:
    """Add the asset's current ``ownerId`` and ``content`` to each ledger row; null if missing."""
    content_keys = asset.select("id", "ownerId", content_key(key))
    joined = with_current_values(
        rows, "asset_id", content_keys, "ownerId", "content", likely=likely
    )
    return stage_unless_small(joined.select(*rows.columns, "current.*"))


def _with_held(rows: DataFrame, holdings: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``held``, counting the new owner's other assets in ``holdings`` with the same content."""
    join_keys = ["new_owner_id", "content"]
    existing = prefilter_by_keys(
        holdings.select("ownerId", content_key(key)).toDF(*join_keys),
        rows.select(join_keys),
    )
    copy_counts = existing.groupBy(join_keys).agg(F.count("*").alias("copies"))
    self_match = (F.col("ownerId") == F.col("new_owner_id")).cast("int")
    with_counts = lookup_join(rows, copy_counts, join_keys, spread_by=["asset_id"])
    return with_counts.withColumn(
        "held", F.coalesce(F.col("copies") - self_match, F.lit(0))
    )


def find_destination_duplicates(
    asset: DataFrame,
    asset_ledger: DataFrame,
    handover: OwnershipTransfer,
    *columns: Column | str,
) -> DataFrame:
    """Count destination duplicates per pending asset, as ``(asset_id, *columns, held)``."""
    key = handover.duplicate_key
    new_owner = F.lit(handover.dest.id).alias("new_owner_id")
    pending = filter_pending(asset_ledger).select("asset_id", *columns)
    keyed = _with_content(
        pending.select("*", new_owner), asset, key, is_owned_by(handover.src)
    )
    with_counts = _with_held(
        keyed.dropna(subset="ownerId"), filter_owner(asset, handover.dest), key
    )
    return with_counts.select(*pending.columns, "held")


def find_apply_violations(
    asset: DataFrame,
    asset_file: DataFrame,
    asset_ledger: DataFrame,
    file_ledger: DataFrame,
    handover: OwnershipTransfer,
    held: DataFrame | None = None,
) -> DataFrame:
    """Return ``(table_name, row_id, cause)`` for each pending row that blocks the apply step.

    ``duplicate``: the destination owns another asset with the same key. ``null_path``: the row
    would set a required path to null. Rows that no longer exist in the catalog are ignored.

    To reuse a ``find_destination_duplicates`` result, pass it as ``held``; it must include
    ``new_original_path``.
    """
    has_null_path = F.isnull("new_original_path").alias("lacks_path")
    causes = F.array(
        F.when(F.col("held") > 0, DUPLICATE), F.when(F.col("lacks_path"), NULL_PATH)
    )
    if held is None:
        duplicate_counts = find_destination_duplicates(
            asset, asset_ledger, handover, has_null_path
        )
    else:
        duplicate_counts = held.select("asset_id", has_null_path, "held")
    asset_violations = duplicate_counts.select(
        F.lit("asset").alias("table_name"),
        F.col("asset_id").alias("row_id"),
        F.explode(causes).alias("cause"),
    )
    null_path_ids = (
        file_changes(filter_pending(file_ledger)).where(F.isnull("path")).select("id")
    )
    candidates = prefilter_by_keys(asset_file.select("id"), null_path_ids)
    file_violations = null_path_ids.join(candidates, "id").select(
        F.lit("asset_file"), "id", F.lit(NULL_PATH)
    )
    return asset_violations.where(F.isnotnull("cause")).union(file_violations)


def find_duplicate_conflicts(
    asset: DataFrame, violations: DataFrame, handover: OwnershipTransfer
) -> DataFrame:
    """Join each duplicate from ``find_apply_violations`` to every asset it conflicts with."""
    ids = violations.where(F.col("cause") == DUPLICATE).select(
        F.col("row_id").alias("asset_id")
    )
    duplicates = _with_content(
        ids, asset, handover.duplicate_key, is_owned_by(handover.src)
    )
    existing = filter_owner(asset, handover.dest).select(
        F.col("id").alias("existing_id"),
        content_key(handover.duplicate_key),
        F.lower(F.hex("checksum")).alias("checksum_hex"),
        F.isnotnull("deletedAt").alias("existing_trashed"),
    )
    return (
        join_many_to_many(duplicates.select("asset_id", "content"), existing, "content")
        .where(F.col("asset_id") != F.col("existing_id"))
        .select("asset_id", "existing_id", "checksum_hex", "existing_trashed")
    )


def classify_pending_rows(
    asset: DataFrame, asset_ledger: DataFrame, holdings: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to each pending row, for merges that accept or reject rows individually.

    The outcome is ``gone`` if the asset is missing, ``invalid`` if the new owner or original path
    is null, ``duplicate`` if the new owner already has the content, and otherwise ``applied``.
    Assets are looked up by id in ``asset``, and by owner and checksum in ``holdings``.
    """
    pending = _with_content(filter_pending(asset_ledger), asset, DUPLICATE_KEY)
    outcome = (
        F.when(F.isnull("ownerId"), "gone")
        .when(F.isnull("new_owner_id") | F.isnull("new_original_path"), "invalid")
        .when(F.col("held") > 0, DUPLICATE)
        .otherwise("applied")
    )
    with_counts = _with_held(pending, holdings, DUPLICATE_KEY)
    return with_counts.select(*asset_ledger.columns, outcome.alias("outcome"))
