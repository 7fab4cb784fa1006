"""Validate catalog constraints and detect assets that may be in the wrong account."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.sizes import stage_unless_small
from ownershift.distributed.skew import lookup_join
from ownershift.errors import InvalidTable
from ownershift.functions.times import utc_day
from ownershift.operators.selection import filter_internal


def check_columns(
    table_name: str, actual_schema: StructType, expected_schema: StructType
) -> None:
    """Raise if an expected column is missing or has the wrong type."""
    # Parquet writers differ in whether they mark timestamps as UTC; both forms read the same.
    actual_types = {
        field.name: field.dataType.simpleString().removesuffix("_ntz")
        for field in actual_schema
    }
    for field in expected_schema:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise InvalidTable(f"{table_name} lacks the column {field.name}")
        if actual_types[field.name] != expected_type:
            raise InvalidTable(
                f"{table_name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )


def check_rows(table_name: str, df: DataFrame, schema: StructType) -> None:
    """Raise on a null in a required column or a duplicate primary key. Scans the table once."""
    key = schema.names[0]
    required = [field.name for field in schema if not field.nullable]
    first_null_index = F.coalesce(
        *(F.when(F.isnull(column), index) for index, column in enumerate(required))
    )
    key_stats = df.groupBy(key).agg(
        F.count("*").alias("copies"), F.min(first_null_index).alias("null_at")
    )
    violation = (
        key_stats.where((F.col("copies") > 1) | F.isnotnull("null_at"))
        .orderBy(key)
        .first()
    )
    if violation is None:
        return
    if violation.null_at is not None:
        column = required[violation.null_at]
        raise InvalidTable(
            f"{table_name}.{column} is null in the row with {key} {violation[key]!r}"
        )
    raise InvalidTable(
        f"{table_name} has {violation.copies} rows with the {key} {violation[key]!r}"
    )


def _find_orphaned_rows(
    df: DataFrame, foreign_key: str, parent: DataFrame
) -> DataFrame:
    references = df.select("id", foreign_key).where(F.isnotnull(foreign_key))
    return lookup_join(
        references,
        parent.select(F.col("id").alias(foreign_key)),
        foreign_key,
        "left_anti",
    )


def _find_duplicate_rows(df: DataFrame, *columns: str) -> DataFrame:
    duplicates = stage_unless_small(
        df.groupBy(*columns).count().where(F.col("count") > 1).select(*columns)
    )
    return lookup_join(
        prefilter_by_keys(df.select("id", *columns), duplicates),
        duplicates,
        columns,
        "left_semi",
    )


def find_integrity_violations(
    app_user: DataFrame, asset: DataFrame, asset_file: DataFrame
) -> DataFrame:
    """Return ``(table_name, row_id, problem)`` for orphaned rows and duplicate content or paths."""
    violations = {
        ("asset", "unknown_owner"): _find_orphaned_rows(asset, "ownerId", app_user),
        ("asset", "unknown_live_video"): _find_orphaned_rows(
            asset, "livePhotoVideoId", asset
        ),
        ("asset", "repeated_checksum"): _find_duplicate_rows(
            asset, "ownerId", "checksum"
        ),
        ("asset", "shared_original"): _find_duplicate_rows(asset, "originalPath"),
        ("asset_file", "unknown_asset"): _find_orphaned_rows(
            asset_file, "assetId", asset
        ),
    }
    labeled_dfs = (
        df.select(F.lit(table_name), "id", F.lit(problem))
        for (table_name, problem), df in violations.items()
    )
    return reduce(DataFrame.union, labeled_dfs).toDF("table_name", "row_id", "problem")


def misfiled_imports(asset: DataFrame) -> DataFrame:
    """Summarize daily uploads to accounts other than the majority owner of a device's assets."""
    daily_uploads = stage_unless_small(
        filter_internal(asset)
        .groupBy(
            F.col("deviceId").alias("device_id"),
            F.col("ownerId").alias("owner_id"),
            utc_day(F.col("createdAt")).alias("upload_day"),
        )
        .agg(
            F.count("*").alias("assets"),
            F.min("createdAt").alias("first_at"),
            F.max("createdAt").alias("last_at"),
        )
    )
    owner_counts = daily_uploads.groupBy("device_id", "owner_id").agg(
        F.sum("assets").alias("share")
    )
    max_count, total = F.max("share"), F.sum("share")
    primary_owners = owner_counts.groupBy("device_id").agg(
        F.max_by("owner_id", "share").alias("home_id"),
        ((2 * max_count > total) & (max_count < total)).alias("has_strays"),
    )
    return (
        lookup_join(
            daily_uploads, primary_owners.where("has_strays"), "device_id", "inner"
        )
        .where(F.col("owner_id") != F.col("home_id"))
        .select(
            "device_id",
            "owner_id",
            "upload_day",
            "home_id",
            "assets",
            "first_at",
            "last_at",
        )
    )
