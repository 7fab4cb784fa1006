"""Summary reports for planning and monitoring a migration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.arguments import MATCH_ALL
from ownershift.distributed.ordering import top_k_per_group, add_row_number
from ownershift.errors import InvalidArgument
from ownershift.functions.paths import is_present
from ownershift.operators.accounts import find_accounts
from ownershift.operators.filters import ReadTable, filter_expression
from ownershift.operators.selection import filter_eligible, filter_owner, is_eligible
from ownershift.schemas import ASSET_PATHS, THUMB, PathKind


def _get_owner_emails(app_user: DataFrame) -> DataFrame:
    return app_user.select(F.col("id").alias("owner_id"), "email")


def count_assets_by_owner(
    asset: DataFrame,
    app_user: DataFrame,
    asset_filter: str = MATCH_ALL,
    src_user: str | None = None,
    read_table: ReadTable | None = None,
) -> DataFrame:
    """Return ``(src_user, num_assets)`` for each account with a matching asset, or for one email.

    Ineligible assets are included, so the count can exceed what would migrate.
    """
    matching = filter_expression(asset, asset_filter, read_table)
    if src_user is not None:
        owner = find_accounts(app_user, src_user).get(src_user)
        matching = filter_owner(matching, owner) if owner else matching.limit(0)
    counts = matching.groupBy(F.col("ownerId").alias("owner_id")).count()
    return counts.join(_get_owner_emails(app_user), "owner_id").select(
        F.col("email").alias("src_user"), F.col("count").alias("num_assets")
    )


def compute_plan_stats(asset_ledger: DataFrame, file_ledger: DataFrame) -> DataFrame:
    """Return one row with each ledger's applied and pending counts and the remaining move count."""

    def count_moves_per_row(
        ledger: DataFrame, name: str, *kinds: PathKind
    ) -> DataFrame:
        command_count = sum(
            F.col(kind.command).isNotNull().cast("int") for kind in kinds
        )
        moves = F.when(~F.col("is_file_moved"), command_count)
        return ledger.select(
            F.lit(name).alias("ledger"), "is_db_migrated", moves.alias("moves")
        )

    def count_by_status(name: str) -> tuple[Column, Column]:
        in_ledger = F.col("ledger") == name
        applied = F.col("is_db_migrated")
        return (
            F.count_if(in_ledger & applied).alias(f"{name}_migrated"),
            F.count_if(in_ledger & ~applied).alias(f"{name}_pending"),
        )

    rows = count_moves_per_row(asset_ledger, "asset", *ASSET_PATHS).union(
        count_moves_per_row(file_ledger, "asset_file", THUMB)
    )
    move_count = F.coalesce(F.sum("moves"), F.lit(0)).alias("move_count")
    return rows.agg(
        *count_by_status("asset"), *count_by_status("asset_file"), move_count
    )


def eligibility_by_owner(asset: DataFrame, app_user: DataFrame) -> DataFrame:
    """Count each owner's eligible assets, and the ineligible ones by reason."""
    external = F.col("isExternal")
    eligible = is_eligible()
    counts = asset.groupBy(F.col("ownerId").alias("owner_id")).agg(
        F.count("*").alias("assets"),
        F.count_if(external).alias("external_assets"),
        F.count_if(~external & ~eligible).alias("outside_root"),
        F.count_if(eligible).alias("eligible"),
        F.count_if(eligible & F.col("deletedAt").isNotNull()).alias("eligible_trashed"),
        F.count_if(eligible & F.col("isOffline")).alias("eligible_offline"),
    )
    with_emails = counts.join(_get_owner_emails(app_user), "owner_id", "left")
    return with_emails.select("owner_id", "email", *counts.columns[1:])


def select_next_batch_per_owner(asset: DataFrame, batch_size: int) -> DataFrame:
    """Return the assets in each owner's next unfiltered batch."""
    candidates = filter_eligible(asset).select("ownerId", "id", "originalPath")
    return top_k_per_group(candidates, ["ownerId"], ["id"], batch_size).select(
        F.col("ownerId").alias("owner_id"),
        F.col("id").alias("asset_id"),
        F.col("position").cast("int").alias("batch_position"),
        F.col("originalPath").alias("original_path"),
    )


def build_batch_schedule(
    asset: DataFrame, asset_file: DataFrame, batch_size: int
) -> DataFrame:
    """List the batches to fully migrate each account, with id ranges and asset/file/move counts."""
    if batch_size < 1:
        raise InvalidArgument(
            f"a schedule needs a batch size of at least 1; got {batch_size}"
        )
    has_sidecar = F.col("sidecarPath").isNotNull()
    has_video = is_present(F.col("encodedVideoPath"))
    assets = filter_eligible(asset).select(
        "id",
        F.col("ownerId").alias("owner_id"),
        (1 + has_sidecar.cast("int") + has_video.cast("int")).alias("own_moves"),
    )
    file_counts = asset_file.groupBy(F.col("assetId").alias("id")).agg(
        F.count("*").alias("files")
    )
    batch_no = F.ceil(F.col("position") / batch_size).cast("int").alias("batch_no")
    return (
        add_row_number(assets, ["owner_id"], ["id"])
        .join(file_counts, "id", "left")
        .fillna({"files": 0})
        .groupBy("owner_id", batch_no)
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("asset_count"),
            F.sum("files").alias("asset_file_count"),
            F.sum(F.col("own_moves") + F.col("files")).alias("move_count"),
        )
    )
