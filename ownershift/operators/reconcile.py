"""Reconcile the catalog with a listing of the media tree. Paths are always compared exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.sizes import stage_unless_small
from ownershift.distributed.skew import lookup_join
from ownershift.functions.paths import LIBRARY, parse_account_path, is_present, is_under
from ownershift.operators.accounts import join_owner
from ownershift.operators.apply import with_current_values
from ownershift.operators.ledger import filter_applied, filter_unmoved, get_ledger_key
from ownershift.operators.manifest import (
    get_catalog_paths,
    get_ledger_moves,
    get_path_pairs,
    get_asset_paths,
)
from ownershift.operators.selection import filter_eligible, filter_internal
from ownershift.schemas import ASSET_PATHS, THUMB, PathKind
from ownershift.sources.scratch import stage


def deduplicate_listing(media_file: DataFrame) -> DataFrame:
    """Return one ``(path, size_bytes)`` row per path, keeping the largest size."""
    return media_file.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"))


def filter_listed_paths(paths: DataFrame, media_file: DataFrame) -> DataFrame:
    """Return the distinct values of single-column ``paths`` found in the listing, as ``path``."""
    lookup_paths = paths.toDF("path")
    listed = prefilter_by_keys(media_file.select("path"), lookup_paths).distinct()
    return listed.join(lookup_paths.distinct(), "path", "left_semi")


def with_listing(
    df: DataFrame, media_file: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``listed`` (true or null) and ``size_bytes`` for each row's ``path``."""
    listing = deduplicate_listing(media_file).withColumn("listed", F.lit(True))
    return lookup_join(df, listing, "path", like=like)


def size_totals() -> tuple[Column, Column]:
    """Return aggregates for the count and total size of existing files in ``with_listing`` rows."""
    total = F.coalesce(F.sum("size_bytes"), F.lit(0))
    return F.count("listed").alias("files"), total.alias("total_bytes")


def storage_by_owner(
    asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Count the distinct paths, existing files and bytes of internal assets by owner and kind."""
    asset_paths = get_asset_paths(
        filter_internal(asset), asset_file, "ownerId", selective=False
    )
    paths = asset_paths.select(
        F.col("ownerId").alias("owner_id"), "kind", "path"
    ).distinct()
    with_sizes = with_listing(
        paths, media_file, like=get_catalog_paths(asset, asset_file)
    )
    return with_sizes.groupBy("owner_id", "kind").agg(
        F.count("*").alias("paths"), *size_totals()
    )


def missing_files(
    asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Return catalog paths under the media root that are missing on disk, with their owners."""
    paths = get_catalog_paths(
        asset.withColumn("assetId", F.col("id")), asset_file, "assetId"
    )
    under_root = paths.where(is_under(F.col("path")))
    missing = stage_unless_small(
        lookup_join(
            under_root, media_file.select("path").distinct(), "path", "left_anti"
        )
    )
    owners = asset.select(
        F.col("id").alias("assetId"), F.col("ownerId").alias("owner_id")
    )
    with_owners = lookup_join(
        missing, prefilter_by_keys(owners, missing.select("assetId")), "assetId"
    )
    return with_owners.select("kind", "row_id", "owner_id", "path")


def _build_inventory(
    asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Return one row per path with ``listed`` (on disk), ``named`` (in the catalog) and its size.

    Uses an aggregation instead of a join, so rows that share a path are combined before the shuffle.
    """
    asset_paths = F.explode(F.array(*(kind.column for kind in ASSET_PATHS))).alias(
        "path"
    )
    catalog_paths = (
        asset.select(asset_paths)
        .union(asset_file.select("path"))
        .where(F.isnotnull("path"))
    )
    all_paths = media_file.select(
        "path", "size_bytes", F.lit(True).alias("on_disk")
    ).unionByName(
        catalog_paths.withColumn("on_disk", F.lit(False)), allowMissingColumns=True
    )
    return all_paths.groupBy("path").agg(
        F.bool_or("on_disk").alias("listed"),
        F.bool_or(~F.col("on_disk")).alias("named"),
        F.max("size_bytes").alias("size_bytes"),
    )


def orphan_files(
    asset: DataFrame,
    asset_file: DataFrame,
    asset_ledger: DataFrame,
    file_ledger: DataFrame,
    media_file: DataFrame,
) -> DataFrame:
    """Return files that no catalog row references; ``awaits_move`` flags those pending a move."""
    unmoved = (
        filter_unmoved(filter_applied(ledger)) for ledger in (asset_ledger, file_ledger)
    )
    pending_paths = (
        get_path_pairs(*unmoved).select(F.col("old_path").alias("path")).distinct()
    )
    return (
        _build_inventory(asset, asset_file, media_file)
        .where(~F.col("named"))
        .select("path", "size_bytes")
        .join(pending_paths.withColumn("awaits_move", F.lit(True)), "path", "left")
        .fillna({"awaits_move": False})
    )


def lost_file_candidates(
    asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Match missing files to orphan files at the same relative path in another account folder."""
    parsed_path = parse_account_path(F.col("path"))
    unmatched = stage(
        _build_inventory(asset, asset_file, media_file)
        .where(F.when(F.col("listed") != F.col("named"), parsed_path.fits))
        .select(
            "path",
            "listed",
            parsed_path.tree.alias("tree"),
            parsed_path.rest.alias("rest"),
        )
    )
    orphans = (
        unmatched.where("listed")
        .groupBy("tree", "rest")
        .agg(F.min("path").alias("found_path"), F.count("*").alias("candidates"))
    )
    missing = unmatched.where(~F.col("listed"))
    matches = lookup_join(missing, orphans, ["tree", "rest"], "inner")
    catalog_paths = prefilter_by_keys(
        get_catalog_paths(asset, asset_file), missing.select("path")
    )
    joined = lookup_join(stage_unless_small(catalog_paths), matches, "path", "inner")
    return joined.select("kind", "row_id", "path", "found_path", "candidates")


def misplaced_files(
    app_user: DataFrame, asset: DataFrame, asset_file: DataFrame
) -> DataFrame:
    """Return the moves that relocate eligible assets' misplaced files to their owner's folder."""
    parsed_path = parse_account_path(F.col("path"))
    uses_label = (parsed_path.tree == LIBRARY) & is_present(F.col("label"))
    owner_folder = F.when(uses_label, F.col("label")).otherwise(F.col("ownerId"))
    with_owners = join_owner(filter_eligible(asset), app_user)
    paths = get_asset_paths(
        with_owners, asset_file, "ownerId", "label", selective=False
    )
    return paths.where(
        F.when(parsed_path.folder != owner_folder, parsed_path.fits)
    ).select(
        "kind",
        "row_id",
        F.col("ownerId").alias("owner_id"),
        F.col("path").alias("old_path"),
        parsed_path.with_folder(owner_folder).alias("new_path"),
    )


def _with_catalog_paths(
    ledger: DataFrame, table: DataFrame, *kinds: PathKind
) -> DataFrame:
    """Return applied rows with a ``catalog`` map of kind to current path, null for deleted rows."""
    columns = [kind.column for kind in kinds]
    rows = with_current_values(
        filter_applied(ledger), get_ledger_key(ledger), table, *columns
    )
    entries = (
        part
        for kind in kinds
        for part in (F.lit(kind.name), F.col("current")[kind.column])
    )
    return rows.withColumn(
        "catalog", F.when(F.isnotnull("current"), F.create_map(*entries))
    )


def verify_moves(
    asset: DataFrame,
    asset_file: DataFrame,
    asset_ledger: DataFrame,
    file_ledger: DataFrame,
    media_file: DataFrame,
) -> DataFrame:
    """Check each applied move against the catalog and the file listing, and return a ``verdict``."""
    old, new = F.col("old_path"), F.col("new_path")
    checked = moves = stage(
        get_ledger_moves(
            _with_catalog_paths(asset_ledger, asset, *ASSET_PATHS),
            _with_catalog_paths(file_ledger, asset_file, THUMB),
            "catalog",
            "is_file_moved",
        )
        .where(is_present(old) & is_present(new))
        .drop("command")
    )
    listed = stage(
        filter_listed_paths(moves.select(F.explode(F.array(old, new))), media_file)
    )
    for side in ("old", "new"):
        existing_paths = listed.select(
            F.col("path").alias(f"{side}_path"), F.lit(True).alias(f"at_{side}")
        )
        checked = lookup_join(
            checked, existing_paths, f"{side}_path", spread_by=["row_id"], like=moves
        )
    verdict = (
        F.when(F.isnull("catalog"), "row_gone")
        .when(~F.col("catalog")[F.col("kind")].eqNullSafe(new), "catalog_differs")
        .when(F.col("at_new") & F.col("at_old") & (old != new), "both_places")
        .when(F.col("at_new"), "ok")
        .when(F.col("at_old"), "not_moved")
        .otherwise("lost")
    )
    flagged = F.col("is_file_moved").alias("flagged")
    return checked.select("kind", "row_id", new, verdict.alias("verdict"), flagged)
