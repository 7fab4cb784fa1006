"""Detect path and data problems before a migration runs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.skew import join_many_to_many, lookup_join
from ownershift.functions.folders import Owner, storage_label
from ownershift.functions.paths import (
    ENCODED_VIDEO,
    LIBRARY,
    THUMBS,
    UPLOAD,
    dirname,
    has_control_char,
    has_parent_segment,
    has_shell_special,
    is_present,
)
from ownershift.operators.accounts import join_owner
from ownershift.operators.apply import with_current_values
from ownershift.operators.ledger import filter_pending, get_ledger_key
from ownershift.operators.manifest import get_catalog_paths
from ownershift.operators.selection import filter_eligible, join_children
from ownershift.schemas import OLD_ASSET_VALUES, THUMB


def unsafe_paths(asset: DataFrame, asset_file: DataFrame) -> DataFrame:
    """Return catalog paths that are unsafe to use in an unescaped move command."""
    path = F.col("path")
    flags = {
        "shell_special": has_shell_special(path),
        "control_char": has_control_char(path),
        "parent_segment": has_parent_segment(path),
    }
    return (
        get_catalog_paths(asset, asset_file)
        .withColumns(flags)
        .where(" OR ".join(flags))
    )


def label_prefix_clashes(app_user: DataFrame) -> DataFrame:
    """Return ordered account pairs where one label is a prefix of the other.

    A single path rewrite would match both accounts. Each label is truncated to every distinct label
    length, which turns the prefix check into an equi-join. There are few distinct lengths, since
    ``k`` of them require about ``k * k / 2`` characters.
    """
    labels = app_user.select(
        F.col("id").alias("user_id"), storage_label().alias("label")
    )
    lengths = labels.agg(F.collect_set(F.length("label"))).first()[0]
    prefixes = (
        labels.toDF("other_id", "other_label")
        .withColumn("length", F.explode(F.lit(lengths).cast("array<int>")))
        .where(F.col("length") <= F.length("other_label"))
        .select(
            "other_id", "other_label", F.left("other_label", "length").alias("label")
        )
    )
    pairs = join_many_to_many(prefixes, labels, "label").where(
        F.col("user_id") != F.col("other_id")
    )
    return pairs.select("user_id", "other_id", "label", "other_label")


def _contains_folder_after_start(path: Column, folder: Column) -> Column:
    return F.substr(path, F.lit(2)).contains(folder)


def _has_partial_folder_match(path: Column, folder: Column) -> Column:
    """Check whether any occurrence of the folder is followed by a character other than a slash."""
    next_char = F.substr(path, F.length(folder) + 1, F.lit(1))
    matches_at_start = path.startswith(folder) & ~next_char.isin("", "/")
    # A per-row regex is slow, so evaluate it only for the rare paths with a later occurrence.
    escaped_folder = F.replace(folder, F.lit(r"\E"), F.lit(r"\E\\E\Q"))
    matches_anywhere = F.rlike(
        path, F.concat(F.lit(r"\Q"), escaped_folder, F.lit(r"\E[^/]"))
    )
    return F.when(
        _contains_folder_after_start(path, folder), matches_anywhere
    ).otherwise(matches_at_start)


def _is_outside_folder(column: str, folder: Column) -> Column:
    return is_present(F.col(column)) & ~F.col(column).contains(folder)


def rewrite_hazards(
    app_user: DataFrame, asset: DataFrame, asset_file: DataFrame
) -> DataFrame:
    """Return ``(asset_id, hazard, owner_id)`` where a rewrite would miss or over-match a path."""
    owner = Owner(F.col("ownerId"), F.col("label"))
    original_path = F.col("originalPath")
    upload_folder = owner.folder(UPLOAD)
    library_folder = owner.folder(LIBRARY)

    def matches_either_folder(predicate: Callable[[Column, Column], Column]) -> Column:
        return predicate(original_path, upload_folder) | predicate(
            original_path, library_folder
        )

    checks = {
        "no_folder": ~matches_either_folder(F.contains),
        "partial_name": matches_either_folder(_has_partial_folder_match),
        "inner_match": matches_either_folder(_contains_folder_after_start),
        "stranded_sidecar": _is_outside_folder("sidecarPath", upload_folder),
        "stranded_encoded": _is_outside_folder(
            "encodedVideoPath", owner.folder(ENCODED_VIDEO)
        ),
    }
    assets_with_owner = join_owner(filter_eligible(asset), app_user).withColumnRenamed(
        "id", "asset_id"
    )
    hazard = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    asset_hazards = assets_with_owner.select(
        "asset_id", hazard.alias("hazard"), F.col("ownerId").alias("owner_id")
    )
    thumb_hazards = (
        join_children(asset_file, assets_with_owner, "ownerId", selective=False)
        .where(_is_outside_folder("path", owner.folder(THUMBS)))
        .select("assetId", F.lit("stranded_thumb"), "ownerId")
    )
    return asset_hazards.where(F.isnotnull("hazard")).union(thumb_hazards.distinct())


def find_target_collisions(
    moves: DataFrame, asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Return ``(new_path, on_disk, in_catalog, planned_twice)`` for each colliding target path."""
    targets = moves.select("new_path")

    def prefilter_and_tag(paths: DataFrame, source: str) -> DataFrame:
        candidate_paths = prefilter_by_keys(
            paths.select(F.col("path").alias("new_path")), targets
        )
        return candidate_paths.withColumn("claimant", F.lit(source))

    def count_from_source(source: str) -> Column:
        return F.count_if(F.col("claimant") == source)

    return (
        targets.withColumn("claimant", F.lit("plan"))
        .union(prefilter_and_tag(media_file, "disk"))
        .union(prefilter_and_tag(get_catalog_paths(asset, asset_file), "catalog"))
        .groupBy("new_path")
        .agg(
            (count_from_source("plan") > 0).alias("is_target"),
            (count_from_source("disk") > 0).alias("on_disk"),
            (count_from_source("catalog") > 0).alias("in_catalog"),
            (count_from_source("plan") > 1).alias("planned_twice"),
        )
        .where("is_target AND (on_disk OR in_catalog OR planned_twice)")
        .drop("is_target")
    )


def target_collisions(
    moves: DataFrame, asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Return moves whose target is on disk, in the catalog, or also targeted by another move."""
    collisions = find_target_collisions(moves, asset, asset_file, media_file)
    return lookup_join(moves, collisions, "new_path", "inner").select(
        *moves.columns, *collisions.columns[1:]
    )


def target_directories(moves: DataFrame, media_file: DataFrame) -> DataFrame:
    """Return each target directory with its move count and whether it already contains files."""
    paths = moves.select("new_path", F.lit(True)).union(
        media_file.select("path", F.lit(False))
    )
    return (
        paths.toDF("path", "is_move")
        .groupBy(dirname(F.col("path")).alias("target_dir"))
        .agg(
            F.count_if("is_move").alias("moves"),
            F.bool_or(~F.col("is_move")).alias("has_files"),
        )
        .where(F.col("moves") > 0)
    )


def _find_stale_values(
    ledger_name: str, ledger: DataFrame, table: DataFrame, old_columns: dict[str, str]
) -> DataFrame:
    key = get_ledger_key(ledger)
    pending_rows = with_current_values(
        filter_pending(ledger), key, table, "id", *old_columns
    )
    column_mapping = {"id": key, **old_columns}
    stack_args = (
        arg
        for column, ledger_column in column_mapping.items()
        for arg in (F.lit(column), ledger_column, F.col("current")[column])
    )
    output_columns = ("column_name", "planned_from", "current_value")
    unpivoted_values = F.stack(F.lit(len(column_mapping)), *stack_args).alias(
        *output_columns
    )
    return (
        pending_rows.select(
            F.lit(ledger_name).alias("ledger"),
            F.col(key).alias("row_id"),
            "current",
            unpivoted_values,
        )
        .where(F.isnotnull("current") | (F.col("column_name") == "id"))
        .where(~F.col("planned_from").eqNullSafe(F.col("current_value")))
        .drop("current")
    )


def stale_plan_rows(
    asset: DataFrame,
    asset_file: DataFrame,
    asset_ledger: DataFrame,
    file_ledger: DataFrame,
) -> DataFrame:
    """Return each value modified since planning. A deleted row appears as a changed ``id``."""
    stale_assets = _find_stale_values("asset", asset_ledger, asset, OLD_ASSET_VALUES)
    stale_files = _find_stale_values(
        "asset_file", file_ledger, asset_file, {THUMB.column: THUMB.old}
    )
    return stale_assets.union(stale_files)
