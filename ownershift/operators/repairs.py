"""Compute repairs for audit findings: stale plans, misplaced files and empty directories."""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys, split_by_keys
from ownershift.distributed.sizes import stage_unless_small
from ownershift.distributed.skew import lookup_join
from ownershift.functions.commands import move_command
from ownershift.functions.folders import Owner
from ownershift.functions.paths import (
    LIBRARY,
    parse_account_path,
    before_last_slash,
    normalize_path,
    with_tag,
)
from ownershift.operators.apply import with_current_values
from ownershift.operators.hazards import find_target_collisions
from ownershift.operators.ledger import filter_pending, get_ledger_key
from ownershift.operators.manifest import get_catalog_paths
from ownershift.operators.moves import (
    has_non_canonical_path,
    validate_move_paths,
    is_within_root,
)
from ownershift.operators.reconcile import filter_listed_paths
from ownershift.operators.selection import filter_eligible, filter_owner
from ownershift.schemas import (
    ASSET_PATH_COLUMNS,
    ASSET_PATHS,
    OLD_ASSET_VALUES,
    THUMB,
    PathKind,
)
from ownershift.sources.scratch import stage, store_with_metrics

_TAG_LENGTH = 12

# The longest file name, in bytes, that common file systems accept.
_MAX_NAME_LENGTH = 255


def _get_refresh_action(old_values: Mapping[str, str]) -> Column:
    """Return a ledger row's refresh action, or null if it matches its ``current`` catalog row."""
    planned = F.array(*old_values.values())
    current = F.array(*(F.col("current")[name] for name in old_values))
    return F.when(F.isnull("current"), "dropped").when(planned != current, "replanned")


def find_stale_assets(
    asset: DataFrame, asset_ledger: DataFrame, src: Owner
) -> DataFrame:
    """Return stale pending assets with an ``action`` and their current owner and paths.

    The action is ``dropped`` if the asset is no longer an eligible asset of the source, and
    ``replanned`` if it differs from the ledger's old values.
    """
    candidates = filter_eligible(filter_owner(asset, src), src.media_root)
    pending = filter_pending(asset_ledger)
    rows = with_current_values(pending, "asset_id", candidates, *OLD_ASSET_VALUES)
    action = _get_refresh_action(OLD_ASSET_VALUES).alias("action")
    return rows.select(F.col("asset_id").alias("id"), action, "current.*").dropna(
        subset="action"
    )


def find_stale_files(
    asset_file: DataFrame, file_ledger: DataFrame, stale_assets: DataFrame
) -> DataFrame:
    """Return stale pending derived files with an ``action``; dropping an asset drops its files."""
    rows = with_current_values(
        filter_pending(file_ledger), "asset_file_id", asset_file, "assetId", "path"
    )
    file_action = _get_refresh_action({THUMB.column: THUMB.old}).alias("own_action")
    files = stage_unless_small(
        rows.select(F.col("asset_file_id").alias("id"), file_action, "current.*")
    )
    dropped = stale_assets.where("action = 'dropped'").selectExpr(
        "id AS assetId", "action"
    )
    return (
        lookup_join(files, dropped, "assetId", spread_by=["id"])
        .select(
            "id", F.coalesce("action", "own_action").alias("action"), "assetId", "path"
        )
        .dropna(subset="action")
    )


def with_command(moves: DataFrame) -> DataFrame:
    """Add the move command, returning ``(kind, row_id, old_path, new_path, command)``."""
    command = move_command(F.col("old_path"), F.col("new_path")).alias("command")
    return moves.select("kind", "row_id", "old_path", "new_path", command)


def classify_relocations(
    moves: DataFrame, asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Add an ``outcome`` to moves of catalog paths: ``repaired``, or the reason to skip the move.

    Reasons are checked in order: a path has a ``..`` segment (``unsafe_path``), the file is missing
    (``not_on_disk``), another catalog row references it (``shared_file``), or the new path is in
    use or targeted by multiple moves (``target_taken``).
    """
    sources = moves.select(F.col("old_path").alias("path"))
    catalog_paths = prefilter_by_keys(
        get_catalog_paths(asset, asset_file).select("path"), sources
    )
    listed = prefilter_by_keys(media_file.select("path"), sources)
    all_paths = catalog_paths.select("path", F.lit(False)).union(
        listed.select("path", F.lit(True))
    )
    files = (
        all_paths.toDF("old_path", "is_file")
        .groupBy("old_path")
        .agg(
            F.bool_or("is_file").alias("exists"),
            F.count_if(~F.col("is_file")).alias("namings"),
        )
    )
    collisions = find_target_collisions(moves, asset, asset_file, media_file)
    outcome = (
        F.when(~is_within_root("old_path", "new_path"), "unsafe_path")
        .when(~F.col("exists"), "not_on_disk")
        .when(F.col("namings") > 1, "shared_file")
        .when(F.isnotnull("on_disk"), "target_taken")
        .otherwise("repaired")
    )
    joined = lookup_join(
        lookup_join(moves, files, "old_path"), collisions, "new_path", like=moves
    )
    return joined.select(*moves.columns, outcome.alias("outcome"))


def _pivot_new_paths(moves: DataFrame, kinds: Sequence[PathKind]) -> DataFrame:
    """Pivot to one row per ``row_id`` and one column per kind, holding the new path or null."""
    names = [kind.name for kind in kinds]
    matching_moves = moves.where(F.col("kind").isin(names))
    return matching_moves.groupBy("row_id").pivot("kind", names).agg(F.max("new_path"))


def build_asset_updates(asset: DataFrame, moves: DataFrame) -> DataFrame:
    """Build the ``asset`` updates for the moves; unmoved paths keep their current values."""
    per_asset = _pivot_new_paths(moves, ASSET_PATHS)
    rows = with_current_values(per_asset, "row_id", asset, *ASSET_PATH_COLUMNS)
    paths = (
        F.coalesce(kind.name, F.col("current")[kind.column]).alias(kind.column)
        for kind in ASSET_PATHS
    )
    return rows.select(F.col("row_id").alias("id"), *paths)


def build_file_updates(moves: DataFrame) -> DataFrame:
    """Build the ``asset_file`` updates for the moves."""
    return moves.where(F.col("kind") == THUMB.name).selectExpr(
        "row_id AS id", "new_path AS path"
    )


def _find_unavailable_targets(
    path_pairs: DataFrame, *path_tables: DataFrame
) -> DataFrame:
    """Return each ``new_path`` that is on disk, in the catalog, or the target of multiple files."""
    has_multiple_sources = (F.min("old_path") != F.max("old_path")).alias(
        "is_contested"
    )
    return (
        find_target_collisions(path_pairs, *path_tables)
        .join(path_pairs.groupBy("new_path").agg(has_multiple_sources), "new_path")
        .where("on_disk OR in_catalog OR is_contested")
        .select("new_path", F.lit(True).alias("is_taken"))
    )


def _build_tagged_path(attempt: int) -> Column:
    seed = F.concat("old_path", F.lit("/" * attempt))
    return with_tag(F.col("taken_path"), F.left(F.md5(seed), F.lit(_TAG_LENGTH)))


def rename_colliding_targets(
    moves: DataFrame, asset: DataFrame, asset_file: DataFrame, media_file: DataFrame
) -> DataFrame:
    """Return colliding moves with the original target as ``taken_path`` and an unused ``new_path``.

    The new name is tagged with a hash of the old path, so no sequence numbering is needed and rows
    that share a file keep sharing it. If the tagged name also collides, it is retried with a new
    hash until it is unused.
    """
    path_tables = (asset, asset_file, media_file)
    path_pairs = moves.select("old_path", "new_path")
    colliding = lookup_join(
        moves,
        _find_unavailable_targets(path_pairs, *path_tables),
        "new_path",
        "left_semi",
    )
    colliding = colliding.selectExpr(
        "kind", "row_id", "old_path", "new_path AS taken_path"
    )
    renamed = stage(colliding.withColumn("new_path", _build_tagged_path(0)))
    for attempt in itertools.count(1):
        unavailable = _find_unavailable_targets(
            path_pairs.union(renamed.select(path_pairs.columns)), *path_tables
        )
        checked = lookup_join(renamed, unavailable, "new_path")
        checked, metrics = store_with_metrics(checked, taken=F.count("is_taken"))
        if not metrics["taken"]:
            return renamed
        next_name = F.when(F.col("is_taken"), _build_tagged_path(attempt)).otherwise(
            F.col("new_path")
        )
        renamed = checked.withColumn("new_path", next_name).select(renamed.columns)


def update_ledger_targets(
    ledger: DataFrame, moves: DataFrame, *kinds: PathKind
) -> DataFrame:
    """Update the ledger's new paths and commands from the ``moves`` of the given ``kinds``."""
    key, updates = get_ledger_key(ledger), {}
    for kind in kinds:
        target = F.col(kind.name)
        updates[kind.new] = F.coalesce(target, kind.new)
        updates[kind.command] = F.coalesce(
            move_command(F.col(kind.old), target), kind.command
        )
    targets = _pivot_new_paths(moves, kinds).withColumnRenamed("row_id", key)
    return ledger.join(targets, key, "left").withColumns(updates).select(ledger.columns)


def _extract_move_folders() -> list[Column]:
    return [
        parse_account_path(F.col(f"{side}_path")).folder.alias(side)
        for side in ("old", "new")
    ]


def classify_recoveries(candidates: DataFrame, known_moves: DataFrame) -> DataFrame:
    """Build moves from ``reconcile.lost_file_candidates``, with a ``doubt`` reason if uncertain.

    A move is ``ambiguous`` unless the missing path and its candidate match one-to-one. Cameras
    reuse file names, so a library move is ``unrelated`` unless one of the ``known_moves`` has the
    same source and destination folders. A path referenced by multiple rows gets a single move,
    attributed to the first of them.
    """
    target = F.struct("kind", "row_id", F.col("path").alias("new_path"))
    is_unique = (F.min("path") == F.max("path")) & (F.max("candidates") == 1)
    moves = stage(
        candidates.groupBy(F.col("found_path").alias("old_path"))
        .agg(F.min(target).alias("claim"), is_unique.alias("is_unique"))
        .select("old_path", "claim.*", "is_unique")
    )
    old, new = (
        parse_account_path(F.col(column)) for column in ("old_path", "new_path")
    )
    in_library = old.fits & new.fits & (old.tree == LIBRARY) & (new.tree == LIBRARY)
    folder_pairs = known_moves.where(in_library).select(
        *_extract_move_folders(), F.lit(True).alias("linked")
    )
    reason = (
        F.when(~is_within_root("old_path", "new_path"), "unsafe_path")
        .when(~F.col("is_unique"), "ambiguous")
        .when(in_library & F.isnull("linked"), "unrelated")
    )
    joined = lookup_join(
        moves.select("*", *_extract_move_folders()),
        folder_pairs.distinct(),
        ["old", "new"],
    )
    return joined.select(
        "kind", "row_id", "old_path", "new_path", reason.alias("doubt")
    )


def _get_movable_sources(moves: DataFrame, media_file: DataFrame) -> DataFrame:
    """Return the old paths of validated moves whose target is an unused, valid file path."""
    too_long = F.exists(
        F.split("new_path", "/"), lambda name: F.octet_length(name) > _MAX_NAME_LENGTH
    )
    is_valid = ~too_long & ~F.col("new_path").endswith("/") & ~has_non_canonical_path()
    existing_targets = filter_listed_paths(moves.select("new_path"), media_file).toDF(
        "new_path"
    )
    return (
        moves.where(is_valid)
        .join(existing_targets, "new_path", "left_anti")
        .select("old_path")
    )


def emptied_directories(moves: DataFrame, media_file: DataFrame) -> DataFrame:
    """Return ``(directory, files_leaving)`` for the topmost directories that the moves leave empty.

    A file counts as leaving only if the mover would accept its move. Files are aggregated per
    directory first, so only directories are exploded into their ancestors.
    """
    valid_moves = stage(validate_move_paths(moves).where(F.isnull("status")))
    sources = _get_movable_sources(valid_moves, media_file).withColumn(
        "role", F.lit("from")
    )
    targets = valid_moves.select(normalize_path(F.col("new_path")), F.lit("to"))
    move_paths = sources.union(targets).toDF("path", "role")
    candidate_files, unaffected_files = split_by_keys(
        media_file.select("path"), valid_moves.selectExpr("old_path AS path")
    )

    def has_role(role: str) -> Column:
        return F.bool_or(F.col("role") == role)

    path_flags = (
        move_paths.union(candidate_files.withColumn("role", F.lit("listed")))
        .groupBy("path")
        .agg(
            (has_role("listed") & has_role("from")).alias("leaves"),
            (has_role("to") | ~has_role("from")).alias("stays"),
        )
        .union(unaffected_files.select("path", F.lit(False), F.lit(True)))
    )
    per_directory = path_flags.groupBy(
        before_last_slash(F.col("path")).alias("parent")
    ).agg(F.count_if("leaves").alias("leaving"), F.bool_or("stays").alias("in_use"))
    depths = F.sequence(F.lit(1), F.size(F.split("parent", "/")))
    emptied = stage(
        per_directory.withColumn("depth", F.explode(depths))
        .groupBy(F.expr("substring_index(parent, '/', depth)").alias("directory"))
        .agg(
            F.sum("leaving").alias("files_leaving"), F.bool_or("in_use").alias("in_use")
        )
        .where("files_leaving > 0 AND NOT in_use AND directory != ''")
    )
    children = emptied.withColumn("parent", before_last_slash(F.col("directory")))
    topmost = lookup_join(
        children, emptied.selectExpr("directory AS parent"), "parent", "left_anti"
    )
    return topmost.select("directory", "files_leaving")
