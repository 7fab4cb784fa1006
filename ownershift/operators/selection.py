"""Select the assets to migrate."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.arguments import MATCH_ALL
from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.ordering import top_k_by_key
from ownershift.distributed.sizes import will_be_broadcast
from ownershift.distributed.skew import lookup_join
from ownershift.errors import InvalidArgument
from ownershift.functions.folders import Owner
from ownershift.functions.paths import MEDIA_ROOT, THUMBS, is_under
from ownershift.operators.filters import ReadTable, filter_expression
from ownershift.sources.scratch import stage


def is_eligible(root: str = MEDIA_ROOT) -> Column:
    """Return whether an asset can be migrated. Trashed and offline assets are not excluded."""
    return ~F.col("isExternal") & is_under(F.col("originalPath"), root)


def is_owned_by(owner: Owner) -> Column:
    """Return whether an asset belongs to the account."""
    return F.col("ownerId") == owner.id


def is_in_owner_folder(owner: Owner) -> Column:
    """Return whether a derived file's path starts with the account's folder."""
    return F.col("path").startswith(owner.folder(THUMBS))


def is_in_owner_folder_under_any_root(owner: Owner) -> Column:
    """Return whether a derived file's path contains the account's folder, under any media root."""
    return F.col("path").contains(replace(owner, media_root="").folder(THUMBS))


def filter_owner(asset: DataFrame, owner: Owner) -> DataFrame:
    """Return the assets owned by the account."""
    return asset.where(is_owned_by(owner))


def filter_internal(asset: DataFrame) -> DataFrame:
    """Exclude assets in external libraries, which the server treats as read-only."""
    return asset.where(~F.col("isExternal"))


def filter_media_root(asset: DataFrame, root: str = MEDIA_ROOT) -> DataFrame:
    """Return the assets whose original file is under the media root."""
    return asset.where(is_under(F.col("originalPath"), root))


def filter_eligible(asset: DataFrame, root: str = MEDIA_ROOT) -> DataFrame:
    """Return the assets that are eligible for migration."""
    return filter_media_root(filter_internal(asset), root)


def select_next_batch(asset: DataFrame, batch_size: int | None) -> DataFrame:
    """Return the ``batch_size`` assets with the smallest ids, or all assets if it is ``None``."""
    if batch_size is None:
        return asset
    if batch_size < 0:
        raise InvalidArgument(f"the batch size must not be negative; got {batch_size}")
    return top_k_by_key(asset, "id", batch_size)


def select_assets(
    asset: DataFrame,
    owner: Owner,
    asset_filter: str = MATCH_ALL,
    batch_size: int | None = None,
    read_table: ReadTable | None = None,
) -> DataFrame:
    """Return the next batch of an account's eligible assets that match the filter."""
    matching = filter_expression(asset, asset_filter, read_table)
    return select_next_batch(
        filter_eligible(filter_owner(matching, owner), owner.media_root), batch_size
    )


def join_children(
    asset_file: DataFrame, parents: DataFrame, *columns: str, selective: bool = True
) -> DataFrame:
    """Join derived files to ``parents`` (one row per ``asset_id``), adding the parent's ``columns``.

    Other assets' files are filtered out before the join. Disable ``selective`` when the parents
    cover most of the catalog, as the prefilter would only add overhead.
    """
    parent_lookup = parents.select(F.col("asset_id").alias("assetId"), *columns)
    files = (
        prefilter_by_keys(asset_file, parent_lookup.select("assetId"))
        if selective
        else asset_file
    )
    how = "inner" if columns else "left_semi"
    joined = lookup_join(files, parent_lookup, "assetId", how, spread_by=["id"])
    return joined.select(*asset_file.columns, *columns)


def join_child_paths(
    asset_file: DataFrame, parents: DataFrame, *columns: str, selective: bool = True
) -> DataFrame:
    """Run ``join_children`` on only each file's ``id``, ``assetId`` and ``path``.

    A shuffle join reads the files twice, first to detect hot keys. When a prefilter applies, the
    filtered files are staged so that the table is scanned and filtered only once.
    """
    files = paths = asset_file.select("id", "assetId", "path")
    parent_lookup = parents.select(F.col("asset_id").alias("assetId"), *columns)
    if selective:
        files = prefilter_by_keys(paths, parent_lookup.select("assetId"))
    if files is not paths and not will_be_broadcast(parent_lookup):
        files = stage(files)
    return join_children(files, parents, *columns, selective=False)
