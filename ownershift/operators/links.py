"""Resolve linked assets: live photos, stacks and duplicate groups.

A stack or duplicate group is modeled as one link key shared by all its members rather than as
pairwise edges, so a group of any size needs only one row per member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.distances import compute_hop_distances
from ownershift.distributed.graphs import connected_components
from ownershift.distributed.skew import lookup_join
from ownershift.operators.ledger import filter_pending
from ownershift.sources.scratch import stage

_SHARED_LINK_COLUMNS = {"stack": "stackId", "duplicate": "duplicateId"}
_LIVE_VIDEO_COLUMN = "livePhotoVideoId"


def _build_link_key(kind: str, value: Column | str) -> Column:
    """Prefix an id with its link kind so that equal ids of different kinds do not collide."""
    return F.concat(F.lit(f"{kind}:"), value)


def _get_shared_links(asset: DataFrame, *columns: Column | str) -> DataFrame:
    links = F.array(
        *(
            _build_link_key(kind, column)
            for kind, column in _SHARED_LINK_COLUMNS.items()
        )
    )
    return asset.select(*columns, F.explode(links).alias("link")).where(
        F.isnotnull("link")
    )


def _get_live_photo_links(asset: DataFrame, column: str, link: Column) -> DataFrame:
    """Return ``(id, column, link)`` for each live photo and its video, if both are in ``asset``."""
    videos = asset.select(
        F.col("id").alias(_LIVE_VIDEO_COLUMN), F.col(column).alias("of_clip")
    )
    pairs = lookup_join(
        asset.where(F.isnotnull(_LIVE_VIDEO_COLUMN)),
        videos,
        _LIVE_VIDEO_COLUMN,
        "inner",
        spread_by=["id"],
    )
    return pairs.select(
        F.stack(F.lit(2), "id", column, _LIVE_VIDEO_COLUMN, "of_clip"), link
    )


def linked_groups(asset: DataFrame) -> DataFrame:
    """Return each asset with the minimum id, size and owner count of its connected component.

    The graph's nodes are links, and only assets with multiple links add edges, so it is much
    smaller than the catalog.
    """
    memberships = _get_shared_links(asset, "id", "ownerId").union(
        _get_live_photo_links(
            asset, "ownerId", _build_link_key("live", _LIVE_VIDEO_COLUMN)
        )
    )
    # At most four links per asset: its stack, its duplicate group, its video's link and its own.
    links = F.sort_array(F.collect_set("link"))
    linked_assets = stage(
        memberships.groupBy("id", "ownerId").agg(
            links[0].alias("node"), links.alias("links")
        )
    )
    edges = (
        linked_assets.select("node", F.explode("links")).toDF("a", "b").where("a != b")
    )
    with_components = lookup_join(
        linked_assets.drop("links"), connected_components(edges), "node"
    )
    members = stage(
        with_components.select(
            "id", "ownerId", F.coalesce("component", "node").alias("root")
        )
    )
    groups = members.groupBy("root").agg(
        F.min("id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_distinct("ownerId").alias("owners"),
    )
    return (
        asset.select("id")
        .join(lookup_join(members.select("id", "root"), groups, "root"), "id", "left")
        .fillna(1, ["group_size", "owners"])
        .withColumn("group_id", F.coalesce("group_id", "id"))
        .select(F.col("id").alias("asset_id"), "group_id", "group_size", "owners")
    )


def expand_to_linked_assets(candidates: DataFrame, selected: DataFrame) -> DataFrame:
    """Return ``(id, hops)`` for the ``selected`` assets and all transitively linked candidates."""
    seeds = selected.select("id", F.lit(0).alias("hops"))
    flagged = candidates.join(seeds, "id", "left").withColumn(
        "is_start", F.isnotnull("hops")
    )
    # Use one link per photo so that two photos sharing a video are two hops apart.
    memberships = _get_shared_links(
        flagged, F.col("id").alias("node"), "is_start"
    ).union(_get_live_photo_links(flagged, "is_start", _build_link_key("live", "id")))
    return seeds.union(compute_hop_distances(stage(memberships)))


def split_links(asset: DataFrame, asset_ledger: DataFrame) -> DataFrame:
    """Return live photos, stacks and duplicate groups with multiple owners after the apply."""
    new_owners = filter_pending(asset_ledger).select(
        F.col("asset_id").alias("id"), "new_owner_id"
    )
    videos = asset.select(
        F.col(_LIVE_VIDEO_COLUMN).alias("id"), F.lit(True).alias("is_clip")
    ).distinct()
    video_link = F.when(
        F.col("is_clip") & ~F.col("id").eqNullSafe(F.col(_LIVE_VIDEO_COLUMN)),
        F.col("id"),
    )
    links = [
        *_SHARED_LINK_COLUMNS.items(),
        ("live", _LIVE_VIDEO_COLUMN),
        ("live", video_link),
    ]
    stack_args = (arg for kind, link in links for arg in (F.lit(kind), link))
    return (
        asset.join(new_owners, "id", "left")
        .join(videos, "id", "left")
        .select(
            F.stack(F.lit(len(links)), *stack_args).alias("link_kind", "link_id"),
            "ownerId",
            F.coalesce("new_owner_id", "ownerId").alias("next_owner"),
        )
        .where(F.isnotnull("link_id"))
        .groupBy("link_kind", "link_id")
        .agg(
            F.count("*").alias("members"),
            F.count_distinct("ownerId").alias("owners_now"),
            F.count_distinct("next_owner").alias("owners_after"),
        )
        .where(F.col("owners_after") > 1)
    )
