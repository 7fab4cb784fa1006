"""Shortest-path distances in graphs of any size and depth.

Most traversals finish within a few BFS hops. Beyond that, a component that fits in one task is
solved locally, and a larger one is contracted until it fits, so a long chain takes O(log n)
iterations. Every iteration is staged in the shared directory.
"""

from __future__ import annotations

import heapq
import itertools
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.distributed.graphs import connected_components
from ownershift.distributed.sizes import hot_key_rows
from ownershift.distributed.skew import lookup_join
from ownershift.sources.scratch import StagedUnion, stage, store_with_metrics

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_BFS_HOPS = 8

# Edges are ``(vertex, via, weight)`` and are stored in both directions, except for edges from the
# virtual origin, whose weights are the initial distances of the source vertices.
_ORIGIN, _NODE, _LINK = "origin", "node ", "link "
_DISTANCES_SCHEMA = StructType().add("vertex", "string").add("distance", "long")

# Contracting a vertex of degree three or less adds no more edges than it removes.
_MAX_CONTRACTION_DEGREE = 3
_MIN_SHRINK_RATIO = 0.02


def compute_hop_distances(members_df: DataFrame) -> DataFrame:
    """Compute BFS distances over materialized ``(node, link, is_start)`` rows.

    Nodes that share a link are one hop apart. Returns ``(node, hops)`` for each reachable node,
    excluding start nodes. The traversal uses the bipartite node-link graph, so a link with many
    members is never expanded into node pairs.
    """
    state_df = members_df.select(
        "node", "link", F.when(F.col("is_start"), 0).alias("hops")
    )
    results = StagedUnion(state_df.sparkSession, state_df.schema)
    for hops in range(1, _MAX_BFS_HOPS + 1):
        state_df, metrics = store_with_metrics(
            _expand_frontier(state_df, hops),
            results.add,
            rows=F.count("*"),
            reached=F.count("hops"),
        )
        if metrics["reached"] in (0, metrics["rows"]):
            break
    else:
        results.add(_compute_remaining_hops(state_df))
    return results.read().where(F.isnotnull("hops")).select("node", "hops").distinct()


def _expand_frontier(state_df: DataFrame, hops: int) -> DataFrame:
    """Return the previously unvisited rows, with ``hops`` set for those in the new frontier."""
    frontier_links_df = state_df.where(F.isnotnull("hops")).select("link").distinct()
    unvisited_df = state_df.where(F.isnull("hops")).select("node", "link")
    neighbors_df = lookup_join(unvisited_df, frontier_links_df, "link", "left_semi")
    return lookup_join(
        unvisited_df,
        neighbors_df.select("node", F.lit(hops).alias("hops")).distinct(),
        "node",
    )


def _compute_remaining_hops(state_df: DataFrame) -> DataFrame:
    """Return ``(node, hops)`` for all nodes reachable from the frontier.

    One hop spans two edges: node to link, then link to node.
    """
    node = F.concat(F.lit(_NODE), "node")
    link = F.concat(F.lit(_LINK), "link")
    unit_weight = F.lit(1).cast("long")
    initial_distance = 2 * F.col("hops").cast("long")
    stacked_edges = F.stack(
        F.lit(3),
        node,
        link,
        unit_weight,
        link,
        node,
        unit_weight,
        node,
        F.lit(_ORIGIN),
        initial_distance,
    )
    edges_df = (
        state_df.select(stacked_edges.alias("vertex", "via", "weight"))
        .dropna()
        .distinct()
    )
    components_df = connected_components(state_df.select(node, link).toDF("a", "b"))
    labeled_df = stage(
        lookup_join(edges_df, components_df.toDF("vertex", "component"), "vertex")
    )
    fits_one_task = F.count("*") <= hot_key_rows(state_df.sparkSession)
    reachable_components_df = (
        labeled_df.groupBy("component")
        .agg(
            fits_one_task.alias("fits"),
            F.bool_or(_is_origin_edge()).alias("is_entered"),
        )
        .where("is_entered")
    )
    reachable_edges_df = stage(
        lookup_join(labeled_df, reachable_components_df, "component", "inner")
    )
    local_distances_df = (
        reachable_edges_df.where("fits")
        .groupBy("component")
        .applyInArrow(_dijkstra, _DISTANCES_SCHEMA)
    )
    distances_df = local_distances_df.union(
        _distances_by_contraction(
            reachable_edges_df.where("NOT fits").select(edges_df.columns)
        )
    )
    return distances_df.where(F.col("vertex").startswith(_NODE)).select(
        F.substr("vertex", F.lit(len(_NODE) + 1)).alias("node"),
        (F.col("distance") / 2).cast("int").alias("hops"),
    )


def _is_origin_edge() -> Column:
    return F.col("via") == _ORIGIN


def _dijkstra(edges: pa.Table) -> pa.Table:
    adjacency = defaultdict(list)
    distances = {}
    heap = [(0, _ORIGIN)]
    for edge in edges.to_pylist():
        adjacency[edge["via"]].append((edge["weight"], edge["vertex"]))
    while heap:
        distance, vertex = heapq.heappop(heap)
        if vertex not in distances:
            distances[vertex] = distance
            for weight, neighbor in adjacency[vertex]:
                heapq.heappush(heap, (distance + weight, neighbor))
    return pa.table({"vertex": list(distances), "distance": list(distances.values())})


def _distances_by_contraction(edges_df: DataFrame) -> DataFrame:
    """Contract vertices level by level, solve the core, then propagate distances in reverse."""
    spark = edges_df.sparkSession
    edge_count = edges_df.count()
    levels = []
    for seed in itertools.count():
        if edge_count <= hot_key_rows(spark):
            break
        levels.append(stage(_select_edges_to_contract(edges_df, seed)))
        edges_df, metrics = store_with_metrics(
            _contract_graph(edges_df, levels[-1]), size=F.count("*")
        )
        edge_count, prev_edge_count = metrics["size"], edge_count
        if edge_count > (1 - _MIN_SHRINK_RATIO) * prev_edge_count:
            break
    distances = StagedUnion(spark, _DISTANCES_SCHEMA)
    if edge_count <= hot_key_rows(spark):
        distances.add(edges_df.groupBy().applyInArrow(_dijkstra, _DISTANCES_SCHEMA))
    else:
        distances.add(_distances_by_relaxation(edges_df))
    for level_df in reversed(levels):
        distances.add(_relax_edges(level_df, distances.read()))
    return distances.read()


def _select_edges_to_contract(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select the edges of each low-degree vertex that has a lower hash than all its neighbors."""
    vertex_rank, neighbor_rank = (
        F.xxhash64(F.lit(seed), column) for column in ("vertex", "via")
    )
    is_local_min = F.bool_and(_is_origin_edge() | (vertex_rank < neighbor_rank))
    is_contractible = is_local_min & (
        F.count_if(~_is_origin_edge()) <= _MAX_CONTRACTION_DEGREE
    )
    contractible_df = (
        edges_df.groupBy("vertex")
        .agg(is_contractible.alias("is_chosen"))
        .where("is_chosen")
    )
    return lookup_join(edges_df, contractible_df, "vertex", "left_semi")


def _contract_graph(edges_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Replace the edges in ``removed_df`` with shortcuts that preserve all other distances."""
    incident_df = removed_df.where(~_is_origin_edge()).toDF("middle", "vertex", "arm")
    shortcuts_df = incident_df.join(
        removed_df.toDF("middle", "via", "weight"), "middle"
    ).where("vertex != via")
    endpoints_df = removed_df.select("vertex", "via")
    remaining_df = edges_df.join(
        endpoints_df.union(endpoints_df.select("via", "vertex")),
        endpoints_df.columns,
        "left_anti",
    )
    merged_df = remaining_df.union(
        shortcuts_df.selectExpr("vertex", "via", "arm + weight")
    )
    return merged_df.groupBy("vertex", "via").agg(F.min("weight").alias("weight"))


def _relax_edges(edges_df: DataFrame, distances_df: DataFrame) -> DataFrame:
    joined_df = lookup_join(
        edges_df, distances_df.toDF("via", "distance"), "via", "inner"
    )
    return joined_df.groupBy("vertex").agg(F.expr("min(distance + weight) AS distance"))


def _distances_by_relaxation(edges_df: DataFrame) -> DataFrame:
    """Compute distances by Bellman-Ford relaxation for a core that is too dense to contract.

    Each iteration writes only the distances that improved.
    """
    distances = StagedUnion(edges_df.sparkSession, _DISTANCES_SCHEMA)
    origin_df = edges_df.sparkSession.range(1, numPartitions=1).select(
        F.lit(_ORIGIN), "id"
    )
    frontier_df = distances.add(origin_df.toDF(*_DISTANCES_SCHEMA.names))
    while True:
        shortest_df = (
            distances.read().groupBy("vertex").agg(F.min("distance").alias("best"))
        )
        candidates_df = _relax_edges(edges_df, frontier_df).join(
            shortest_df, "vertex", "left"
        )
        improved_df = candidates_df.where("best IS NULL OR distance < best").drop(
            "best"
        )
        frontier_df, metrics = store_with_metrics(
            improved_df, distances.add, size=F.count("*")
        )
        if not metrics["size"]:
            return shortest_df.toDF(*_DISTANCES_SCHEMA.names)
