"""Connected components and chain resolution for graphs of any size and depth.

Every iteration is staged in the shared directory, which truncates lineage and limits recomputation
after an executor failure to one iteration. Convergence metrics are collected during each write.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.sizes import hot_key_rows
from ownershift.distributed.skew import lookup_join
from ownershift.sources.scratch import stage, store_with_metrics

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGES_PER_CHUNK = 500_000


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-ranked node in its connected component within this chunk."""
    endpoints = pa.chunked_array(edges["a"].chunks + edges["b"].chunks).combine_chunks()
    encoded = endpoints.dictionary_encode()
    codes = encoded.indices.to_numpy()
    rank = np.empty(len(encoded.dictionary), np.int64)
    rank[codes] = np.concatenate(
        [edges["a_rank"].to_numpy(), edges["b_rank"].to_numpy()]
    )
    rank_order = np.argsort(rank)
    a, b = np.split(np.argsort(rank_order)[codes], 2)
    root = np.arange(len(rank))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    nodes = encoded.dictionary.take(rank_order)
    return pa.record_batch({"node": nodes, "root": nodes.take(root)})


def _contract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _EDGES_PER_CHUNK:
            yield _contract_chunk(pa.Table.from_batches(chunk))
            chunk, edge_count = [], 0
    if edge_count:
        yield _contract_chunk(pa.Table.from_batches(chunk))


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` labels for the graph with string-typed edges ``(a, b)``.

    Each component is labeled with one of its own nodes.

    Each iteration ranks nodes by a new hash and contracts every bounded chunk of edges into stars.
    A node shared by several stars connects their roots, and those edges form the next, smaller
    graph. The graph shrinks by a constant factor on average, so even a long chain takes O(log n)
    iterations. Edges are partitioned by both endpoints to avoid skew from high-degree nodes.
    """
    levels, edges_df = [], edges_df.distinct()
    for seed in itertools.count():
        a_rank, b_rank, root_rank = (
            F.xxhash64(F.lit(seed), column) for column in ("a", "b", "root")
        )
        ranked_df = edges_df.withColumns({"a_rank": a_rank, "b_rank": b_rank})
        stars_df = stage(
            ranked_df.mapInArrow(_contract_chunks, "node string, root string")
        )
        parents_df, metrics = store_with_metrics(
            stars_df.groupBy("node").agg(
                F.min_by("root", root_rank).alias("component"),
                (F.min("root") != F.max("root")).alias("is_tie"),
            ),
            ties=F.count_if("is_tie"),
        )
        levels.append(parents_df.drop("is_tie"))
        if not metrics["ties"]:
            break
        root_edges_df = lookup_join(
            stars_df, parents_df.where("is_tie"), "node", "inner"
        ).select("root", "component")
        # Use fewer partitions as the graph shrinks, so the last few edges end up in one chunk.
        num_partitions = math.ceil(
            metrics["ties"] / hot_key_rows(root_edges_df.sparkSession)
        )
        edges_df = (
            root_edges_df.toDF("a", "b")
            .where("a != b")
            .distinct()
            .coalesce(num_partitions)
        )
    return reduce(_propagate_labels, reversed(levels))


def _propagate_labels(coarse: DataFrame, fine: DataFrame) -> DataFrame:
    relabeled_df = lookup_join(fine, coarse.toDF("component", "merged"), "component")
    return stage(
        relabeled_df.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    )


def resolve_chains(edges_df: DataFrame) -> DataFrame:
    """Resolve chains of ``(node, target)`` edges, at most one per node, to their terminal nodes.

    Returns one row per node with an outgoing edge:

    * ``end`` and ``hops``: the first node without an outgoing edge and the distance to it, both
      null if the path enters a cycle;
    * ``on_ring``: whether the node is part of a cycle;
    * ``height``: the length of the longest chain that leads to the node, null on a cycle.

    Uses pointer jumping, doubling the stride on each iteration. A node is marked ``fed`` while it
    is the target of a full-stride pointer. Once the number of such nodes stops changing, all of
    them are on cycles.
    """
    pointers_df = edges_df.withColumns(
        {"hops": F.lit(1), "height": F.lit(0), "ended": F.lit(False)}
    )
    prev_target_count = None
    while True:
        pointers_df, metrics = store_with_metrics(
            _jump_pointers(pointers_df), fed=F.count_if("fed")
        )
        if metrics["fed"] in (0, prev_target_count):
            break
        prev_target_count = metrics["fed"]
    return pointers_df.select(
        "node",
        F.when(F.col("ended"), F.col("target")).alias("end"),
        F.when(F.col("ended"), F.col("hops")).alias("hops"),
        F.col("fed").alias("on_ring"),
        F.when(~F.col("fed"), F.col("height")).alias("height"),
    )


def _jump_pointers(pointers_df: DataFrame) -> DataFrame:
    successors_df = pointers_df.select(
        F.col("node").alias("target"),
        F.struct("target", "hops", "ended").alias("ahead"),
    )
    incoming_heights_df = (
        pointers_df.where(~F.col("ended"))
        .groupBy(F.col("target").alias("node"))
        .agg(F.max(F.col("height") + F.col("hops")).alias("behind"))
    )
    return (
        lookup_join(pointers_df, successors_df, "target", spread_by=["node"])
        .join(incoming_heights_df, "node", "left")
        .select(
            "node",
            F.coalesce("ahead.target", "target").alias("target"),
            (F.col("hops") + F.coalesce("ahead.hops", F.lit(0))).alias("hops"),
            F.greatest("height", "behind").alias("height"),
            F.coalesce("ahead.ended", F.lit(True)).alias("ended"),
            F.col("behind").isNotNull().alias("fed"),
        )
    )
