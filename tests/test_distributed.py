"""Salted joins, distributed ranking and graph algorithms are correct and distribute the load."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.distributed import graphs, ordering
from ownershift.distributed.bloom import BloomFilter, split_by_keys
from ownershift.distributed.distances import compute_hop_distances
from ownershift.distributed.sizes import HOT_KEY_ROWS
from ownershift.distributed.skew import hot_keys, join_many_to_many, lookup_join
from ownershift.operators.overlap import shared_content_pairs
from ownershift.queries.audits_sql import SHARED_CONTENT_PAIRS
from ownershift.session import scoped_settings
from ownershift.sources import scratch
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table, create_small_df
from tests.support import bag, column, collect_as_dict, get_physical_plan, run_sql


@pytest.fixture(autouse=True)
def many_partitions(spark, as_if_huge):
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def table(spark, schema, rows):
    struct_type = StructType.fromDDL(schema)
    return create_small_df(
        spark, (dict(zip(struct_type.names, row)) for row in rows), struct_type
    )


def key_of(number):
    return (
        "hot" if number % 3 == 0 else None if number % 7 == 0 else f"cold{number % 200}"
    )


@pytest.fixture
def skewed(spark):
    return table(spark, "key string, id int", [(key_of(n), n) for n in range(1800)])


def get_max_partition_rows(df):
    return max(
        Counter(row[0] for row in df.select(F.spark_partition_id()).collect()).values()
    )


def test_hot_keys_detects_only_skewed_keys(skewed):
    assert len(hot_keys(skewed, ["key"]).parts) == 1
    assert not hot_keys(skewed, ["id"]).parts


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = table(
        spark, "key string, value int", [("hot", 1), ("cold1", 2), (None, 3), ("x", 4)]
    )
    assert bag(lookup_join(skewed, lookup_df, "key", how)) == bag(
        skewed.join(lookup_df, "key", how)
    )


def test_lookup_join_splits_hot_key_across_partitions(skewed):
    counts = skewed.groupBy("key").count()
    unsalted = skewed.join(counts, "key")
    salted = lookup_join(skewed, counts, "key", "inner")
    assert get_max_partition_rows(unsalted) >= 600 > get_max_partition_rows(salted)


def test_join_many_to_many_matches_unsalted_join(skewed):
    left = skewed.where("id < 150")
    right = skewed.where("id > 1700").toDF("key", "other")
    assert bag(join_many_to_many(left, right, "key")) == bag(left.join(right, "key"))
    assert (
        get_max_partition_rows(join_many_to_many(left, right, "key"))
        < get_max_partition_rows(left.join(right, "key")) / 2
    )


def test_join_many_to_many_splits_high_fanout_key_across_partitions(spark):
    left = stage(
        spark.range(600, numPartitions=1).selectExpr("greatest(id, 499) AS key", "id")
    )
    base_settings = {
        HOT_KEY_ROWS: "50000",
        "spark.sql.autoBroadcastJoinThreshold": "10m",
    }
    with scoped_settings(
        spark, base_settings | {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        pairs = join_many_to_many(left, left.toDF("key", "other"), "key")
        assert pairs.distinct().count() == pairs.count() == 500 * 500 + 100
        assert get_max_partition_rows(pairs) < 500 * 500 / 3


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_false_matches"), [("1m", 0), ("4k", 30), ("2k", 19_000)]
)
def test_split_by_keys_preserves_rows_without_shuffle(
    spark, broadcast_bytes, most_false_matches
):
    df = stage(spark.range(20_000).selectExpr("md5(string(id)) AS key", "id"))
    keys = stage(df.where("id < 1000").select("key"))
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        splits = split_by_keys(df, keys)
        matched_ids, unmatched_ids = (column(split, "id") for split in splits)
        assert not any(
            "hashpartitioning(key" in get_physical_plan(split) for split in splits
        )
    assert sorted(matched_ids + unmatched_ids) == list(range(20_000))
    assert (
        matched_ids[:1000] == list(range(1000))
        and len(matched_ids) <= 1000 + most_false_matches
    )


@pytest.mark.parametrize("broadcast_bytes", ["2k", "-1"])
@pytest.mark.parametrize("strays", [[], [7, 19_999]])
def test_predicate_hint_prunes_rows_without_false_negatives(
    spark, broadcast_bytes, strays
):
    df = stage(spark.range(20_000).selectExpr("md5(string(id)) AS key", "id"))
    hint = F.expr("nullif(id, 7) BETWEEN 1000 AND 3999")
    keys = stage(df.where(hint | F.col("id").isin(strays)).select("key"))
    with scoped_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        matched_ids, unmatched_ids = (
            column(split, "id") for split in split_by_keys(df, keys, hint)
        )
    assert sorted(matched_ids + unmatched_ids) == list(range(20_000))
    assert set(matched_ids) >= {*range(1000, 4000), *strays}
    assert len(matched_ids) < 3050 or (strays and broadcast_bytes == "-1")


def test_bloom_filter_falls_back_to_join_when_too_large_to_broadcast(skewed):
    bloom = BloomFilter(skewed.where("key IN ('hot', 'cold1')").select("key"))
    matched_df = bloom.flag(skewed, "passes").where("passes")
    assert not bloom.can_be_broadcast and set(column(matched_df, "key")) == {
        "hot",
        "cold1",
    }


@pytest.mark.parametrize("count", [0, 3, 1001])
def test_top_k_per_group(spark, count):
    df = spark.range(3300, numPartitions=7).selectExpr(
        "least(id % 3, 1) AS key", "-id AS rank"
    )
    expected = [
        (key, rank, position)
        for key in (0, 1)
        for position, rank in enumerate(
            sorted(-n for n in range(3300) if min(n % 3, 1) == key), 1
        )
        if position <= count
    ]
    assert (
        sorted(ordering.top_k_per_group(df, ["key"], ["rank"], count).collect())
        == expected
    )


def test_running_total_splits_hot_key_across_partitions(skewed):
    totals = ordering.add_running_total(
        skewed.dropna(), ["key"], ["id"], F.col("id"), "total"
    )
    groups = defaultdict(list)
    for number in filter(key_of, range(1800)):
        groups[key_of(number)].append(number)
    expected = {
        id: total for ids in groups.values() for id, total in zip(ids, accumulate(ids))
    }
    assert collect_as_dict(totals, "id", "total") == expected
    assert get_max_partition_rows(totals.where("total >= 0")) < len(groups["hot"])


@pytest.mark.parametrize("count", [0, 1, 2, 226, 1799, 1800, 10**12])
def test_top_k_by_key(skewed, count):
    assert column(ordering.top_k_by_key(skewed, "id", count), "id") == list(
        range(min(count, 1800))
    )


def test_large_batch_cutoff_is_narrowed_to_single_task_range(spark, skewed):
    with scoped_settings(spark, {HOT_KEY_ROWS: "20"}):
        keys, position = ordering._slice_with(skewed.select("id"), "id", 1234)
    assert keys.count() <= 20 and column(keys, "id")[position - 1] == 1233


def test_small_batch_of_large_table_uses_partial_top_k_before_shuffle(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(ordering, "_scan_tasks", lambda df: 10**6)
    monkeypatch.delattr(ordering, "_slice_with")
    with scoped_settings(spark, {HOT_KEY_ROWS: "50000"}):
        assert column(ordering.top_k_by_key(skewed, "id", 10), "id") == list(range(10))
    assert "10, Partial" in get_physical_plan(
        ordering._partial_top_k(stage(skewed), [], ["id"], 10)
    )


def test_small_key_set_is_pushed_down_to_scan(spark):
    df = stage(
        spark.range(20_000).selectExpr("nullif(md5(string(id)), md5('9')) AS key", "id")
    )
    keys = stage(df.where("id IN (7, 8, 9)").select("key"))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        matched_df, unmatched_df = split_by_keys(df, keys)
        correct_hint_df, wrong_hint_df = (
            split_by_keys(df, keys.dropna(), F.col("id") < end)[0] for end in (10, 8)
        )
    assert "PushedFilters: [In(key" in get_physical_plan(matched_df)
    assert "< 10" in get_physical_plan(correct_hint_df) and column(
        wrong_hint_df, "id"
    ) == [7, 8]
    assert column(matched_df, "id") == [7, 8] and unmatched_df.count() == 19_998


def test_forward_fill_crosses_all_null_partitions(skewed):
    non_null_ids = (5, 6, 1500)
    value = F.when(F.col("id").isin(*non_null_ids), F.col("id"))
    expected = {
        n: max((row_id for row_id in non_null_ids if row_id < n), default=None)
        for n in range(1800)
    }
    assert (
        collect_as_dict(
            ordering.forward_fill(skewed, ["id"], value, "last"), "id", "last"
        )
        == expected
    )


def compute_shortest_distances(neighbours, start_nodes):
    distances = dict.fromkeys(start_nodes, 0)
    frontier = list(start_nodes)
    for node in frontier:
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            frontier.append(neighbour)
    return distances


def test_connected_components_of_chain_star_and_random_graphs(spark):
    randrange = random.Random(0).randrange
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(150)]
    edges += [("hub", f"spoke{n}") for n in range(100)] + [
        ("self", "self"),
        ("", "é"),
    ] * 2
    edges += [(f"node{randrange(120)}", f"node{randrange(120)}") for _ in range(70)]
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    nodes_by_component = defaultdict(list)
    components = graphs.connected_components(table(spark, "a string, b string", edges))
    for node, component in components.collect():
        nodes_by_component[component].append(node)
    expected = {
        frozenset(compute_shortest_distances(neighbours, [node])) for node in neighbours
    }
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, expected)
    )
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize(("length", "rows_per_task"), [(400, 10_000), (11, 1)])
def test_hop_distances_on_single_task_and_distributed_chains(
    spark, length, rows_per_task
):
    members = [
        (f"{n + end}", f"{n}", n + end == 0) for n in range(length) for end in (0, 1)
    ]
    members += [
        ("10", "side", False),
        ("branch", "side", False),
        ("alone", "other", False),
    ]
    with scoped_settings(spark, {HOT_KEY_ROWS: str(rows_per_task)}):
        hops = compute_hop_distances(
            table(spark, "node string, link string, is_start boolean", members)
        )
    expected = [(f"{n}", n) for n in range(1, length + 1)] + [("branch", 11)]
    assert sorted(hops.collect()) == sorted(expected)


def test_long_distributed_chain_needs_far_fewer_passes_than_hops(spark, monkeypatch):
    randrange = random.Random(1).randrange
    links = [(n, n + 1) for n in range(1500)] + [
        (n, n + 4, -n) for n in range(1, 1400, 50)
    ]
    links += [(start := randrange(1400), start + randrange(2, 30)) for _ in range(20)]
    neighbours = defaultdict(set)
    for link in links:
        for node in link:
            neighbours[node].update(link)
    expected = {
        f"{node}": hops
        for node, hops in compute_shortest_distances(neighbours, [0, 400]).items()
        if hops
    }
    members = [
        (f"{node}", f"{link}", node in (0, 400)) for link in links for node in link
    ]

    writes, original_write = [], scratch._write
    monkeypatch.setattr(
        scratch, "_write", lambda *args: writes.append(1) or original_write(*args)
    )
    base_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.shuffle.partitions": "2",
    }
    with scoped_settings(spark, base_settings | {HOT_KEY_ROWS: "1000"}):
        hops = compute_hop_distances(
            table(spark, "node string, link string, is_start boolean", members)
        )
    assert sorted(hops.collect()) == sorted(expected.items())
    assert len(writes) < max(expected.values()) / 10


def test_resolve_chains_handles_cycles_and_merges(spark):
    targets = {n: n + 1 for n in range(32)}
    targets |= {100 + n: 100 + (n + 1) % 8 for n in range(8)}
    targets |= {200 + n: 201 + n for n in range(16)}
    targets |= {216: 103, 300: 300} | dict.fromkeys(range(400, 430), 20)

    def traverse(node):
        visited = [node]
        while visited[-1] in targets and len(visited) <= len(targets):
            visited.append(targets[visited[-1]])
        return visited

    paths = {node: traverse(node) for node in targets}
    expected = set()
    for node, visited in paths.items():
        terminates = visited[-1] not in targets
        in_cycle = node in visited[1:]
        height = (
            None
            if in_cycle
            else max(path.index(node) for path in paths.values() if node in path)
        )
        end_node, hops = (visited[-1], len(visited) - 1) if terminates else (None, None)
        expected.add((node, end_node, hops, in_cycle, height))
    chains = graphs.resolve_chains(
        table(spark, "node int, target int", targets.items())
    )
    assert {tuple(row) for row in chains.collect()} == expected


def test_graph_algorithms_handle_empty_input(spark):
    assert graphs.connected_components(table(spark, "a string, b string", [])).isEmpty()
    assert graphs.resolve_chains(table(spark, "node int, target int", [])).isEmpty()
    empty_df = table(spark, "node string, link string, is_start boolean", [])
    assert compute_hop_distances(empty_df).isEmpty()


def test_shared_content_is_counted_across_owner_blocks(spark, messy_dir):
    pairs = shared_content_pairs(
        read_table(spark, messy_dir, "asset"), owners_per_block=2
    )
    assert bag(pairs) == bag(run_sql(messy_dir, SHARED_CONTENT_PAIRS))
