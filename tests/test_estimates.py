"""Estimates stay within their error bounds, measured against exact results."""

import math
import random
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from ownershift import InvalidTable, Workspace
from ownershift.operators import duration_model, estimates
from ownershift.operators.ledger import filter_pending
from ownershift.operators.manifest import get_ledger_moves, move_manifest
from ownershift.plans.durations import load_duration_model, train_duration_model
from ownershift.queries import estimates as queries
from ownershift.schemas import LEDGER_TABLES
from ownershift.sources.tables import read_table, read_tables
from tests.brute_force import Catalog, is_eligible
from tests.support import bag, column, create_df, collect_rows, read_stored_rows


def check_boundaries(boundaries, ids_by_owner):
    ids_by_large_owner = {
        owner: sorted(ids) for owner, ids in ids_by_owner.items() if len(ids) >= 20
    }
    rows = sorted(boundaries.collect())
    assert ids_by_large_owner and [row[:2] for row in rows] == [
        (o, index) for o in sorted(ids_by_large_owner) for index in range(1, 8)
    ]
    assert rows == sorted(rows, key=lambda row: (row.owner_id, row.boundary_id))
    for owner, index, boundary, total in rows:
        assert total == len(ids_by_large_owner[owner])
        assert (
            abs(bisect_right(ids_by_large_owner[owner], boundary) - index * total / 8)
            <= 0.01 * total + 1
        )


def test_batch_boundaries(spark, data_dir):
    ids_by_owner = defaultdict(list)
    for asset in filter(is_eligible, read_stored_rows(data_dir, "asset")):
        ids_by_owner[asset["ownerId"]].append(asset["id"])
    check_boundaries(queries.approx_batch_boundaries(spark, data_dir), ids_by_owner)


def test_batch_boundaries_for_large_owner_with_common_id_prefix(spark):
    prefix = "00000000-0000-7000-8000-"
    asset = spark.range(1_200_000).selectExpr(
        f"concat('{prefix}', id) AS id",
        "'A' AS ownerId",
        "false AS isExternal",
        "'/data/' AS originalPath",
    )
    check_boundaries(
        estimates.batch_boundaries(asset),
        {"A": [f"{prefix}{n}" for n in range(1_200_000)]},
    )


def test_duplicate_screen(spark, data_dir):
    catalog = Catalog(data_dir)
    destinations = {
        request["src"]["id"]: request["dest"]["id"] for request in catalog.standing
    }
    owner_checksums = {
        (asset["ownerId"], asset["checksum"]) for asset in catalog.assets.values()
    }
    expected = {
        (id, dest_id): (dest_id, asset["checksum"]) in owner_checksums
        for id, asset in catalog.assets.items()
        if is_eligible(asset) and (dest_id := destinations.get(asset["ownerId"]))
    }
    rows = queries.approx_duplicate_screen(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(expected)
    confusion_matrix = Counter((expected[row[:2]], row.maybe_held) for row in rows)
    assert confusion_matrix[True, True] == sum(expected.values()) > 0
    assert (
        confusion_matrix[False, False]
        >= 0.99 * (len(expected) - confusion_matrix[True, True]) - 3
    )


def test_duplicate_screen_has_low_false_positive_rate_at_scale(spark):
    asset = spark.range(200_000).selectExpr(
        "string(id) AS id",
        "IF(id < 100000, 'A', 'B') AS ownerId",
        "binary(string(IF(id < 100000, id, id - 1000))) AS checksum",
        "false AS isExternal",
        "'/data/' AS originalPath",
    )
    requests = spark.sql("SELECT 'A' AS src_id, 'B' AS dest_id")
    screened_df = estimates.screen_duplicates(asset, requests)
    flagged_ids = set(map(int, column(screened_df.where("maybe_held"), "asset_id")))
    assert (
        flagged_ids >= set(range(99_000, 100_000))
        and len(flagged_ids) - 1000 < 0.002 * 99_000
    )


def test_file_size_quantiles(spark, data_dir):
    max_size_by_path = defaultdict(int)
    sizes_by_subtree = defaultdict(list)
    for file in read_stored_rows(data_dir, "media_file"):
        if file["size_bytes"] is not None:
            max_size_by_path[file["path"]] = max(
                max_size_by_path[file["path"]], file["size_bytes"]
            )
    for path, size in max_size_by_path.items():
        trees = ("upload", "library", "encoded-video", "thumbs")
        subtree = next(
            (tree for tree in trees if path.startswith(f"/data/{tree}/")), "other"
        )
        sizes_by_subtree[subtree].append(size)
    rows = queries.approx_file_size_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (tree, len(sizes)) for tree, sizes in sizes_by_subtree.items()
    )
    for subtree, file_count, *estimated_sizes in rows:
        sorted_sizes = sorted(sizes_by_subtree[subtree])
        tolerance = 0.005 * file_count + 1
        for quantile, size in zip((0.5, 0.9, 0.99), estimated_sizes):
            min_rank = bisect_left(sorted_sizes, size) + 1
            max_rank = bisect_right(sorted_sizes, size)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * file_count
                <= max_rank + tolerance
            )


def test_directory_counts_are_exact_for_small_folders(spark, data_dir):
    paths_by_folder = defaultdict(list)
    for file in read_stored_rows(data_dir, "media_file"):
        paths_by_folder[file["user_dir"]].append(file["path"])
    expected = [
        (
            folder,
            len(paths),
            len(set(paths)),
            len({path.rpartition("/")[0] for path in paths}),
        )
        for folder, paths in paths_by_folder.items()
        if folder is not None
    ]
    assert sorted(queries.approx_directory_counts(spark, data_dir).collect()) == sorted(
        expected
    )


def test_directory_counts_for_large_folder_ignore_duplicates(spark):
    listing = spark.range(300_000).selectExpr(
        "'A' AS user_dir", "concat(id % 50000, '/', id) AS path"
    )
    counts = estimates.directory_counts(listing).first()
    counts_with_duplicates = estimates.directory_counts(
        listing.union(listing).repartition(3)
    ).first()
    assert (
        counts[2:]
        == counts_with_duplicates[2:]
        == pytest.approx((300_000, 50_000), rel=0.03)
    )


def test_review_sample(spark, data_dir):
    ledgers = read_tables(spark, data_dir, *LEDGER_TABLES)
    moves = collect_rows(
        get_ledger_moves(*map(filter_pending, ledgers)).drop("command")
    )
    totals = Counter(move["kind"] for move in moves)
    sample_df = queries.plan_review_sample(spark, data_dir)
    assert bag(sample_df) <= bag(
        [move | {"kind_total": totals[move["kind"]]} for move in moves]
    )
    assert Counter(column(sample_df, "kind")) == {
        kind: min(total, 20) for kind, total in totals.items()
    }
    repartitioned = (ledger.repartition(5) for ledger in ledgers)
    assert bag(estimates.sample_for_review(*repartitioned, size=20, seed=0)) == bag(
        sample_df
    )


def test_review_sample_is_uniform(spark):
    rows = [{"asset_file_id": f"{n:03}", "mv_command_thumb": "mv"} for n in range(400)]
    ledgers = create_df(spark, "asset_ledger", []), create_df(
        spark, "file_ledger", rows
    )
    samples = [
        column(estimates.sample_for_review(*ledgers, 100, seed), "row_id")
        for seed in range(10)
    ]
    quartile_counts = Counter(int(id) // 100 for sample in samples for id in sample)
    assert all(200 < quartile_counts[quartile] < 300 for quartile in range(4))
    assert len(set().union(*samples)) > 350


def test_duration_model_beats_median_baseline_and_can_be_loaded(spark, sample_dir):
    workspace = Workspace.new(spark)
    move_log = read_table(spark, sample_dir, "move_log")
    durations = {
        row["attempt_id"]: row["duration_ms"]
        for row in read_stored_rows(sample_dir, "move_log")
        if row["exit_code"] == 0 and (row["duration_ms"] or 0) > 0
    }
    holdout_rows = train_duration_model(workspace, move_log).collect()
    assert sorted(row.attempt_id for row in holdout_rows) == sorted(
        id for id in durations if id % 5 == 0
    )
    median = statistics.median(duration for id, duration in durations.items() if id % 5)
    model_error = statistics.mean(
        abs(math.log(row.predicted_ms / row.duration_ms)) for row in holdout_rows
    )
    baseline_error = statistics.mean(
        abs(math.log(median / row.duration_ms)) for row in holdout_rows
    )
    assert model_error < 0.4 * baseline_error
    metrics = workspace.latest().notes["duration_model"]
    assert metrics == pytest.approx(
        {"model_error": model_error, "baseline_error": baseline_error}, rel=0.01
    )

    unseen_df = create_df(
        spark,
        "move_log",
        [{"volume": "new", "size_bytes": 2**62}, {"size_bytes": -1}, {}],
    )
    predictions = column(
        duration_model.predict(load_duration_model(workspace), unseen_df),
        "predicted_ms",
    )
    assert len(predictions) == 3 and all(0 < value < math.inf for value in predictions)


@pytest.mark.parametrize("training_rows", [0, 1, 40])
def test_holdout_durations_do_not_leak_into_predictions(spark, training_rows):
    def train_and_predict(holdout_ms):
        randrange = random.Random(0).randrange
        attempts = [(5 * n + 1, randrange(1, 99)) for n in range(training_rows)] + [
            (5, holdout_ms)
        ]
        rows = [
            {
                "attempt_id": id,
                "exit_code": 0,
                "duration_ms": ms,
                "size_bytes": randrange(10**8),
            }
            for id, ms in attempts
        ]
        return column(
            train_duration_model(
                Workspace.new(spark), create_df(spark, "move_log", rows)
            ),
            "predicted_ms",
        )

    (short_prediction,), (long_prediction,) = train_and_predict(1), train_and_predict(
        10**9
    )
    assert 0 < short_prediction == pytest.approx(long_prediction)


def test_forecast_approximates_duration_of_unseen_moves(spark, large_sample_dir):
    move_log = read_table(spark, large_sample_dir, "move_log").distinct()
    holdout_df = move_log.where(
        "attempt_id % 2 = 0 AND exit_code = 0 AND duration_ms > 0"
    )
    moves = holdout_df.selectExpr("'thumb' AS kind", "old_path", "new_path")
    listing = holdout_df.selectExpr("old_path AS path", "size_bytes")
    forecast = duration_model.forecast(
        moves, listing, move_log.where("attempt_id % 2 = 1")
    ).first()
    assert forecast.files == holdout_df.select("old_path").distinct().count()
    assert forecast.expected_ms == pytest.approx(
        sum(column(holdout_df, "duration_ms")), rel=0.25
    )


def test_forecast_covers_all_pending_moves(spark, data_dir):
    listed_paths = {file["path"] for file in read_stored_rows(data_dir, "media_file")}
    pending_moves = {
        (move["kind"], move["old_path"])
        for move in collect_rows(
            move_manifest(*read_tables(spark, data_dir, *LEDGER_TABLES))
        )
        if move["old_path"] in listed_paths
        and move["new_path"] not in (None, move["old_path"])
    }
    forecast = queries.move_time_forecast(spark, data_dir).collect()
    assert {row.kind: row.files for row in forecast} == Counter(
        kind for kind, _ in pending_moves
    )
    assert all(row.expected_ms >= row.files for row in forecast)


def test_forecast_raises_without_move_history(spark):
    moves = spark.sql(
        "SELECT 'thumb' AS kind, '/data/a' AS old_path, '/data/b' AS new_path"
    )
    with pytest.raises(InvalidTable, match="no successful attempt"):
        duration_model.forecast(
            moves, create_df(spark, "media_file", []), create_df(spark, "move_log", [])
        )
