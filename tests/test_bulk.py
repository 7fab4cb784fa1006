"""Test that processing requests in bulk matches processing them one at a time."""

from collections import Counter, defaultdict

import pytest

from ownershift import Workspace
from ownershift.operators.bulk import BulkRequests, select_batch_ids, summarize_requests
from ownershift.operators.manifest import get_catalog_paths
from ownershift.plans import bulk as jobs
from ownershift.plans.file_moves import move_listed_files
from ownershift.queries import requests as queries
from ownershift.schemas import CATALOG_TABLES
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table, read_tables
from tests.brute_force import PATH_TREES, Catalog, transfer_asset, is_eligible, rewrite
from tests.small_catalog import ALICE, BOB, CAROL, TABLES
from tests.support import (
    bag,
    read_exported_text,
    create_media_files,
    create_df,
    collect_as_dict,
    get_physical_plan,
    collect_rows,
    read_stored_rows,
    read_tree_contents,
    write_tables,
)


@pytest.fixture
def catalog(data_dir):
    return Catalog(data_dir)


@pytest.fixture
def workspaces(monkeypatch):
    """Capture the workspaces created by queries so tests can inspect all their output."""
    created, original_new = [], Workspace.new
    monkeypatch.setattr(
        Workspace,
        "new",
        lambda spark: created.append(original_new(spark)) or created[-1],
    )
    return created


def get_rejected_request_ids(selection):
    return {
        request["request_id"]
        for request, _, existing, incoming in selection
        if existing or incoming
    }


def expected_overview(catalog):
    for request in catalog.standing:
        matching_assets = catalog.matching(request)
        is_valid = matching_assets is not None
        yield {
            name: request[name] for name in ("request_id", "src_user", "dest_user")
        } | {
            "filter_valid": is_valid,
            "num_assets": len(matching_assets) if is_valid else None,
            "eligible_assets": (
                sum(map(is_eligible, matching_assets)) if is_valid else None
            ),
        }


def expected_rejections(catalog):
    causes = {}
    for request in catalog.standing:
        if catalog.matching(request) is None:
            causes[request["request_id"]] = "invalid_filter"
        elif (request["batch_size"] or 0) < 0:
            causes[request["request_id"]] = "invalid_batch"
    return causes


def test_overview(spark, data_dir, catalog):
    assert bag(queries.bulk_overview(spark, data_dir)) == bag(
        list(expected_overview(catalog))
    )


def test_overview_with_multiple_filter_passes(spark, messy_dir):
    queue_df, user_df, asset_df = read_tables(
        spark, messy_dir, "migration_request", "app_user", "asset"
    )
    requests = BulkRequests.from_queue(queue_df, user_df, asset_df, filters_per_pass=3)
    assert len(requests.filter_groups) > 1
    assert bag(summarize_requests(requests, asset_df)) == bag(
        list(expected_overview(Catalog(messy_dir)))
    )


def test_plan(spark, data_dir, catalog, workspaces):
    expected = []
    for request, asset, *_ in catalog.select(catalog.standing):
        migrated_asset = transfer_asset(asset, request)
        expected.append(
            {
                "asset_id": asset["id"],
                "request_id": request["request_id"],
                "old_owner_id": asset["ownerId"],
                "new_owner_id": migrated_asset["ownerId"],
                "new_original_path": migrated_asset["originalPath"],
                "new_encoded_video_path": migrated_asset["encodedVideoPath"],
                "new_sidecar_path": migrated_asset["sidecarPath"],
            }
        )
    assert expected and bag(queries.bulk_plan(spark, data_dir)) == bag(expected)
    quarantined_df = workspaces[0].read("quarantined_request")
    assert collect_as_dict(
        quarantined_df, "request_id", "cause"
    ) == expected_rejections(catalog)


def test_duplicate_check(spark, data_dir, catalog):
    expected = [
        {
            "asset_id": asset["id"],
            "request_id": request["request_id"],
            "dest_id": request["dest"]["id"],
        }
        | {"held": existing, "incoming": incoming}
        for request, asset, existing, incoming in catalog.select(catalog.standing)
        if existing or incoming
    ]
    assert expected and bag(queries.bulk_duplicate_check(spark, data_dir)) == bag(
        expected
    )


def test_migrate(spark, data_dir, catalog, workspaces):
    selection = catalog.select(catalog.standing)
    rejections = expected_rejections(catalog)
    rejected_ids = get_rejected_request_ids(selection)
    accepted = [
        (r, asset) for r, asset, *_ in selection if r["request_id"] not in rejected_ids
    ]
    assert accepted and rejected_ids
    request_id_by_asset = {
        asset["id"]: request["request_id"] for request, asset in accepted
    }
    catalog.apply(accepted)
    expected = [
        {name: asset[name] for name in ("id", "ownerId", *PATH_TREES)}
        | {"request_id": request_id_by_asset.get(asset_id)}
        for asset_id, asset in catalog.assets.items()
    ]
    assert bag(queries.bulk_migrate(spark, data_dir)) == bag(expected)

    latest_version = workspaces[0].latest()
    assert bag(latest_version.read("asset")) == bag(list(catalog.assets.values()))
    assert bag(latest_version.read("asset_file")) == bag(catalog.files)
    causes = collect_as_dict(
        latest_version.read("quarantined_request"), "request_id", "cause"
    )
    assert causes == rejections | dict.fromkeys(rejected_ids, "duplicate")
    script = read_exported_text(latest_version.export_path("move_script"))
    assert (
        script.count("mkdir -p ")
        == latest_version.read("bulk_move").count()
        >= len(accepted)
    )


def test_owner_balance(spark, data_dir, catalog):
    selection = catalog.select(catalog.standing)
    rejected_ids = get_rejected_request_ids(selection)
    counts_by_owner = defaultdict(
        Counter, {user["id"]: Counter() for user in catalog.users.values()}
    )
    for asset in catalog.assets.values():
        counts_by_owner[asset["ownerId"]].update(before=1, after=1)
    for request, *_ in selection:
        if request["request_id"] in rejected_ids:
            counts_by_owner[request["src"]["id"]].update(refused=1)
        else:
            counts_by_owner[request["src"]["id"]].update(given=1, after=-1)
            counts_by_owner[request["dest"]["id"]].update(received=1, after=1)
    metrics = ("before", "given", "received", "refused", "after")
    expected = [
        {"owner_id": owner_id}
        | {f"assets_{metric}": counts[metric] for metric in metrics}
        for owner_id, counts in counts_by_owner.items()
    ]
    assert bag(queries.bulk_owner_balance(spark, data_dir)) == bag(expected)


def test_move_volume(spark, data_dir, catalog):
    size_by_path = defaultdict(int)
    moves = defaultdict(list)
    for file in read_stored_rows(data_dir, "media_file"):
        size_by_path[file["path"]] = max(
            size_by_path[file["path"]], file["size_bytes"] or 0
        )
    for request, asset, *_ in catalog.select(catalog.standing):
        asset_paths = zip(
            ("original", "encoded", "sidecar"),
            map(asset.get, PATH_TREES),
            PATH_TREES.values(),
        )
        derived_paths = [
            ("thumb", f["path"], ["thumbs"])
            for f in catalog.files
            if f["assetId"] == asset["id"]
        ]
        for kind, path, trees in (*asset_paths, *derived_paths):
            if rewrite(path, request, trees) != path:
                moves[request["dest"]["id"], kind].append(path)
    expected = []
    for (dest_id, kind), paths in moves.items():
        file_sizes = [size_by_path[path] for path in set(paths) if path in size_by_path]
        totals = {
            "moves": len(paths),
            "files": len(file_sizes),
            "total_bytes": sum(file_sizes),
        }
        expected.append({"dest_id": dest_id, "kind": kind} | totals)
    assert bag(queries.bulk_move_volume(spark, data_dir)) == bag(expected)


def test_migrate_in_waves(spark, data_dir, catalog, workspaces):
    original_owners = {
        asset_id: asset["ownerId"] for asset_id, asset in catalog.assets.items()
    }
    transfer_counts = Counter()
    unscheduled_ids = {request["request_id"] for request in catalog.standing}
    for wave in catalog.waves():
        accepted = [
            (r, asset)
            for r, asset, existing, incoming in catalog.select(wave)
            if not existing + incoming
        ]
        catalog.apply(accepted)
        transfer_counts.update(asset["id"] for _, asset in accepted)
        unscheduled_ids -= {request["request_id"] for request in wave}
    assert max(transfer_counts.values()) > 1
    expected = [
        {
            name: catalog.assets[asset_id][name]
            for name in ("id", "ownerId", *PATH_TREES)
        }
        | {"first_owner_id": original_owners[asset_id], "transfers": count}
        for asset_id, count in transfer_counts.items()
    ]
    assert bag(queries.migrate_in_waves(spark, data_dir)) == bag(expected)

    latest_version = workspaces[0].latest()
    assert bag(latest_version.read("asset")) == bag(list(catalog.assets.values()))
    assert bag(latest_version.read("asset_file")) == bag(catalog.files)
    causes = collect_as_dict(
        latest_version.read("quarantined_request"), "request_id", "cause"
    )
    assert {
        request_id for request_id, cause in causes.items() if cause == "ring"
    } == unscheduled_ids

    old_paths, new_paths = (
        {
            (row["kind"], row["row_id"]): row["path"]
            for row in collect_rows(get_catalog_paths(*tables))
        }
        for tables in (
            read_tables(spark, data_dir, "asset", "asset_file"),
            (latest_version.read("asset"), latest_version.read("asset_file")),
        )
    )
    moves = {tuple(row[:4]) for row in latest_version.read("bulk_move").collect()}
    assert moves == {
        (*key, path, new_paths[key])
        for key, path in old_paths.items()
        if new_paths[key] != path
    }


@pytest.mark.parametrize("job", [jobs.migrate_all, jobs.migrate_in_waves])
def test_empty_queue_leaves_assets_unchanged(spark, small_dir, job):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    job(workspace, create_df(spark, "migration_request", []))
    assert bag(workspace.read("asset")) == bag(read_table(spark, small_dir, "asset"))


def test_overwritten_move_list_can_run_from_earlier_version(
    spark, small_dir, tmp_path, caplog
):
    workspace = Workspace.over(spark, small_dir, CATALOG_TABLES)
    queue_df = create_df(
        spark,
        "migration_request",
        [{"src_user": ALICE, "dest_user": BOB, "op": "plan"}],
    )
    for _ in range(2):
        jobs.migrate_all(workspace, queue_df)
    assert "bulk_move of version 2 was not carried out" in caplog.text
    media_dir = create_media_files(tmp_path, ["/data/upload/A/1.heic"])
    move_listed_files(workspace, "bulk_move", media_dir, version=2)
    assert list(read_tree_contents(media_dir)) == ["/data/upload/B/1.heic"]


@pytest.mark.parametrize(
    "query",
    [
        queries.bulk_overview,
        queries.bulk_plan,
        queries.bulk_duplicate_check,
        queries.bulk_migrate,
        queries.bulk_owner_balance,
        queries.bulk_move_volume,
        queries.migrate_in_waves,
    ],
)
def test_filters_support_sql_functions_and_isolate_failures(spark, tmp_path, query):
    def run_query(dir_name, alice_filter, carol_filter):
        dest_user = CAROL if query is queries.bulk_duplicate_check else BOB
        requests = [
            {
                "request_id": 1,
                "src_user": ALICE,
                "dest_user": dest_user,
                "asset_filter": alice_filter,
            },
            {
                "request_id": 2,
                "src_user": CAROL,
                "dest_user": BOB,
                "asset_filter": carol_filter,
            },
        ]
        extra_tables = {
            "migration_request": [request | {"op": "plan"} for request in requests],
            "media_file": [],
        }
        return bag(
            query(spark, write_tables(tmp_path / dir_name, TABLES | extra_tables))
        )

    date_filter = """CAST("createdAt" AS date) = '2025-09-01'"""
    failing_filter = (
        'lower("originalFileName") > 5 OR 100 / (length("originalFileName") - 1) > 1'
    )
    expected = run_query("plain", "1=1", "1=0")
    assert expected and run_query("tricky", date_filter, failing_filter) == expected


def test_small_batch_limits_apply_before_shuffle(spark):
    batch_size_expr = "array(2, 17, 1001)[int(id % 3)] AS batch_size"
    ids_df = select_batch_ids(
        stage(spark.range(6000).selectExpr("id % 3 AS ownerId", "id", batch_size_expr))
    )
    assert get_physical_plan(ids_df).count(", Partial\n") == 2
    expected = [0, 3, *range(1, 51, 3), *range(2, 3003, 3)]
    assert sorted(row.id for row in ids_df.collect()) == sorted(expected)
