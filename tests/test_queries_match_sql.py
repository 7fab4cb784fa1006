"""Check that each built-in query with a SQL equivalent returns the same rows as that SQL."""

import re
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from ownershift.session import scoped_settings
from tests import messy_catalog
from tests.support import (
    FORCE_SKEW_SETTINGS,
    LARGE_TABLE_SETTINGS,
    bag,
    get_physical_plan,
    run_sql,
    write_tables,
)

MODULES = "migrations planning moves reports requests audits storage repairs streams steps".split()

# Case name -> (data directory fixture, Spark settings that control plan selection).
CASES = {
    "sample": ("sample_dir", {}),
    "sample behind bloom filters": ("sample_dir", LARGE_TABLE_SETTINGS),
    "messy and huge": ("messy_dir", FORCE_SKEW_SETTINGS),
}


def discover_queries_with_sql():
    for module in MODULES:
        queries = vars(import_module(f"ownershift.queries.{module}"))
        for name, statement in vars(
            import_module(f"ownershift.queries.{module}_sql")
        ).items():
            if name.isupper() and name.lower() in queries:
                yield name.lower(), (queries[name.lower()], statement)


QUERIES = dict(discover_queries_with_sql())


@pytest.fixture(scope="module", params=CASES)
def runs(request, spark):
    """Return a future per selected query. Small jobs mostly sit idle, so they run concurrently."""
    fixture_name, settings = CASES[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames and item.callspec.params["runs"] == request.param
    ]

    def run_query_and_sql(query, statement):
        result = query(spark, data_dir)
        return bag(result), bag(run_sql(data_dir, statement)), get_physical_plan(result)

    with scoped_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query_and_sql, *QUERIES[name])
            for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(runs, name):
    actual, expected, plan = runs[name].result()
    assert expected, "an empty result would prove nothing"
    assert actual == expected
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.fixture(scope="module")
def refusing_dir(tmp_path_factory):
    tables = messy_catalog.tables(seed=2, obstacles=True)
    screenshot = {
        "originalFileName": "screenshot",
        "originalPath": "/data/s",
        "checksum": b"both",
    }
    for user in tables["app_user"][:2]:
        tables["asset"].append(
            screenshot | {"id": f"copy of {user['id']}", "ownerId": user["id"]}
        )
    return write_tables(tmp_path_factory.mktemp("refusing"), tables)


@pytest.mark.parametrize(
    "name",
    [
        "migrate_account",
        "migrate_filtered",
        "migrate_in_rounds",
        "apply_assets",
        "apply_restart",
    ],
)
def test_query_matches_reference_sql_when_apply_is_refused(
    spark, refusing_dir, name, caplog
):
    query, statement = QUERIES[name]
    assert bag(query(spark, refusing_dir)) == bag(run_sql(refusing_dir, statement))
    assert "apply refused" in caplog.text
