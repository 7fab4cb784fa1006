"""Check that the physical plans scale to very large tables."""

import re

import pytest

from ownershift import MigrationJob, Workspace, load_catalog
from ownershift.operators.accounts import resolve_users
from ownershift.operators.apply import apply_assets
from ownershift.operators.planning import plan_assets
from ownershift.operators.selection import select_assets
from ownershift.queries import examples
from ownershift.schemas import CATALOG_TABLES, WORK_TABLES
from ownershift.session import scoped_settings
from ownershift.sources.tables import read_table, read_tables
from tests.support import bag, get_physical_plan


@pytest.fixture
def handover(spark, sample_dir):
    return resolve_users(
        read_table(spark, sample_dir, "app_user"), examples.WHOLE_ACCOUNT
    )


def test_planning_uses_one_scan_with_column_pruning_and_pushdown(
    spark, sample_dir, handover
):
    selected = select_assets(
        read_table(spark, sample_dir, "asset"), handover.src, examples.RECENT
    )
    with scoped_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(plan_assets(selected, handover))
    pushed_filters = re.search(r"PushedFilters: \[(.*?)\]", plan)[1]
    for predicate in (
        "EqualTo(ownerId",
        "StartsWith(originalPath",
        "GreaterThanOrEqual(createdAt",
    ):
        assert predicate in pushed_filters
    assert len(re.search(r"ReadSchema: struct<(.*?)>", plan)[1].split(",")) == 7
    assert not re.search("Exchange|Python|Arrow", plan)


def test_small_ledger_is_applied_in_one_scan_without_shuffle(
    spark, sample_dir, handover
):
    tables = read_tables(spark, sample_dir, "asset", "asset_ledger")
    plan = get_physical_plan(apply_assets(*tables, handover))
    assert "hashpartitioning" not in plan and plan.count("FileScan") == 2


def test_large_ledger_is_not_broadcast(spark, sample_dir, handover, as_if_huge):
    tables = read_tables(spark, sample_dir, "asset", "asset_ledger")
    assert "Broadcast" not in get_physical_plan(apply_assets(*tables, handover))


def test_batch_rewrites_few_files_of_loaded_catalog(spark, sample_dir):
    workspace = Workspace.new(spark)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_catalog(workspace, sample_dir)
    job = MigrationJob(workspace, examples.FIRST_TEN_RECENT)
    job.plan()
    job.apply()
    for name in ("asset", "asset_file"):
        original_files = set(workspace.version(1).read(name).inputFiles())
        assert len(original_files) == 8 and len(
            original_files - set(workspace.read(name).inputFiles())
        ) in (1, 2)


def test_large_stale_plan_applies_regardless_of_file_layout(
    spark, messy_dir, as_if_huge
):
    loaded, attached = (
        Workspace.over(spark, messy_dir, (*CATALOG_TABLES, *WORK_TABLES))
        for _ in range(2)
    )
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_catalog(loaded, messy_dir)
    for workspace in (loaded, attached):
        MigrationJob.from_saved(workspace).apply()
        whole_account_job = MigrationJob(workspace, examples.WHOLE_ACCOUNT)
        whole_account_job.plan()
        whole_account_job.apply()
    for name in ("asset", "asset_file"):
        assert (
            bag(loaded.read(name))
            == bag(attached.read(name))
            != bag(attached.read(name, 1))
        )
