"""Test that workspace changes are atomic and never modify files the workspace did not write."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from ownershift import ConcurrentWrite, InvalidArgument, InvalidTable, Workspace
from ownershift.plans.steps import update_table
from ownershift.session import run_concurrently
from ownershift.sources.scratch import (
    StagedUnion,
    scratch_scope,
    get_checkpoint_dir,
    stage,
)
from tests.support import column, collect_as_dict, get_physical_plan


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "with space é%20"))


def test_work_tables_start_empty_and_other_missing_tables_raise(workspace):
    assert [ledger.count() for ledger in workspace.latest().ledgers()] == [0, 0]
    with pytest.raises(InvalidTable):
        workspace.read("asset")


def test_only_work_tables_are_optional_in_data_dir(spark, small_dir):
    assert (
        Workspace.over(spark, small_dir, ["asset_ledger"])
        .read("asset_ledger")
        .isEmpty()
    )
    with pytest.raises(InvalidTable, match="move_log"):
        Workspace.over(spark, small_dir, ["move_log"])


def test_failed_transaction_is_not_committed(spark, workspace):
    with workspace.change() as draft:
        draft.replace("numbers", spark.range(2))
    with pytest.raises(ZeroDivisionError), workspace.change() as draft:
        draft.append("numbers", spark.range(2, 4))
        draft.notes["seen"] = True
        assert column(draft.read("numbers"), "id") == [0, 1, 2, 3]
        raise ZeroDivisionError
    snapshot = Workspace(spark, workspace.root).latest()
    assert (column(snapshot.read("numbers"), "id"), snapshot.notes) == ([0, 1], {})


def test_second_concurrent_commit_is_rejected(spark, workspace):
    first_draft = workspace.draft()
    second_draft = Workspace(spark, workspace.root).draft()
    first_draft.notes["winner"], second_draft.notes["winner"] = 1, 2
    first_draft.publish()
    with pytest.raises(ConcurrentWrite):
        second_draft.publish()
    assert workspace.latest().notes == {"winner": 1}


def test_earlier_versions_stay_readable(spark, workspace):
    with workspace.change() as draft:
        draft.replace("numbers", spark.range(2))
    with workspace.change() as draft:
        draft.truncate("numbers")
    assert [workspace.version(n).read("numbers").count() for n in (1, 2)] == [2, 0]


def test_repeated_appends_are_compacted(spark, workspace):
    with workspace.change() as draft:
        for i in range(35):
            draft.append("numbers", spark.range(i, i + 1, numPartitions=1))
    numbers_df = workspace.read("numbers")
    assert column(numbers_df, "id") == list(range(35))
    assert len({Path(file).parent for file in numbers_df.inputFiles()}) == 4


def test_compacting_small_appends_does_not_rewrite_large_directory(spark, workspace):
    with workspace.change() as draft:
        large_df = draft.replace(
            "numbers", spark.range(100_000).select(F.xxhash64("id").alias("id"))
        )
        for i in range(33):
            draft.append("numbers", spark.range(i, i + 1, numPartitions=1))
    files = workspace.read("numbers").inputFiles()
    assert (
        set(large_df.inputFiles()) < set(files)
        and len({Path(file).parent for file in files}) == 4
    )
    assert workspace.read("numbers").count() == 100_033


def test_update_rewrites_only_affected_files(spark, workspace):
    def update_and_count_rewritten_files(row_id, value):
        files_before = set(workspace.read("numbers").inputFiles())
        with workspace.change() as draft:
            updates_df = spark.range(row_id, row_id + 1).withColumn(
                "value", F.lit(value).cast("string")
            )
            update_table(draft, "numbers", updates_df)
        return len(files_before - set(workspace.read("numbers").inputFiles()))

    with workspace.change() as draft:
        draft.replace(
            "numbers", spark.range(8, numPartitions=4).withColumn("value", F.lit("old"))
        )
    assert [
        update_and_count_rewritten_files(3, "new"),
        update_and_count_rewritten_files(6, None),
        update_and_count_rewritten_files(99, "new"),
    ] == [1, 1, 0]
    expected = dict.fromkeys(range(8), "old") | {3: "new", 6: None}
    assert workspace.read("numbers").count() == 8
    assert collect_as_dict(workspace.read("numbers"), "id", "value") == expected


def test_stage_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(checkpoint_dir in file for file in stage(spark.range(3)).inputFiles())


def test_scratch_scope_deletes_only_data_staged_in_scope(spark):
    def create_staged_dir():
        return Path(
            stage(spark.range(3)).inputFiles()[0].removeprefix("file://")
        ).parent

    existing_dir = create_staged_dir()
    with scratch_scope():
        scoped_dirs = [create_staged_dir(), *run_concurrently(spark, create_staged_dir)]
        assert all(path.exists() for path in scoped_dirs)
    assert not any(path.exists() for path in scoped_dirs)
    assert existing_dir.exists() and create_staged_dir().exists()


def test_staged_union_reads_all_rows_with_single_file_scan(spark):
    staged_union = StagedUnion(spark, spark.range(0).schema)
    assert staged_union.read().isEmpty()
    for i in range(40):
        staged_union.add(spark.range(i, i + 1, numPartitions=1))
    assert column(staged_union.read(), "id") == list(range(40))
    assert get_physical_plan(staged_union.read()).count("FileScan") == 1


def test_finds_latest_version_after_old_versions_are_deleted(spark, workspace):
    for version in range(1, 20):
        workspace.draft().publish()
        assert Workspace(spark, workspace.root).latest().number == version
    for version in range(1, 19):
        Path(workspace.version_path(version)).unlink()
    assert Workspace(spark, workspace.root).latest().number == 19
    with pytest.raises(InvalidArgument, match="no version 3"):
        workspace.version(3)


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidArgument, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
