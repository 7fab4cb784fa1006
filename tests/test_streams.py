"""Check that streaming results match the reference SQL despite batching, reordering or failures."""

import os
import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ownershift import MigrationJob, Workspace
from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.sizes import HOT_KEY_ROWS
from ownershift.queries import streams, streams_sql
from ownershift.session import scoped_settings
from ownershift.sources.tables import read_table_stream, table_path
from ownershift.sources.workspace import DraftVersion
from ownershift.streaming.applying import apply_arriving_rows
from ownershift.streaming.monitoring import track_move_progress
from ownershift.streaming.planning import (
    start_asset_planning_stream,
    start_file_planning_stream,
)
from tests import small_catalog
from tests.small_catalog import alice_to_bob
from tests.support import (
    create_arrow_table,
    bag,
    column,
    collect_rows,
    run_sql,
    read_stored_rows,
    write_tables,
)

STREAM_INPUT_TABLES = {
    "stream_plan_assets": ["asset"],
    "stream_plan_files": ["asset", "asset_file"],
    "stream_apply": ["asset_ledger"],
    "stream_saved_arguments": ["migration_request"],
    "stream_move_progress": ["move_log"],
    "stream_upload_sessions": ["asset"],
}


def append_input_file(data_dir, table, rows):
    """Append a Parquet file to a table, with an mtime a month earlier than the previous file's."""
    table_dir = Path(table_path(str(data_dir), table))
    table_dir.mkdir(exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    temp_file = table_dir / "_unfinished"
    pq.write_table(create_arrow_table(table, rows), temp_file)
    os.utime(temp_file, (temp_file.stat().st_mtime - file_index * 30 * 86400,) * 2)
    temp_file.rename(table_dir / f"{file_index}.parquet")


def append_and_plan_files(job, data_dir, assets, files):
    append_input_file(data_dir, "asset", assets)
    append_input_file(data_dir, "asset_file", files)
    spark = job.workspace.spark
    input_streams = (
        read_table_stream(spark, str(data_dir), table)
        for table in ("asset", "asset_file")
    )
    start_file_planning_stream(job, *input_streams).awaitTermination()


def inject_commit_failure(monkeypatch, published):
    """Fail a stream just before a micro-batch's workspace commit, or just after if ``published``."""
    original_publish = DraftVersion.publish

    def publish_with_failure(draft):
        is_micro_batch = draft.notes != draft.workspace.latest().notes
        if published or not is_micro_batch:
            original_publish(draft)
        if is_micro_batch:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(DraftVersion, "publish", publish_with_failure)


@pytest.mark.parametrize("name", STREAM_INPUT_TABLES)
def test_stream_matches_sql_despite_reordering_and_failures(
    spark, messy_dir, tmp_path, monkeypatch, name
):
    static_tables = {
        table: read_stored_rows(messy_dir, table)
        for table in {"app_user", "asset"} - {*STREAM_INPUT_TABLES[name]}
    }
    data_dir = write_tables(tmp_path / "data", static_tables)
    root = Workspace.over(spark, data_dir, static_tables).root
    for constructor in ("new", "over"):
        monkeypatch.setattr(Workspace, constructor, lambda *_: Workspace(spark, root))
    query = getattr(streams, name)
    backlog = {
        table: read_stored_rows(messy_dir, table) for table in STREAM_INPUT_TABLES[name]
    }
    for rows in backlog.values():
        random.Random(0).shuffle(rows)

    for batch_index, failure_point in enumerate(
        [None, "before the commit", "after the commit"]
    ):
        for table, rows in backlog.items():
            append_input_file(data_dir, table, rows[batch_index::3])
        if failure_point:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                inject_commit_failure(
                    patch, published=failure_point == "after the commit"
                )
                query(spark, data_dir)
        result = query(spark, data_dir)
    assert bag(result) == bag(run_sql(messy_dir, getattr(streams_sql, name.upper())))


def test_only_files_without_matching_asset_are_buffered(spark, small_dir, tmp_path):
    job = MigrationJob(Workspace.over(spark, small_dir, ["app_user"]), alice_to_bob())
    buffered_ids = []
    all_files = [*small_catalog.TABLES["asset_file"], {"id": "f5", "assetId": "never"}]
    for assets, files in (([], all_files), (small_catalog.TABLES["asset"], [])):
        append_and_plan_files(job, tmp_path, assets, files)
        buffered_ids.append(column(job.workspace.read("waiting_file"), "id"))
    assert buffered_ids == [["f1", "f2", "f3", "f4", "f5"], ["f5"]]
    assert column(job.workspace.read("file_ledger"), "asset_file_id") == [
        "f1",
        "f2",
        "f3",
    ]


def test_file_is_not_buffered_if_asset_was_seen_under_another_account(
    spark, small_dir, tmp_path
):
    job = MigrationJob(Workspace.over(spark, small_dir, ["app_user"]), alice_to_bob())
    for assets, files in (
        (small_catalog.TABLES["asset"], []),
        ([], [{"assetId": "a8"}]),
    ):
        append_and_plan_files(job, tmp_path, assets, files)
    assert job.workspace.read("waiting_file").isEmpty()


def test_small_late_batch_scans_only_a_fraction_of_stored_ids(
    spark, small_dir, tmp_path
):
    job = MigrationJob(Workspace.over(spark, small_dir, ["app_user"]), alice_to_bob())
    ids = [str(uuid.uuid5(uuid.NAMESPACE_OID, str(number))) for number in range(4000)]
    many_files_settings = {
        HOT_KEY_ROWS: "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_settings(spark, many_files_settings):
        append_and_plan_files(
            job,
            tmp_path,
            [small_catalog.asset(asset_id, "/data/x") for asset_id in ids],
            [],
        )
        append_and_plan_files(job, tmp_path, [], [{"assetId": ids[7]}])
        late_keys = job.workspace.read("file_ledger").select("asset_id")
        for table, key in (("seen_asset", "assetId"), ("asset_ledger", "asset_id")):
            filtered_df = prefilter_by_keys(
                job.workspace.read(table), late_keys.toDF(key)
            )
            assert [row[key] for row in filtered_df.collect()] == [ids[7]]
            scan = (
                filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
            )
            assert scan.metrics().apply("numOutputRows").value() < len(ids) / 4


def test_new_migration_plans_previously_buffered_files_once(spark, small_dir, tmp_path):
    workspace = Workspace.over(spark, small_dir, ["app_user"])
    old_job, new_job = (
        MigrationJob(workspace, alice_to_bob(None, predicate))
        for predicate in ("1=1", "id = 'a1'")
    )
    append_and_plan_files(old_job, tmp_path, [], small_catalog.TABLES["asset_file"])
    append_and_plan_files(new_job, tmp_path, small_catalog.TABLES["asset"], [])
    assert column(workspace.read("file_ledger"), "asset_file_id") == ["f1", "f2"]


def test_rows_are_deduplicated_within_a_batch(spark, small_dir, tmp_path):
    workspace = Workspace.over(spark, small_dir, ("app_user", "asset"))
    assets, files = (small_catalog.TABLES[name] for name in ("asset", "asset_file"))
    append_and_plan_files(
        MigrationJob(workspace, alice_to_bob()), tmp_path, assets * 2, files * 2
    )
    assert [ledger.count() for ledger in workspace.latest().ledgers()] == [5, 3]

    append_input_file(
        tmp_path, "asset_ledger", collect_rows(workspace.read("asset_ledger")) * 2
    )
    ledger_stream = read_table_stream(spark, str(tmp_path), "asset_ledger")
    apply_arriving_rows(workspace, ledger_stream).awaitTermination()
    assert column(workspace.read("asset"), "ownerId") == list("AABBBBBC")


def test_stream_shares_ledger_with_batch_jobs(spark, small_dir):
    workspace = Workspace.over(spark, small_dir, ("app_user", "asset", "asset_file"))

    def run_planning_stream(migration):
        job = MigrationJob(workspace, migration)
        start_asset_planning_stream(
            job, read_table_stream(spark, small_dir, "asset")
        ).awaitTermination()
        return sorted(
            workspace.read("asset_ledger")
            .select("asset_id", "is_db_migrated")
            .collect()
        )

    batch_job = MigrationJob(workspace, alice_to_bob(1, "id < 'a3'"))
    batch_job.plan()
    batch_job.apply()
    assert run_planning_stream(batch_job.migration) == [("a1", True), ("a2", False)]
    assert run_planning_stream(alice_to_bob(1, "id > 'a3'")) == [
        ("a4", False),
        ("a5", False),
    ]


def test_running_stream_deduplicates_redelivered_attempts(spark, tmp_path):
    workspace = Workspace.new(spark)
    success_counts = []
    append_input_file(tmp_path, "move_log", [])
    move_log = read_table_stream(spark, str(tmp_path), "move_log")
    query = track_move_progress(workspace, move_log, every="100 milliseconds")
    try:
        for attempt_ids in ([1] * 500 + [2], [2, 3, 1]):
            attempts = [
                {"attempt_id": attempt_id, "exit_code": 0} for attempt_id in attempt_ids
            ]
            append_input_file(tmp_path, "move_log", attempts)
            query.processAllAvailable()
            success_counts += column(workspace.read("move_progress"), "succeeded")
    finally:
        query.stop()
    assert success_counts == [2, 3]
