"""Test in-database migrations on a SQLite file and on Derby embedded in Spark's JVM (via JDBC)."""

import sqlite3
import uuid

import pytest
from py4j.protocol import Py4JJavaError

from ownershift import (
    ApplyRefused,
    DatabaseMigration,
    JdbcDatabase,
    Migration,
    MigrationJob,
    Workspace,
)
from ownershift.operators.reports import compute_plan_stats
from ownershift.schemas import CATALOG_TABLES, LEDGER_TABLES, SCHEMAS
from ownershift.sources.tables import read_table
from tests.small_catalog import ALICE, CAROL, alice_to_bob
from tests.support import (
    bag,
    column,
    create_media_files,
    create_df,
    collect_as_dict,
    sqlite_catalog,
    read_stored_rows,
    read_tree_contents,
)

TEXT = "VARCHAR(1000)"


def derby_catalog(spark, data_dir, log_file):
    spark._jvm.System.setProperty("derby.stream.error.file", str(log_file))
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    database = JdbcDatabase(spark, url, id_type=TEXT, text_type=TEXT, connections=3)
    for name in CATALOG_TABLES:
        # Spark maps strings to CLOB by default, and Derby cannot compare CLOB columns.
        string_fields = (
            f
            for f in SCHEMAS[name]
            if f.dataType.typeName() == "string" and not f.nullable
        )
        column_types = ", ".join(f"{field.name} {TEXT}" for field in string_fields)
        writer = read_table(spark, data_dir, name).write.option(
            "createTableColumnTypes", column_types
        )
        writer.jdbc(url, database.table(name))
    return database


@pytest.fixture(params=[derby_catalog, sqlite_catalog])
def database(request, spark, small_dir, tmp_path):
    return request.param(spark, small_dir, tmp_path / "database")


def stats(database):
    return tuple(compute_plan_stats(*map(database.read, LEDGER_TABLES)).first())


def is_unchanged(database, data_dir):
    return all(
        bag(database.read(name)) == bag(read_stored_rows(data_dir, name))
        for name in CATALOG_TABLES
    )


def test_edge_case_values_round_trip_through_sqlite(spark, messy_dir, tmp_path):
    assert is_unchanged(
        sqlite_catalog(spark, messy_dir, tmp_path / "database"), messy_dir
    )


def test_batched_migration_matches_parquet_migration(spark, small_dir, database):
    batch_stats = []
    for batch_size in (2, None):
        job = DatabaseMigration(database, alice_to_bob(batch_size))
        job.plan()
        batch_stats.append(stats(database))
        job.apply()
    assert (
        batch_stats == [(0, 2, 0, 2, 6), (2, 3, 2, 1, 12)] and job.moves().count() == 12
    )

    parquet_job = MigrationJob(
        Workspace.over(spark, small_dir, CATALOG_TABLES), alice_to_bob()
    )
    parquet_job.plan()
    parquet_job.apply()
    for name in CATALOG_TABLES:
        assert bag(database.read(name)) == bag(parquet_job.workspace.read(name))


def test_late_arriving_file_migrates_in_next_batch(spark, database):
    job = DatabaseMigration(
        database, alice_to_bob(asset_filter="\"status\" = 'trashed'")
    )
    late_file = {"id": "f9", "assetId": "a5", "path": "/data/thumbs/A/5.webp"}
    for files in ([], [late_file]):
        database.append("asset_file", create_df(spark, "asset_file", files))
        job.plan()
        job.apply()
    assert (
        collect_as_dict(database.read("asset_file"), "id", "path")["f9"]
        == "/data/thumbs/B/5.webp"
    )


def test_failed_second_update_rolls_back_transaction(small_dir, database):
    with database.transaction() as execute:
        if isinstance(database, JdbcDatabase):
            execute("""ALTER TABLE "asset_file" ADD CHECK ("path" NOT LIKE '%/B/%')""")
        else:
            execute(
                """ALTER TABLE "asset_file" ADD guard CHECK ("path" NOT LIKE '%/B/%')"""
            )
    job = DatabaseMigration(database, alice_to_bob())
    job.plan()
    with pytest.raises((Py4JJavaError, sqlite3.IntegrityError)):
        job.apply()
    assert is_unchanged(database, small_dir) and stats(database) == (0, 5, 0, 3, 12)


def test_duplicate_or_changed_arguments_leave_catalog_unchanged(small_dir, database):
    job = DatabaseMigration(database, Migration(ALICE, CAROL))
    job.plan()
    with pytest.raises(ApplyRefused):
        job.apply()
    DatabaseMigration(database, alice_to_bob()).apply()
    assert is_unchanged(database, small_dir) and stats(database) == (0, 0, 0, 0, 0)


def test_moved_files_are_flagged_in_database(database, tmp_path):
    paths = ["/data/library/admin/my pic.jpg", "/data/thumbs/A/1.jpeg"]
    media_dir = create_media_files(tmp_path / "media", paths)
    job = DatabaseMigration(database, alice_to_bob(2))
    job.plan()
    job.apply()
    assert column(job.move_files(media_dir), "status") == ["missing"] * 3 + [
        "moved"
    ] * 2 + ["noop"]
    assert set(read_tree_contents(media_dir)) == {
        "/data/library/B/my pic.jpg",
        "/data/thumbs/B/1.jpeg",
    }
    assert column(job.moves(), "row_id") == ["a1", "a1", "f2"]


def test_upload_deduplicates_rows_from_task_retries(spark, database):
    database.create_if_absent("file_ledger")
    duplicates_df = create_df(spark, "file_ledger", [{"asset_file_id": "f1"}] * 2)
    with database.upload(duplicates_df) as rows_sql, database.transaction() as execute:
        assert execute(f'INSERT INTO "file_ledger" {rows_sql}') == 1
