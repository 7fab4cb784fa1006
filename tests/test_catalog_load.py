"""Test that catalog loads are atomic: all data is stored, or none if schema validation fails."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ownershift import InvalidTable, Workspace, load_catalog, migrate
from ownershift.schemas import CATALOG_TABLES
from ownershift.sources.tables import table_path
from tests import small_catalog
from tests.support import bag, column, read_stored_rows, write_tables


def replace_path_column(table, values):
    return table.drop_columns("path").append_column("path", pa.array(values))


def test_load_preserves_all_rows_and_values(spark, messy_dir):
    workspace = Workspace.new(spark)
    load_catalog(workspace, messy_dir)
    for name in CATALOG_TABLES:
        assert bag(workspace.read(name)) == bag(read_stored_rows(messy_dir, name))


def test_migration_preserves_undeclared_column(spark, tmp_path):
    data_dir = write_tables(tmp_path, small_catalog.TABLES)
    workspace = Workspace.new(spark)
    parquet_path = table_path(data_dir, "asset_file")
    pq.write_table(
        pq.read_table(parquet_path).append_column("width", pa.array([1, 2, 3, 4])),
        parquet_path,
    )
    load_catalog(workspace, data_dir)
    for op in ("plan", "apply"):
        migrate(workspace, small_catalog.alice_to_bob(), op)
    assert column(workspace.read("asset_file").where("path LIKE '%/B/%'"), "width") == [
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda table: table.drop_columns("type"), "lacks the column type"),
        (
            lambda table: replace_path_column(table, [1, 2, 3, 4]),
            "path is bigint, not string",
        ),
        (
            lambda table: replace_path_column(table, ["a", None, "c", "d"]),
            "path is null in the row with id 'f2'",
        ),
        (lambda table: table.take([0, 1, 1]), "2 rows with the id 'f2'"),
    ],
)
def test_invalid_table_aborts_load(spark, tmp_path, damage, message):
    data_dir = write_tables(tmp_path, small_catalog.TABLES)
    workspace = Workspace.new(spark)
    parquet_path = table_path(data_dir, "asset_file")
    pq.write_table(damage(pq.read_table(parquet_path)), parquet_path)
    with pytest.raises(InvalidTable, match=message):
        load_catalog(workspace, data_dir)
    assert workspace.latest().number == 0
