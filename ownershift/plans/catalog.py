"""Ingest a catalog: validate it and store the baseline version for migrations."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ownershift.distributed.skew import lookup_join
from ownershift.operators.catalog_checks import (
    find_integrity_violations,
    check_columns,
    check_rows,
)
from ownershift.schemas import CATALOG_TABLES, LEDGER_TABLES, SCHEMAS
from ownershift.session import run_concurrently
from ownershift.sources.tables import scan, table_path, merge_stored_schema
from ownershift.sources.workspace import DraftVersion, Workspace


def write_clustered_by_owner(
    draft: DraftVersion, asset: DataFrame, asset_file: DataFrame
) -> None:
    """Write ``asset`` and ``asset_file`` sorted by owner and asset id.

    A batch is a range in that sort order, so planning reads only the source account's data files
    and applying rewrites only the batch's data files. A large account spans multiple files.
    """
    owners = asset.selectExpr("id AS assetId", "ownerId AS _owner")
    files_with_owner = lookup_join(asset_file, owners, "assetId", spread_by=["id"])
    draft.replace_all(
        asset=asset.orderBy("ownerId", "id"),
        asset_file=files_with_owner.orderBy("_owner", "assetId", "id").select(
            asset_file.columns
        ),
    )


def _read_validated(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = table_path(data_dir, name)
    declared_schema = SCHEMAS[name]
    stored_schema = spark.read.parquet(path).schema
    check_columns(name, stored_schema, declared_schema)
    df = scan(spark, merge_stored_schema(declared_schema, stored_schema), [path])
    check_rows(name, df, declared_schema)
    return df


def load_catalog(workspace: Workspace, data_dir: str) -> DataFrame:
    """Load the catalog in ``data_dir`` as one version and return its ``catalog_finding`` table.

    A missing column, type mismatch, duplicate id or null in a required column fails the load.
    Integrity findings do not: every row is stored unchanged, including any undeclared columns.
    """
    spark = workspace.spark
    read_tasks = (
        partial(_read_validated, spark, data_dir, name) for name in CATALOG_TABLES
    )
    app_user, asset, asset_file = run_concurrently(spark, *read_tasks)
    with workspace.change() as draft:
        run_concurrently(
            spark,
            lambda: draft.replace("app_user", app_user),
            lambda: write_clustered_by_owner(draft, asset, asset_file),
            lambda: draft.replace(
                "catalog_finding",
                find_integrity_violations(app_user, asset, asset_file),
            ),
        )
    return workspace.read("catalog_finding")


def compact(workspace: Workspace) -> None:
    """Compact the small files left by repeated batches and recluster the catalog by owner."""
    with workspace.change() as draft:
        write_clustered_by_owner(draft, draft.read("asset"), draft.read("asset_file"))
        draft.replace_all(
            **{name: draft.read(name).hint("rebalance") for name in LEDGER_TABLES}
        )
