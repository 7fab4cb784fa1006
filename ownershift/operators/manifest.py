"""Unpivot catalog paths and ledger moves into one row per file.

A file is identified by its ``kind`` (original, encoded, sidecar or thumb) and by ``row_id``, the id
of the asset or, for a thumb, of the ``asset_file`` row. Each input is scanned once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.functions.paths import is_present
from ownershift.operators.ledger import filter_applied, filter_pending, filter_unmoved
from ownershift.operators.selection import join_child_paths
from ownershift.schemas import ASSET_PATHS, THUMB, PathKind


def _unpivot_by_kind(
    asset_rows: DataFrame,
    file_rows: DataFrame,
    get_fields: Callable[[PathKind], dict[str, str]],
    shared_columns: tuple[str, ...],
) -> DataFrame:
    """Unpivot both inputs to ``(kind, row_id, *fields, *shared_columns)``.

    ``get_fields`` returns a kind's mapping of output field names to source columns.
    """

    def build_columns(kind: PathKind) -> list[Column]:
        fields = (
            F.col(source).alias(name) for name, source in get_fields(kind).items()
        )
        return [F.lit(kind.name).alias("kind"), F.col("row_id"), *fields]

    asset_entries = F.inline(
        F.array(*(F.struct(*build_columns(kind)) for kind in ASSET_PATHS))
    )
    return asset_rows.select(asset_entries, *shared_columns).union(
        file_rows.select(*build_columns(THUMB), *shared_columns)
    )


def get_catalog_paths(
    asset: DataFrame, asset_file: DataFrame, *shared_columns: str
) -> DataFrame:
    """Return ``(kind, row_id, path, *shared_columns)`` for each non-null, non-empty path."""
    paths = _unpivot_by_kind(
        asset.withColumnRenamed("id", "row_id"),
        asset_file.withColumnRenamed("id", "row_id"),
        lambda kind: {"path": kind.column},
        shared_columns,
    )
    return paths.where(is_present(F.col("path")))


def get_asset_paths(
    assets: DataFrame, asset_file: DataFrame, *columns: str, selective: bool = True
) -> DataFrame:
    """Return the catalog paths of ``assets``, each with ``asset_id`` and that asset's ``columns``.

    See ``join_children`` for ``selective``.
    """
    parents = assets.withColumn("asset_id", F.col("id"))
    files = join_child_paths(asset_file, parents, *columns, selective=selective)
    children = files.withColumnRenamed("assetId", "asset_id")
    return get_catalog_paths(parents, children, "asset_id", *columns)


def get_ledger_moves(
    asset_ledger: DataFrame, file_ledger: DataFrame, *shared_columns: str
) -> DataFrame:
    """Return ``(kind, row_id, old_path, new_path, command, *shared_columns)`` per stored command."""
    return get_path_pairs(asset_ledger, file_ledger, *shared_columns).where(
        F.col("command").isNotNull()
    )


def get_path_pairs(
    asset_ledger: DataFrame, file_ledger: DataFrame, *shared_columns: str
) -> DataFrame:
    """Like ``get_ledger_moves``, but also return path pairs that have no command."""
    return _unpivot_by_kind(
        asset_ledger.withColumn("row_id", F.col("asset_id")),
        file_ledger.withColumn("row_id", F.col("asset_file_id")),
        lambda kind: {
            "old_path": kind.old,
            "new_path": kind.new,
            "command": kind.command,
        },
        shared_columns,
    )


def get_changed_paths(
    asset_ledger: DataFrame, file_ledger: DataFrame, *shared_columns: str
) -> DataFrame:
    """Return ``(kind, row_id, old_path, new_path, *shared_columns)`` per planned path change."""
    pairs = _unpivot_by_kind(
        asset_ledger.withColumn("row_id", F.col("asset_id")),
        file_ledger.withColumn("row_id", F.col("asset_file_id")),
        lambda kind: {"old_path": kind.old, "new_path": kind.new},
        shared_columns,
    )
    return pairs.where(F.col("old_path") != F.col("new_path"))


def pending_changes(asset_ledger: DataFrame, file_ledger: DataFrame) -> DataFrame:
    """Return ``get_changed_paths`` for the rows that the next apply would write."""
    return get_changed_paths(filter_pending(asset_ledger), filter_pending(file_ledger))


def move_manifest(asset_ledger: DataFrame, file_ledger: DataFrame) -> DataFrame:
    """Return the move commands of all rows not marked as moved, whether applied or pending.

    Duplicate commands and no-op moves are kept.
    """
    return get_ledger_moves(
        filter_unmoved(asset_ledger), filter_unmoved(file_ledger), "is_db_migrated"
    )


def get_outstanding_moves(asset_ledger: DataFrame, file_ledger: DataFrame) -> DataFrame:
    """Return moves that are applied to the catalog but whose files may not have moved yet."""
    outstanding = filter_applied(move_manifest(asset_ledger, file_ledger))
    return outstanding.select("kind", "row_id", "old_path", "new_path")
