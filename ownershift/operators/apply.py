"""Merge planned changes into the catalog and compare rows with their current catalog values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys, split_by_keys
from ownershift.distributed.sizes import will_be_broadcast
from ownershift.functions.folders import OwnershipTransfer, Owner
from ownershift.operators.ledger import filter_pending
from ownershift.operators.selection import (
    is_owned_by,
    is_in_owner_folder,
    is_in_owner_folder_under_any_root,
)
from ownershift.schemas import ASSET_PATHS


def update_by_id(
    table: DataFrame,
    changes: DataFrame,
    likely: Column | None = None,
    apart: Column | None = None,
) -> DataFrame:
    """Update rows matched on ``id`` with the values in ``changes``, including nulls.

    Other rows and columns are unchanged, and unmatched changes are ignored. If ``changes`` is too
    large to broadcast, rows that cannot match bypass the shuffle join. As in ``split_by_keys``,
    the ``likely`` hint keeps this possible at any scale and never affects the result.

    At the cost of one extra scan, rows matching ``apart`` go into separate partitions, and thus
    separate files. A later update of those rows then avoids rewriting the rest of the table.
    """
    if will_be_broadcast(changes):
        return _apply_updates(_split_and_union(table, apart), changes)
    candidates, unaffected = split_by_keys(table, changes.select("id"), likely)
    return _apply_updates(candidates, changes).union(
        _split_and_union(unaffected, apart)
    )


def _split_and_union(df: DataFrame, condition: Column | None) -> DataFrame:
    if condition is None:
        return df
    return df.where(condition).union(df.where(~condition.eqNullSafe(True)))


def _apply_updates(table: DataFrame, changes: DataFrame) -> DataFrame:
    update_columns = [name for name in changes.columns if name != "id"]
    joined = table.join(
        changes.select("id", F.struct(*update_columns).alias("_change")), "id", "left"
    )
    change = F.col("_change")
    values = {
        name: F.when(change.isNull(), F.col(name)).otherwise(change[name])
        for name in update_columns
    }
    return joined.withColumns(values).select(*table.columns)


def with_current_values(
    df: DataFrame,
    key: str,
    table: DataFrame,
    *columns: str,
    likely: Column | None = None,
) -> DataFrame:
    """Look up ``key`` in ``table`` by id and add ``columns`` as a ``current`` struct, or null."""
    candidates = prefilter_by_keys(table, df.select(F.col(key).alias("id")), likely)
    current = candidates.select(
        F.col("id").alias(key), F.struct(*columns).alias("current")
    )
    return df.join(current, key, "left")


def asset_changes(ledger_rows: DataFrame, owner: Owner | None = None) -> DataFrame:
    """Build ``asset`` path and owner updates; ``owner``, if given, overrides the ledger's owner."""
    owner_id = F.col("new_owner_id") if owner is None else F.lit(owner.id)
    paths = (F.col(kind.new).alias(kind.column) for kind in ASSET_PATHS)
    return ledger_rows.select(
        F.col("asset_id").alias("id"), owner_id.alias("ownerId"), *paths
    )


def file_changes(ledger_rows: DataFrame) -> DataFrame:
    """Build ``asset_file`` path updates from file ledger rows."""
    return ledger_rows.select(
        F.col("asset_file_id").alias("id"), F.col("new_path").alias("path")
    )


def apply_assets(
    asset: DataFrame,
    asset_ledger: DataFrame,
    handover: OwnershipTransfer,
    source_apart: bool = False,
) -> DataFrame:
    """Apply pending ledger rows to the asset table, overwriting any edits made since planning.

    The new owner is the destination's current id, not the id stored in the ledger. With
    ``source_apart``, the source's rows are partitioned separately, as in ``update_by_id``.
    """
    changes = asset_changes(filter_pending(asset_ledger), handover.dest)
    owned_by_source = is_owned_by(handover.src)
    return update_by_id(
        asset,
        changes,
        likely=owned_by_source,
        apart=owned_by_source if source_apart else None,
    )


def apply_asset_files(
    asset_file: DataFrame,
    file_ledger: DataFrame,
    handover: OwnershipTransfer,
    source_apart: bool = False,
) -> DataFrame:
    """Apply pending ledger rows to the derived file table."""
    changes = file_changes(filter_pending(file_ledger))
    apart = is_in_owner_folder_under_any_root(handover.src) if source_apart else None
    return update_by_id(
        asset_file, changes, likely=is_in_owner_folder(handover.src), apart=apart
    )


def may_change_files(asset_file: DataFrame, file_ledger: DataFrame) -> bool:
    """Return False if every pending derived file is planned once and already has its target path.

    This happens when the files are under a different media root than their originals. The catalog
    is read only if the plan itself contains no path changes.
    """
    pending = filter_pending(file_ledger)
    if not pending.where("NOT old_path <=> new_path").isEmpty():
        return True
    changes = file_changes(pending)
    duplicate_ids = changes.groupBy("id").count().where("count > 1")
    stored_paths = prefilter_by_keys(
        asset_file.selectExpr("id", "path AS stored_path"), changes.select("id")
    )
    mismatched = stored_paths.join(changes, "id").where("NOT path <=> stored_path")
    return not (duplicate_ids.isEmpty() and mismatched.isEmpty())


def diff_table_versions(
    before: DataFrame, after: DataFrame, table_name: str
) -> DataFrame:
    """Compare all columns of two table versions and return one row per changed value."""
    value_columns = [name for name in before.columns if name != "id"]
    equality_exprs = {name: f"old.`{name}` <=> new.`{name}`" for name in value_columns}
    stack_args = ", ".join(
        f"'{name}', string(old.`{name}`), string(new.`{name}`), {equality_exprs[name]}"
        for name in value_columns
    )
    unpivot_expr = f"stack({len(value_columns)}, {stack_args}) AS (column_name, old_value, new_value, is_same)"
    return (
        before.alias("old")
        .join(after.alias("new"), "id")
        .where(f"NOT ({' AND '.join(equality_exprs.values())})")
        .select(
            F.lit(table_name).alias("table_name"),
            F.col("id").alias("row_id"),
            F.expr(unpivot_expr),
        )
        .where(~F.col("is_same"))
        .drop("is_same")
    )
