"""Operations on the work tables: the two ledgers of planned rows and the saved plan arguments."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.arguments import Migration
from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.sizes import is_small
from ownershift.errors import InvalidArgument, InvalidTable

# The state table requires an integer, so the maximum value is the sentinel for "no batch limit".
_NO_LIMIT = 2**31 - 1


def filter_pending(ledger: DataFrame) -> DataFrame:
    """Return rows that have not been applied to the catalog yet."""
    return ledger.where(~F.col("is_db_migrated"))


def filter_applied(ledger: DataFrame) -> DataFrame:
    """Return rows that have been applied to the catalog."""
    return ledger.where(F.col("is_db_migrated"))


def filter_unmoved(ledger: DataFrame) -> DataFrame:
    """Return rows whose files are not marked as moved, whether applied or pending."""
    return ledger.where(~F.col("is_file_moved"))


def mark_migrated(ledger: DataFrame) -> DataFrame:
    """Mark every ledger row as applied, including those whose catalog row was deleted."""
    return ledger.withColumn("is_db_migrated", F.lit(True))


def get_ledger_key(ledger: DataFrame) -> str:
    """Return the key column name of an asset or file ledger."""
    return "asset_file_id" if "asset_file_id" in ledger.columns else "asset_id"


def filter_not_in_ledger(
    df: DataFrame, ledger: DataFrame, key: str = "id"
) -> DataFrame:
    """Return rows whose ``key`` is not in the ledger. Stale ledger rows still count as matches."""
    ledger_keys = ledger.select(F.col(get_ledger_key(ledger)).alias(key))
    if is_small(df):
        ledger_keys = prefilter_by_keys(ledger_keys, df.select(key))
    return df.join(ledger_keys, key, "left_anti")


def insert_if_absent(ledger: DataFrame, planned_rows: DataFrame) -> DataFrame:
    """Append planned rows that are not already in the ledger, which makes planning idempotent."""
    return ledger.unionByName(
        filter_not_in_ledger(planned_rows, ledger, get_ledger_key(ledger))
    )


def union_ledgers(
    asset_rows: DataFrame, file_rows: DataFrame, *columns: str
) -> DataFrame:
    """Union rows from both ledgers as ``(ledger, row_id, *columns)``.

    For asset rows, ``old_path`` and ``new_path`` refer to the original file. Columns missing from
    one ledger are filled with nulls.
    """
    assets = asset_rows.withColumnsRenamed(
        {"old_original_path": "old_path", "new_original_path": "new_path"}
    ).withColumns({"ledger": F.lit("asset"), "row_id": F.col("asset_id")})
    files = file_rows.withColumns(
        {"ledger": F.lit("asset_file"), "row_id": F.col("asset_file_id")}
    )
    return assets.unionByName(files, allowMissingColumns=True).select(
        "ledger", "row_id", *columns
    )


def get_latest_state(state: DataFrame) -> DataFrame:
    """Return the latest state row, if any."""
    return state.orderBy(F.desc("created_at"), F.desc("id")).limit(1)


def get_saved_migration(state: DataFrame) -> Migration | None:
    """Return the latest plan's arguments, or ``None`` if nothing has been planned."""
    row = (
        get_latest_state(state)
        .select("src_user", "dest_user", "asset_filter", "batch_size")
        .first()
    )
    if row is None:
        return None
    batch_size = None if row.batch_size == _NO_LIMIT else row.batch_size
    return Migration(row.src_user, row.dest_user, row.asset_filter, batch_size)


def require_saved_migration(state: DataFrame) -> Migration:
    """Return the latest plan's arguments, or raise ``InvalidTable`` if nothing has been planned."""
    migration = get_saved_migration(state)
    if migration is None:
        raise InvalidTable(
            "migration_state is empty: no migration has been planned yet"
        )
    return migration


def fits_state_table(batch_size: int | None) -> bool:
    """Check whether the batch size fits in the state table's 32-bit column."""
    return batch_size is None or batch_size < _NO_LIMIT


def build_state_row(spark: SparkSession, migration: Migration) -> DataFrame:
    """Build the single row that overwrites the saved arguments after planning."""
    if not fits_state_table(migration.batch_size):
        raise InvalidArgument(
            f"migration_state holds only batch sizes below {_NO_LIMIT}"
        )
    batch_size = _NO_LIMIT if migration.batch_size is None else migration.batch_size
    return spark.range(1, numPartitions=1).select(
        F.lit(str(uuid.uuid4())).alias("id"),
        F.lit(migration.src_user).alias("src_user"),
        F.lit(migration.dest_user).alias("dest_user"),
        F.lit(migration.asset_filter).alias("asset_filter"),
        F.lit(batch_size).alias("batch_size"),
        F.current_timestamp().alias("created_at"),
    )
