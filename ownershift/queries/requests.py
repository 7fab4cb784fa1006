"""Queries that validate, order and bulk-process the migration request queue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownershift.operators import bulk, requests
from ownershift.plans import bulk as bulk_jobs
from ownershift.schemas import ASSET_PATH_COLUMNS, ASSET_PATHS, CATALOG_TABLES
from ownershift.sources.scratch import stage
from ownershift.sources.tables import read_table, read_tables
from ownershift.sources.workspace import Workspace


def _read_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "migration_request")


def _stage_active_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    app_user = read_table(spark, data_dir, "app_user")
    active_requests = requests.get_active_requests(
        _read_queue(spark, data_dir), app_user
    )
    return stage(active_requests.select("request_id", "src_user", "dest_user"))


def _load_bulk_requests(
    spark: SparkSession, data_dir: str
) -> tuple[bulk.BulkRequests, DataFrame]:
    app_user, asset = read_tables(spark, data_dir, "app_user", "asset")
    return (
        bulk.BulkRequests.from_queue(_read_queue(spark, data_dir), app_user, asset),
        asset,
    )


def _stage_selected_batches(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return stage(bulk.select_batches(*_load_bulk_requests(spark, data_dir), *columns))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each queued request and resolve its source and destination before anything runs."""
    workspace = Workspace.over(spark, data_dir, ["app_user"])
    triaged_requests = bulk_jobs.triage_calls(workspace, _read_queue(spark, data_dir))
    account_columns = ("src_id", "dest_id", "src_label", "dest_label")
    return triaged_requests.select("request_id", "op", *account_columns, "status")


def request_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the requests that would reset the shared ledgers because their arguments differ."""
    app_user = read_table(spark, data_dir, "app_user")
    return requests.flag_ledger_resets(
        requests.validate_calls(_read_queue(spark, data_dir), app_user)
    )


def transfer_final_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve transfer chains to find the final owner of each source account's assets."""
    return requests.resolve_transfer_chains(
        _stage_active_requests(spark, data_dir)
    ).drop("wave")


def transfer_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order requests into waves so that an account's inbound transfers precede its outbound one."""
    active_requests = _stage_active_requests(spark, data_dir)
    with_waves = active_requests.join(
        requests.resolve_transfer_chains(active_requests), "src_user"
    )
    return with_waves.select(*active_requests.columns, "wave")


def bulk_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size of every requested migration, applying each request's own filter."""
    return bulk.summarize_requests(*_load_bulk_requests(spark, data_dir))


def bulk_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next batch of every requested migration in a single ledger."""
    workspace = Workspace.over(spark, data_dir, ("app_user", "asset"))
    ledger = bulk_jobs.plan_all(workspace, _read_queue(spark, data_dir))
    new_path_columns = (kind.new for kind in ASSET_PATHS)
    return ledger.select(
        "asset_id", "request_id", "old_owner_id", "new_owner_id", *new_path_columns
    )


def bulk_duplicate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned assets whose checksum the destination has or receives from an earlier request."""
    selected_assets = _stage_selected_batches(spark, data_dir, "checksum")
    return bulk.find_conflicting_assets(
        selected_assets, read_table(spark, data_dir, "asset")
    )


def bulk_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one batch of every requested migration and report which request moved each asset."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    bulk_jobs.migrate_all(workspace, _read_queue(spark, data_dir))
    asset_requests = workspace.read("bulk_asset_ledger").selectExpr(
        "asset_id AS id", "request_id"
    )
    asset = workspace.read("asset").select("id", "ownerId", *ASSET_PATH_COLUMNS)
    return asset.join(asset_requests, "id", "left")


def bulk_owner_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's asset count before and after a bulk migration."""
    asset, app_user = read_tables(spark, data_dir, "asset", "app_user")
    return bulk.count_assets_by_owner(
        _stage_selected_batches(spark, data_dir, "checksum"), asset, app_user
    )


def bulk_move_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the files and bytes that all requested migrations would move to each destination."""
    asset_file, media_file = read_tables(spark, data_dir, "asset_file", "media_file")
    selected_assets = _stage_selected_batches(spark, data_dir, *ASSET_PATH_COLUMNS)
    return bulk.summarize_move_volume(selected_assets, asset_file, media_file)


def migrate_in_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge accounts along transfer chains one wave at a time, skipping duplicates."""
    workspace = Workspace.over(spark, data_dir, CATALOG_TABLES)
    migrated = bulk_jobs.migrate_in_waves(workspace, _read_queue(spark, data_dir))
    first_owner = F.col("route")[0].alias("first_owner_id")
    transfer_count = (F.size("route") - 1).alias("transfers")
    return migrated.select(
        "id", first_owner, "ownerId", *ASSET_PATH_COLUMNS, transfer_count
    )
