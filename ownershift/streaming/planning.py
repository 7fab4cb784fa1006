"""Incrementally update a migration's ledgers while the source account continues to upload.

These are the same ledgers that ``MigrationJob.apply`` reads, so pending rows can be applied as
usual between stream runs. The batch size is ignored: every matching asset is planned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.skew import lookup_join
from ownershift.operators.selection import join_children, select_assets
from ownershift.plans.migration import RESET_NOTE, MigrationJob
from ownershift.schemas import ASSET_PATH_COLUMNS
from ownershift.session import run_concurrently
from ownershift.sources.workspace import DraftVersion
from ownershift.streaming.sink import has_committed_batch, start_merge_stream

_FILE_COLUMNS = ("id", "assetId", "path")


def _init_ledgers_and_select_assets(job: MigrationJob, assets: DataFrame) -> DataFrame:
    """Reset the ledgers if the migration has changed, and return the matching incoming assets."""
    selected = select_assets(assets, job.handover.src, job.migration.asset_filter)
    with job.workspace.change() as draft:
        if job.reset_if_changed(draft):
            job.save_arguments(draft)
    return selected.select("id", "ownerId", *ASSET_PATH_COLUMNS)


def _get_stream_name(job: MigrationJob, prefix: str) -> str:
    """Return a name that changes on each ledger reset, so a new checkpoint replays all input."""
    return f"{prefix}-{job.workspace.latest().notes.get(RESET_NOTE, 0)}"


def start_asset_planning_stream(
    job: MigrationJob, assets: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Add incoming assets that match the migration to the asset ledger, skipping existing ones."""

    def merge_batch(draft: DraftVersion, batch: DataFrame) -> None:
        job.add_assets(draft, batch.dropDuplicates(["id"]), order=["asset_id"])

    selected = _init_ledgers_and_select_assets(job, assets)
    return start_merge_stream(
        selected,
        job.workspace,
        _get_stream_name(job, "plan_assets"),
        merge_batch,
        every,
    )


def start_file_planning_stream(
    job: MigrationJob, assets: DataFrame, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Plan incoming assets and their derived files, regardless of arrival order or delay.

    A stream-stream join would keep every file in state indefinitely. Instead, only asset ids are
    retained, in ``seen_asset``. A file that arrives before its asset is buffered in
    ``waiting_file`` until the asset arrives. Both tables and the ledgers are sorted by key, so a
    small micro-batch reads only the Parquet pages that may contain its keys.
    """

    def with_role(df: DataFrame, role: str) -> DataFrame:
        return df.withColumn("role", F.lit(role))

    events = (
        with_role(_init_ledgers_and_select_assets(job, assets), "selected")
        .unionByName(
            with_role(assets.selectExpr("id AS assetId"), "asset"),
            allowMissingColumns=True,
        )
        .unionByName(
            with_role(files.select(*_FILE_COLUMNS), "file"), allowMissingColumns=True
        )
    )
    stream_name = _get_stream_name(job, "plan_files")

    def merge_batch(draft: DraftVersion, batch: DataFrame) -> None:
        selected = batch.where("role = 'selected'").dropDuplicates(["id"])
        job.add_assets(draft, selected, order=["asset_id"])
        new_files = batch.where("role = 'file'").select(*_FILE_COLUMNS)
        new_assets = batch.where("role = 'asset'").select("assetId")
        batch_asset_ids = batch.where("role != 'selected'").select("assetId")
        ledger = prefilter_by_keys(
            draft.read("asset_ledger"), batch_asset_ids.toDF("asset_id")
        )
        candidates, seen_ids = new_files, new_assets.union(ledger.select("asset_id"))
        if has_committed_batch(draft, stream_name):
            candidates = candidates.union(
                prefilter_by_keys(draft.read("waiting_file"), new_assets)
            )
            seen_ids = seen_ids.union(
                prefilter_by_keys(draft.read("seen_asset"), new_files.select("assetId"))
            )
            draft.rewrite(
                "waiting_file",
                new_assets,
                lambda df: _exclude_files_by_asset(df, new_assets),
            )
        else:
            draft.truncate("waiting_file")
            draft.truncate("seen_asset")
        child_files = join_children(candidates, ledger).dropDuplicates(["id"])
        run_concurrently(
            draft.spark,
            lambda: job.add_files(draft, child_files, order=["asset_file_id"]),
            lambda: draft.append(
                "waiting_file",
                _exclude_files_by_asset(new_files, seen_ids),
                order=["assetId"],
            ),
            lambda: draft.append("seen_asset", new_assets, order=["assetId"]),
        )

    return start_merge_stream(events, job.workspace, stream_name, merge_batch, every)


def _exclude_files_by_asset(files: DataFrame, asset_ids: DataFrame) -> DataFrame:
    return lookup_join(files, asset_ids, "assetId", "left_anti").select(*_FILE_COLUMNS)
