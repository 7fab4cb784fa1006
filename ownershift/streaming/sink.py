"""Commit each micro-batch to a workspace exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ownershift.session import scoped_settings
from ownershift.sources.scratch import scratch_scope, stage
from ownershift.sources.workspace import DraftVersion, Version, Workspace

# Keep state that never expires, such as deduplication state, on disk instead of the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _last_batch_key(stream_name: str) -> str:
    """Return the ``notes`` key that stores the id of the stream's last committed micro-batch."""
    return f"stream:{stream_name}"


def has_committed_batch(version: Version, stream_name: str) -> bool:
    """Return whether the stream has committed at least one micro-batch."""
    return _last_batch_key(stream_name) in version.notes


def start_merge_stream(
    stream: DataFrame,
    workspace: Workspace,
    stream_name: str,
    merge_batch: Callable[[DraftVersion, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``merge_batch`` on each micro-batch and commit its writes as one version.

    The batch id is recorded in the same commit, which makes replays after a restart idempotent.
    Set ``every`` to a trigger interval, such as ``"1 minute"``, to keep the stream running.
    """
    batch_id_key = _last_batch_key(stream_name)

    @scratch_scope()
    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        # Stage even on replay, because Spark saves operator state as the batch is computed.
        staged_batch = stage(batch, workspace.spark)
        if workspace.latest().notes.get(batch_id_key) != batch_id:
            with workspace.change() as draft:
                merge_batch(draft, staged_batch)
                draft.notes[batch_id_key] = batch_id

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with scoped_settings(workspace.spark, _ROCKSDB_STATE_SETTINGS):
        return writer.option(
            "checkpointLocation", f"{workspace.root}/streams/{stream_name}"
        ).start()


def upsert(
    draft: DraftVersion,
    name: str,
    updates: DataFrame,
    key_columns: Sequence[str],
    combine: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert partial aggregates into a table, rewriting only the files that contain their keys.

    ``combine`` aggregates the union of existing and new rows. Its output is sorted by key, so keys
    that are updated together are co-located in the same files.
    """
    if name not in draft:
        draft.replace(name, combine(updates).orderBy(*key_columns))
    else:
        draft.merge_fragments(name, key_columns)
        keys = updates.select(*key_columns).distinct()
        draft.rewrite(
            name,
            keys,
            lambda existing: combine(existing.unionByName(updates)).orderBy(
                *key_columns
            ),
        )
