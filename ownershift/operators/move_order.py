"""Order file moves that form chains, swaps or cycles so each target is free when its move runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.distributed.skew import lookup_join
from ownershift.functions.paths import before_last_slash, is_normalized_media_path
from ownershift.sources.scratch import StagedUnion, stage, store_with_metrics

READY = "ready"

# How a dependency chain ends: at a free target, at an occupied target, or never (a cycle). A cycle
# is labeled with the smallest move id visited, and that label sorts after both other kinds.
_FREE_END, _HELD_END, _NO_END = range(3)


def _validate_queue(move_queue: DataFrame) -> DataFrame:
    """Add a ``status`` based on the queue alone: ``invalid``, ``noop`` or ``repeat``."""
    path_columns = ["old_path", "new_path"]
    old_path = F.col("old_path")
    new_path = F.col("new_path")
    first_ids = move_queue.groupBy(path_columns).agg(F.min("move_id").alias("first_id"))
    status = (
        F.when(
            ~(is_normalized_media_path(old_path) & is_normalized_media_path(new_path)),
            "invalid",
        )
        .when(old_path == new_path, "noop")
        .when(F.col("move_id") > F.col("first_id"), "repeat")
    )
    return lookup_join(move_queue, first_ids, path_columns).select(
        "move_id", *path_columns, status.alias("status")
    )


def _resolve_dependencies(moves: DataFrame, media_file: DataFrame) -> DataFrame:
    """Assign the ``missing`` and ``conflict`` statuses and find each move's dependency.

    ``is_held`` is true if a file occupies the target; ``ahead`` is the move that would free it.
    """
    candidates = moves.where(F.isnull("status"))
    paths = candidates.select(F.explode(F.array("old_path", "new_path")).alias("path"))
    existing_files = prefilter_by_keys(media_file.select("path"), paths).withColumn(
        "is_file", F.lit(True)
    )
    file_usage = stage(
        candidates.selectExpr("old_path AS path", "move_id")
        .unionByName(existing_files, allowMissingColumns=True)
        .groupBy("path")
        .agg(F.bool_or("is_file"), F.count("move_id"), F.min("move_id"))
        .toDF("path", "is_file", "leaving", "ahead")
        .where("is_file")
    )
    with_sources = lookup_join(
        moves, file_usage.selectExpr("path AS old_path", "leaving"), "old_path"
    )
    missing_status = F.when(F.isnull("leaving"), "missing")
    with_sources = stage(
        with_sources.withColumn("status", F.coalesce("status", missing_status))
    )
    target_counts = with_sources.where(F.isnull("status")).groupBy("new_path").count()
    occupied_paths = file_usage.selectExpr(
        "path AS new_path", "is_file AS is_held", "ahead"
    )
    targets = target_counts.join(occupied_paths, "new_path", "left")
    conflict_status = F.when((F.col("leaving") > 1) | (F.col("count") > 1), "conflict")
    with_targets = lookup_join(with_sources, targets, "new_path")
    return with_targets.withColumn(
        "status", F.coalesce("status", conflict_status)
    ).drop("leaving", "count")


def _build_chain_label(kind: Column | int, id_column: str) -> Column:
    return F.struct(F.lit(kind).alias("kind"), F.col(id_column).alias("chain_id"))


def _pointer_jump(active: DataFrame, resolved: DataFrame) -> DataFrame:
    """Join each active state to the one its pointer references and keep the smaller ``mark``.

    Two consecutive segments with the same mark have covered a full cycle. If the ``ahead`` move has
    no state, it cannot run, so its source path stays occupied.
    """
    states = active.union(
        prefilter_by_keys(resolved, active.selectExpr("ahead AS move_id"))
    )
    next_states = states.select(
        F.col("move_id").alias("ahead"), F.struct("*").alias("next")
    )
    next_label = F.coalesce("next.mark", _build_chain_label(_HELD_END, "move_id"))
    updated_distance = F.when(
        next_label < F.col("mark"), F.col("stride") + F.col("next.distance")
    )
    is_resolved = F.col("next.ended") | (F.col("mark") == F.col("next.mark"))
    return active.join(next_states, "ahead", "left").select(
        "move_id",
        "next.ahead",
        (F.col("stride") + F.col("next.stride")).alias("stride"),
        F.least("mark", next_label).alias("mark"),
        updated_distance.otherwise(F.col("distance")).alias("distance"),
        F.coalesce(is_resolved, F.lit(True)).alias("ended"),
    )


def _resolve_chains(moves: DataFrame) -> DataFrame:
    """Return each move's ``mark`` (its chain's end or its cycle's smallest id) and ``distance``.

    The stride doubles each iteration and resolved states are not rewritten, so a long chain takes
    O(log n) small iterations. Each move has at most one dependent, so the join key is not skewed.
    """
    end_label = _build_chain_label(
        F.when(F.col("is_held"), _HELD_END).otherwise(_FREE_END), "move_id"
    )
    states = moves.select(
        "move_id",
        "ahead",
        F.lit(1).cast("long").alias("stride"),
        F.when(F.isnull("ahead"), end_label)
        .otherwise(_build_chain_label(_NO_END, "ahead"))
        .alias("mark"),
        F.lit(1).cast("long").alias("distance"),
        F.isnull("ahead").alias("ended"),
    )
    staged_states = StagedUnion(moves.sparkSession, states.schema)
    while True:
        states, metrics = store_with_metrics(
            states, staged_states.add, open=F.count_if(~F.col("ended"))
        )
        resolved = staged_states.read().where("ended")
        if not metrics["open"]:
            return resolved.select("move_id", "mark", "distance")
        states = _pointer_jump(states.where("NOT ended"), resolved)


def order_moves(move_queue: DataFrame, media_file: DataFrame) -> DataFrame:
    """Return each queued move with its ``status``, ``phase``, ``parked`` and ``chain_id``.

    The status is the first match among ``invalid`` (a path is not normalized or not under the media
    root), ``noop``, ``repeat`` (duplicates a move with a smaller id), ``missing``, ``conflict``
    (another move has the same source or target), ``blocked`` (by a file that will not move) and
    ``ready``. Paths are compared exactly.

    A ready move is in phase 1 if its target is free; otherwise it follows the move that frees it.
    To break a cycle, the move with the smallest id is ``parked``: its file goes to a temporary path
    first. Moves in the same dependency chain share a ``chain_id``.
    """
    moves = stage(_resolve_dependencies(stage(_validate_queue(move_queue)), media_file))
    with_chains = moves.join(
        _resolve_chains(moves.where(F.isnull("status"))), "move_id", "left"
    )
    is_ready = F.col("mark.kind") != _HELD_END
    return with_chains.select(
        "move_id",
        "old_path",
        "new_path",
        F.coalesce("status", F.when(is_ready, READY), F.lit("blocked")).alias("status"),
        F.when(is_ready, F.col("distance").cast("int")).alias("phase"),
        F.col("mark")
        .eqNullSafe(_build_chain_label(_NO_END, "move_id"))
        .alias("parked"),
        F.when(is_ready, F.col("mark.chain_id")).alias("chain_id"),
    )


def build_move_steps(
    ordered_moves: DataFrame, tag: str, segment_length: int
) -> DataFrame:
    """Return ``(chain_id, stretch, phase, move_id, old_path, new_path)`` for each required rename.

    A parked file needs two renames: to a temporary path in phase 0, then to its target. The
    temporary path is in the source directory and contains ``tag``, which must not appear in any
    other path. Long chains also park a file every ``segment_length`` moves so that their segments
    (numbered by ``stretch``) can run in parallel.
    """
    folder = before_last_slash(F.col("old_path"))
    phase = F.col("phase")
    temp_path = F.concat(
        folder, F.lit(f"/.parked-{tag}-"), F.col("move_id").cast("string")
    )
    needs_temp_path = F.col("parked") | (phase % segment_length == 0)
    steps = ordered_moves.where(F.col("status") == READY)
    steps = steps.withColumn("stretch", F.floor((phase - 1) / segment_length))
    temp_steps = steps.where(needs_temp_path).withColumns(
        {"new_path": temp_path, "phase": F.lit(0)}
    )
    source_path = F.when(needs_temp_path, temp_path).otherwise(F.col("old_path"))
    all_steps = steps.withColumn("old_path", source_path).union(temp_steps)
    return all_steps.select(
        "chain_id", "stretch", "phase", "move_id", "old_path", "new_path"
    )
