"""Run chains of file moves on the executors; each move targets the previous move's source path."""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ownershift.schemas import CHAIN_PROGRESS
from ownershift.sources.media_tree import (
    MediaTree,
    TreeFactory,
    repartition_for_file_io,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_KEY = ["chain_id", "stretch"]
_REPORTS_PER_BATCH = 10_000


def _run_segment(tree: MediaTree, steps: Iterator[dict]) -> dict:
    """Run a segment's steps in order, and report the phase ``reached`` and any error.

    One path in a segment is always vacant: each step fills it and vacates the next. A retry can
    therefore resume at the first vacant target without repeating any step.
    """
    first_step = step = next(steps)
    report = {name: first_step[name] for name in SEGMENT_KEY}
    try:
        found_resume_point = False
        for step in chain([first_step], steps):
            found_resume_point = found_resume_point or not tree.has_file(
                step["new_path"]
            )
            if found_resume_point:
                tree.move(step["old_path"], step["new_path"])
        if not found_resume_point and tree.has_file(step["old_path"]):
            step = first_step
            raise FileExistsError(f"the target exists: {first_step['new_path']}")
    except (OSError, ValueError) as error:
        return report | {"reached": step["phase"] - 1, "message": str(error)}
    return report | {"reached": step["phase"]}


def _run_sorted_partition(
    open_tree: TreeFactory, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tree = open_tree()
    steps = chain.from_iterable(batch.to_pylist() for batch in batches)
    reports = (
        _run_segment(tree, segment_steps)
        for _, segment_steps in groupby(steps, itemgetter(*SEGMENT_KEY))
    )
    for rows in batched(reports, _REPORTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(rows, to_arrow_schema(CHAIN_PROGRESS))


def run_chains(steps_df: DataFrame, open_tree: TreeFactory) -> DataFrame:
    """Lazily run the steps from ``build_move_steps`` and return each chain segment's progress.

    Segments run in parallel, with no barrier between phases; steps within a segment run in order.
    """
    sorted_df = repartition_for_file_io(steps_df, *SEGMENT_KEY).sortWithinPartitions(
        *SEGMENT_KEY, "phase"
    )
    return sorted_df.mapInArrow(
        partial(_run_sorted_partition, open_tree), CHAIN_PROGRESS
    )
