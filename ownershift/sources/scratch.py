"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

A staged result is an ordinary Parquet table. It cuts the lineage, survives the loss of any
executor, and gives the optimizer a true size to choose the next join by.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import compress
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from ownershift.errors import InvalidArgument
from ownershift.sources.files import HadoopPath
from ownershift.sources.tables import scan

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which must be configured except in local mode.

    Local mode falls back to a temporary directory without changing the session's configuration.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", spark_context.master):
        raise InvalidArgument(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return f"file:{tempfile.mkdtemp(prefix='ownershift-')}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/ownershift/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete data staged within the block on exit, so it does not accumulate in long jobs."""
    with ExitStack() as cleanup:
        cleanup.callback(_scope.reset, _scope.set(cleanup))
        yield


def _new_temp_path(spark: SparkSession) -> str:
    """Create a directory that is deleted when the scratch scope or the application ends."""
    path = new_scratch_path(spark, "stage")
    directory = HadoopPath(spark, path)
    cleanup = _scope.get()
    directory.create_folder()
    if cleanup is None:
        directory.delete_on_exit()
    else:
        cleanup.callback(directory.delete)
    return path


def _write(spark: SparkSession, rows: DataFrame) -> str:
    path = _new_temp_path(spark)
    rows.write.mode("append").parquet(path)
    return path


def stage(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Materialize ``rows`` and keep the result until the scratch scope or the application ends.

    The returned DataFrame is bound to ``spark``, which defaults to the session of ``rows``.
    """
    spark = spark or rows.sparkSession
    return scan(spark, rows.schema, [_write(spark, rows)])


def stage_with_cleanup(
    spark: SparkSession, compute: Callable[..., DataFrame], *args: Any
) -> DataFrame:
    """Stage the result of ``compute(*args)``, and delete any intermediate results it staged."""
    path = _new_temp_path(spark)
    with scratch_scope():
        rows = compute(*args)
        rows.write.mode("append").parquet(path)
    return scan(spark, rows.schema, [path])


def store_with_metrics(
    rows: DataFrame, write_fn: Callable[[DataFrame], Any] = stage, /, **metrics: Column
) -> tuple[Any, dict[str, Any]]:
    """Pass ``rows`` to ``write_fn``, and collect the given aggregate metrics in the same pass."""
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return write_fn(rows.observe(observation, *metric_exprs)), observation.get


class StagedUnion:
    """Union of results staged across iterations, read in one scan to avoid query plan growth."""

    def __init__(self, spark: SparkSession, schema: StructType):
        self._spark = spark
        self._schema = schema
        self._paths: list[str] = []

    def add(self, rows: DataFrame) -> DataFrame:
        """Stage ``rows`` and return the staged DataFrame. Missing columns are read as null."""
        self._paths.append(_write(self._spark, rows))
        return scan(self._spark, self._schema, self._paths[-1:])

    def read(self, mask: Iterable[bool] | None = None) -> DataFrame:
        """Read all results added so far, or only those selected by ``mask``."""
        paths = self._paths if mask is None else list(compress(self._paths, mask))
        return scan(self._spark, self._schema, paths)
