"""Spark session helpers: recommended settings, scoped settings and concurrent actions."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These only affect performance and display; no job depends on them for correctness.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.debug.maxToStringFields": "100",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Serialize threads that override the same set of keys, or one could restore another's values.
_settings_locks: dict[frozenset[str], threading.RLock] = {}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    If ``master`` is omitted, ``spark-submit`` supplies it.
    """
    settings = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    builder = SparkSession.builder.appName("ownershift").config(map=settings)
    return (builder.master(master) if master else builder).getOrCreate()


def _get_current_setting(spark: SparkSession, key: str) -> str | None:
    """Return a setting's effective value, which may be the default for a built-in Spark setting."""
    return (
        spark.conf.get(key)
        if spark.conf.isModifiable(key)
        else spark.conf.get(key, None)
    )


@contextmanager
def scoped_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    with _settings_locks.setdefault(frozenset(settings), threading.RLock()):
        changes = {
            key: value
            for key, value in settings.items()
            if _get_current_setting(spark, key) != value
        }
        previous_values = {key: spark.conf.get(key, None) for key in changes}
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order.

    The actions inherit the caller's job group, tags and scratch scope. All of them finish before
    an error is raised, so no writes are in progress when the caller handles it.
    """
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
    return [future.result() for future in futures]
