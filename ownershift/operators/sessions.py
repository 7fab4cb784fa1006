"""Sessionize uploads so that a bulk import can be identified by its time range."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownershift.functions.times import time_bucket
from ownershift.operators.selection import filter_internal

UPLOADER_KEY = ("owner_id", "device_id")
SESSION_GAP = timedelta(minutes=30)


def to_single_upload_sessions(asset: DataFrame) -> DataFrame:
    """Create one session per uploaded asset."""
    uploads = filter_internal(asset).select("ownerId", "deviceId", "createdAt")
    sessions = uploads.toDF(*UPLOADER_KEY, "first_at")
    return sessions.withColumns(
        {"last_at": F.col("first_at"), "assets": F.lit(1).cast("long")}
    )


def _merge_session_parts(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions into one per uploader and ``part``."""
    return sessions.groupBy(*UPLOADER_KEY, "part").agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("assets").alias("assets"),
    )


def merge_sessions(sessions: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge sessions of the same owner and device that overlap or are at most ``gap`` apart.

    Sessions that start in the same ``gap``-sized time bucket always merge, so they are
    pre-aggregated. The window then processes at most one row per bucket, regardless of how many
    uploads a device has.
    """
    buckets = _merge_session_parts(
        sessions.withColumn("part", time_bucket(F.col("first_at"), gap))
    )
    window = Window.partitionBy(*UPLOADER_KEY).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = F.unix_micros("first_at") - F.unix_micros(max_previous_end)
    flagged = buckets.withColumn(
        "opens", idle_micros > gap // timedelta(microseconds=1)
    )
    return _merge_session_parts(
        flagged.withColumn("part", F.count_if("opens").over(window))
    ).drop("part")
