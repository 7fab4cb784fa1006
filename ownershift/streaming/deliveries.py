"""Deduplicate streaming rows, no matter how often or how late they are redelivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Requires update mode.

    Streaming ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation
    combines them before the shuffle. The state holds each row's min and max batch timestamp, which
    Spark preserves on replay, and the row is emitted only while the two are equal.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    flagged = timestamped.groupBy(stream.columns).agg(is_new.alias("_is_new"))
    return flagged.where("_is_new").drop("_is_new")
