"""Export a plan as text: human-readable review files and a shell script of file moves."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ownershift.sources.scratch import store_with_metrics

log = logging.getLogger(__name__)

_REVIEW_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def write_review(rows: DataFrame, key: Sequence[str], path: str) -> None:
    """Write planned rows as JSON Lines, globally sorted by ``key`` across part files.

    JSON keeps each row on one line and distinguishes nulls, empty strings and newlines.
    """
    rows.orderBy(*key).write.options(**_REVIEW_JSON_OPTIONS).json(path)


def read_review(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read review files, failing on malformed records instead of returning rows of nulls."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_REVIEW_JSON_OPTIONS)
        .json(path)
    )


def write_move_script(moves: DataFrame, path: str) -> None:
    """Write move commands as newline-terminated text, and log a warning if there are none."""
    commands_df = moves.select("command").dropna()
    _, metrics = store_with_metrics(
        commands_df, lambda rows: rows.write.text(path), lines=F.count("*")
    )
    if not metrics["lines"]:
        log.warning(
            "the move list is empty: no asset matched, or every file has moved already"
        )
