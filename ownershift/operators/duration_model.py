"""Regression model for the duration of a single file move.

A move has a fixed latency plus a cost proportional to file size, both dependent on the volume. On
a log scale this is roughly piecewise linear, so a linear regression with a few hinge features fits
it in one pass.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownershift.distributed.bloom import prefilter_by_keys
from ownershift.errors import InvalidTable
from ownershift.functions.paths import tree_name
from ownershift.operators.move_history import deduplicate_attempts, succeeded
from ownershift.operators.reconcile import size_totals, with_listing
from ownershift.sources.scratch import store_with_metrics

# Knot positions in log2(bytes): 256 KiB, 2 MiB and 16 MiB.
_SPLINE_KNOTS = (18, 21, 24)
_FEATURES = [
    "volume_name",
    "unsized_type",
    "log_size",
    *(f"above_{knot}" for knot in _SPLINE_KNOTS),
]
_HASHED_FEATURES = 256
_MAX_LOG_DURATION_MS = 30.0


def select_training_attempts(move_log: DataFrame) -> DataFrame:
    """Return deduplicated successful attempts with a positive duration."""
    successful = move_log.where(succeeded() & (F.col("duration_ms") > 0))
    return deduplicate_attempts(
        successful, "old_path", "volume", "size_bytes", "duration_ms"
    )


def _with_features(moves: DataFrame) -> DataFrame:
    log_size = F.log2(F.greatest("size_bytes", F.lit(1)))
    extension = F.regexp_extract("old_path", r"\.(\w{1,5})\z", 1)
    # When the size is missing, the directory tree and extension are the best proxy for it.
    file_type = F.concat_ws(":", tree_name(F.col("old_path")), extension)
    return moves.withColumns(
        {
            "volume_name": F.col("volume"),
            "unsized_type": F.when(F.isnull("size_bytes"), file_type),
            "log_size": log_size,
            **{
                f"above_{knot}": F.greatest(log_size - knot, F.lit(0.0))
                for knot in _SPLINE_KNOTS
            },
        }
    )


def fit(attempts: DataFrame) -> PipelineModel:
    """Fit the model on one or more timed attempts. Its size is independent of the volume count."""
    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=_HASHED_FEATURES
    )
    training_df = hasher.transform(_with_features(attempts)).withColumn(
        "label", F.log("duration_ms")
    )
    regression = LinearRegression(
        solver="normal", regParam=1e-3, standardization=False
    ).fit(training_df)
    return PipelineModel([hasher, regression])


def predict(model: PipelineModel, moves: DataFrame) -> DataFrame:
    """Add ``predicted_ms`` from ``old_path`` and, where known, ``volume`` and ``size_bytes``."""
    log_ms = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_DURATION_MS))
    predictions = model.transform(_with_features(moves))
    return predictions.select(*moves.columns, F.exp(log_ms).alias("predicted_ms"))


def log_error(predicted_ms: Column) -> Column:
    """Return an aggregate expression for the mean absolute log error against ``duration_ms``."""
    return F.avg(F.abs(F.log(predicted_ms / F.col("duration_ms"))))


def forecast(moves: DataFrame, media_file: DataFrame, move_log: DataFrame) -> DataFrame:
    """Report count, bytes and estimated move time per kind for files still at their old path.

    ``expected_ms`` assumes sequential moves. The model predicts a typical duration, which omits
    rare slow moves, and the volume of a future move is unknown. To compensate, predictions are
    calibrated by the ratio of actual to predicted total duration over the logged moves.
    """
    attempts, metrics = store_with_metrics(
        select_training_attempts(move_log), total=F.sum("duration_ms")
    )
    if metrics["total"] is None:
        raise InvalidTable("move_log has no successful attempt to learn from")
    model = fit(attempts)

    def predict_without_volume(df: DataFrame) -> DataFrame:
        return predict(model, df.withColumn("volume", F.lit(None).cast("string")))

    predicted_total = F.sum("predicted_ms")
    calibration_factor = (
        metrics["total"]
        / predict_without_volume(attempts).agg(predicted_total).first()[0]
    )
    files = moves.where("old_path != new_path").selectExpr("kind", "old_path AS path")
    with_sizes = with_listing(
        files.distinct(),
        prefilter_by_keys(media_file, files.select("path")),
        like=files,
    )
    return (
        predict_without_volume(
            with_sizes.where("listed").withColumnRenamed("path", "old_path")
        )
        .groupBy("kind")
        .agg(
            *size_totals(),
            F.round(predicted_total * calibration_factor)
            .cast("long")
            .alias("expected_ms"),
        )
    )
