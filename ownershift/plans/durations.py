"""Train, evaluate and save the model that predicts file move durations."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownershift.operators import duration_model
from ownershift.sources.scratch import store_with_metrics
from ownershift.sources.workspace import Workspace

log = logging.getLogger(__name__)

HOLD_OUT_EVERY = 5


def train_duration_model(workspace: Workspace, move_log: DataFrame) -> DataFrame:
    """Train and export ``duration_model``, and return its predictions on the holdout set.

    Every fifth attempt is held out. The ``duration_model`` workspace note records the holdout error
    of the model and of a baseline that always predicts the median. Without training data, no model
    is saved and every prediction is one millisecond.
    """
    is_holdout = F.col("attempt_id") % HOLD_OUT_EVERY == 0
    attempts, metrics = store_with_metrics(
        duration_model.select_training_attempts(move_log),
        median=F.percentile_approx(F.when(~is_holdout, F.col("duration_ms")), 0.5),
    )
    with workspace.change() as draft:
        if metrics["median"] is None:
            log.warning("the move log has no successful attempt to learn from")
            return draft.replace(
                "held_out_move", attempts.withColumn("predicted_ms", F.lit(1.0))
            )
        model = duration_model.fit(attempts.where(~is_holdout))
        draft.export("duration_model", model.save)
        predictions, error_metrics = store_with_metrics(
            duration_model.predict(model, attempts.where(is_holdout)),
            partial(draft.replace, "held_out_move"),
            model_error=duration_model.log_error(F.col("predicted_ms")),
            baseline_error=duration_model.log_error(F.lit(metrics["median"])),
        )
        draft.notes["duration_model"] = error_metrics
    log.info(
        "held-out error %(model_error)s, against %(baseline_error)s for the median",
        error_metrics,
    )
    return predictions


def load_duration_model(workspace: Workspace) -> PipelineModel:
    """Load the workspace's most recently trained model for use with ``duration_model.predict``."""
    return PipelineModel.load(workspace.latest().export_path("duration_model"))
