"""Predict a run's failure probability from its source's run history."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from reportflow.analytics.logistic import fit_logistic
from reportflow.analytics.runs import RUN_ORDER, SOURCE, finished_runs, has_status
from reportflow.functions.dates import timestamp_literal
from reportflow.functions.numbers import ratio
from reportflow.operators.ordering import max_aggregate, running, total, with_slices
from reportflow.schemas import FAILED
from reportflow.session import materialize

FEATURES = ("previous_failed", "past_failure_share")


def failure_features(runs: DataFrame) -> DataFrame:
    """Return each finished run with its features as of start time and the ``did_fail`` label."""
    history = finished_runs(runs).select(
        *SOURCE, *RUN_ORDER, has_status(FAILED).alias("did_fail")
    )
    failed = col("did_fail").cast("int")
    prior_run_aggs = {
        "previous": max_aggregate(struct(*RUN_ORDER, failed.alias("failed"))),
        "runs": total(lit(1)),
        "failures": total(failed),
    }
    sliced = with_slices(history, SOURCE, RUN_ORDER)
    return running(sliced, SOURCE, RUN_ORDER, before=prior_run_aggs).select(
        *history.columns,
        coalesce("previous.failed", lit(0)).alias("previous_failed"),
        coalesce(ratio(col("failures"), col("runs")), lit(0.0)).alias(
            "past_failure_share"
        ),
    )


def predict_failure_risk(
    runs: DataFrame, cutoff: datetime, penalty: float = 0.0005
) -> DataFrame:
    """Fit a logistic regression on the runs started before ``cutoff``, and score the rest.

    The model minimises the mean log loss plus ``penalty`` times its squared weights. The
    probability is null unless the training data contains both classes.
    """
    examples = materialize(failure_features(runs))
    is_training = col("started_at") < timestamp_literal(cutoff)
    probability = fit_logistic(
        examples.filter(is_training), FEATURES, "did_fail", penalty
    )
    return examples.filter(~is_training).select(
        "run_id",
        *SOURCE,
        *FEATURES,
        probability.alias("failure_probability"),
        "did_fail",
    )
