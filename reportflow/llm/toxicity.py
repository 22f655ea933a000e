"""Toxicity severity scoring with cumulative-link ordinal regression (McCullagh, 1980).

All grades share one weight vector: P(grade > k) = sigmoid(weights . x - thresholds[k]), with
thresholds increasing in k. Weights are sparse and non-negative, so surrounding benign text cannot
mask an insult, and a long benign text does not accumulate a toxic score.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    col,
    exp,
    explode,
    expr,
    greatest,
    lit,
    log,
    size,
)

from reportflow.llm.arrays import segment_ids, text_chunks
from reportflow.llm.columns import null_to_empty
from reportflow.llm.features import Features, length_feature_indices, lexical_features
from reportflow.llm.logistic import sigmoid
from reportflow.llm.sampling import SampleBound, collect_sample, labelled_sample
from reportflow.session import materialize_as_table

# Minimum G statistic for a candidate feature, corresponding to p = 0.001.
_MIN_G_STATISTIC = 10.83
_MIN_THRESHOLD_GAP = 1e-3
_STEPS, _STEPS_PER_REVIEW = 600, 25


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: sorted hashes of selected features, their weights and ascending thresholds."""

    cues: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedance(self, text: str | Column) -> Column:
        """Return P(grade > k) for the full ``text``, for every grade k except the highest."""

        @arrow_udf("double")
        def sum_weights(texts: pa.Array) -> pa.Array:
            chunks = text_chunks([pa.record_batch({"text": texts})])
            return pa.array(
                np.concatenate([[], *(self._totals(c["text"]) for c in chunks)])
            )

        raw_score = sum_weights(null_to_empty(text))
        return array(
            *(
                1 / (1 + exp(threshold - raw_score))
                for threshold in self.thresholds.tolist()
            )
        )

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.5,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``expected_severity``, median ``grade``, ``score`` and ``toxic``.

        ``score`` is P(grade > 0), and ``toxic`` is true when it is at least ``threshold``.
        Null text is treated as empty and matches no features. Null and duplicate ids pass through.
        Other columns are ignored.
        """
        exceedance_probs = col("above")
        scored_df = docs.select(
            col(id_col).alias("id"), self.exceedance(text_col).alias("above")
        )
        return scored_df.select(
            col("id").alias(id_col),
            aggregate(exceedance_probs, lit(0.0), lambda acc, prob: acc + prob).alias(
                "expected_severity"
            ),
            size(F.filter(exceedance_probs, lambda prob: prob >= 0.5)).alias("grade"),
            exceedance_probs[0].alias("score"),
            (exceedance_probs[0] >= threshold).alias("toxic"),
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Filter out the rows that ``score`` flags as toxic, without a shuffle."""
        return docs.filter(self.exceedance(text_col)[0] < threshold)

    def _totals(self, texts: pa.Array) -> np.ndarray:
        return (
            lexical_features(texts, only=self.cues)
            .restricted(self.cues)
            .dot(self.weights)
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    num_toxic_grades: int = 3,
    penalty: float = 0.3,
    bound: SampleBound = SampleBound(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model to the grades in ``labels`` (0 is benign), on a sample capped by ``bound``.

    Binary labels carry no severity, so positive examples are then binned by raw score into
    ``num_toxic_grades`` grades; pass 1 to keep them binary. Each weight w incurs an elastic net
    penalty of ``penalty * (w + w**2)``, which drops uninformative features and spreads weight across
    correlated ones. See ``labelled_sample`` for null and duplicate labels. With no toxic examples,
    the model flags nothing as toxic.
    """
    sample_df = labelled_sample(
        docs, labels, label_col, lexical_features, bound, id_col, text_col
    )
    sample_df = materialize_as_table(
        sample_df.withColumn("label", greatest("label", lit(0)))
    )
    # Length alone is not predictive, but an ambiguous word is a stronger signal in a short text.
    feature_ids = np.union1d(
        _select_toxic_features(sample_df), length_feature_indices()
    )
    features, grades = collect_sample(sample_df, only=feature_ids)
    weights, thresholds = fit_cumulative_link(
        features, len(feature_ids), grades, penalty
    )
    if grades.max(initial=0) == 1 and num_toxic_grades > 1:
        raw_scores = features.dot(weights)[grades > 0]
        bin_edges = np.unique(
            np.quantile(raw_scores, np.arange(1, num_toxic_grades) / num_toxic_grades)
        )
        grades[grades > 0] += np.searchsorted(bin_edges, raw_scores)
        weights, thresholds = fit_cumulative_link(
            features, len(feature_ids), grades, penalty
        )
    return ToxicityModel(feature_ids[weights > 0], weights[weights > 0], thresholds)


def fit_cumulative_link(
    features: Features, num_features: int, grades: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by penalised maximum likelihood, using projected Adam.

    Thresholds are parameterised as the first threshold plus positive increments, which keeps them
    ordered.
    """
    num_thresholds = max(grades.max(initial=0), 1)
    all_rows = segment_ids(features.sizes())
    exceedance_rates = (
        np.array([(grades > k).sum() for k in range(num_thresholds)]) + 0.5
    ) / (len(grades) + 2)
    lower_bounds = np.concatenate(
        [
            np.zeros(num_features),
            [-np.inf],
            np.full(num_thresholds - 1, _MIN_THRESHOLD_GAP),
        ]
    )
    initial_params = np.concatenate(
        [np.zeros(num_features), np.diff(np.log(1 / exceedance_rates - 1), prepend=0)]
    )
    params = np.maximum(initial_params, lower_bounds)
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, _STEPS + 1):
        if is_full_pass := step % _STEPS_PER_REVIEW == 1:
            rows, columns = all_rows, features.columns
        thresholds = np.concatenate(
            [[-np.inf], np.cumsum(params[num_features:]), [np.inf]]
        )
        raw_scores = np.bincount(rows, params[columns], len(grades))
        # Gradients of each row's negative log-likelihood w.r.t. the thresholds around its grade.
        gap_term = 1 / np.expm1(thresholds[grades + 1] - thresholds[grades])
        lower_grad = sigmoid(thresholds[grades] - raw_scores) + gap_term
        upper_grad = -sigmoid(raw_scores - thresholds[grades + 1]) - gap_term
        threshold_grad = np.bincount(
            np.append(grades, grades + 1),
            np.append(lower_grad, upper_grad),
            num_thresholds + 2,
        )
        log_likelihood_grad = np.bincount(
            columns, (lower_grad + upper_grad)[rows], num_features
        )
        weight_grad = penalty * (1 + 2 * params[:num_features]) - log_likelihood_grad
        grad = np.concatenate(
            [weight_grad, np.cumsum(threshold_grad[num_thresholds:0:-1])[::-1]]
        )
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.95 * second_moment + 0.05 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3)
        )
        params = np.maximum(
            params - 0.2 * (1 - step / _STEPS) * direction, lower_bounds
        )
        if is_full_pass:
            # Most weights are 0 with a non-negative gradient. Skip them until the next full pass.
            is_active = ((params > 0) | (grad < 0))[columns]
            rows = rows[is_active]
            columns = columns[is_active]
    return params[:num_features], np.cumsum(params[num_features:])


def _select_toxic_features(sample_df: DataFrame) -> np.ndarray:
    """Select features significantly more frequent in toxic texts, by a likelihood-ratio test."""

    def log_likelihood(successes: Column, trials: int) -> Column:
        terms = (
            n * log(greatest(n, lit(1)) / max(trials, 1))
            for n in (successes, trials - successes)
        )
        return sum(terms)

    toxic_count = expr("count_if(label > 0)")
    benign_count = expr("count_if(label = 0)")
    total_toxic, total_benign = sample_df.agg(toxic_count, benign_count).first()
    alt_log_likelihood = log_likelihood(toxic_count, total_toxic) + log_likelihood(
        benign_count, total_benign
    )
    g_statistic = 2 * (
        alt_log_likelihood
        - log_likelihood(toxic_count + benign_count, total_toxic + total_benign)
    )
    is_selected = (g_statistic >= _MIN_G_STATISTIC) & (
        toxic_count * total_benign > benign_count * total_toxic
    )
    exploded_df = sample_df.select(
        "label", explode(array_distinct("features")).alias("feature")
    )
    selected_df = (
        exploded_df.groupBy("feature").agg(is_selected.alias("is_cue")).filter("is_cue")
    )
    return selected_df.toArrow()["feature"].to_numpy()
