"""Text quality classifier: an SVM over naive Bayes features (NBSVM; Wang and Manning, 2012).

Each n-gram indicator is scaled by its log-count ratio between good and bad texts. A linear model
with hinge loss is fitted to those features by dual coordinate descent (Hsieh et al., 2008), and
its margins are calibrated to probabilities by a sigmoid fitted on held-out texts (Platt scaling).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from reportflow.llm.arrays import text_chunks
from reportflow.llm.columns import select_id_and_text
from reportflow.llm.features import Features, style_features
from reportflow.llm.logistic import fit_logistic, sigmoid
from reportflow.llm.sampling import SampleBound, collect_sample, labelled_sample

_CALIBRATION_FOLDS = 4
_TOLERANCE = 0.05
_MAX_EPOCHS = 200


@dataclass(frozen=True)
class QualityModel:
    """Hashed feature weights (16 MB regardless of corpus size) and sigmoid calibration terms."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    def margins(self, features: Features) -> np.ndarray:
        return features.dot(self.weights) * _l2_scale_factors(features) + self.bias

    def score(
        self,
        docs: DataFrame,
        threshold: float = 0.3,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``score`` (probability of label 1) and ``predicted`` label.

        ``predicted`` is 1 when the score is at least ``threshold``. The score depends only on the
        full text. A null text is treated as empty and scored by the bias alone. Null and duplicate
        ids pass through. Other columns are ignored.
        """

        def score_batches(batches):
            for chunk in text_chunks(batches):
                margins = self.margins(style_features(chunk["text"]))
                scores = sigmoid(self.slope * margins + self.intercept)
                yield pa.record_batch({"id": chunk["id"], "score": scores})

        texts_df = select_id_and_text(docs, id_col, text_col)
        scores_df = texts_df.mapInArrow(score_batches, "id long, score double")
        predicted = (col("score") >= threshold).cast("int")
        return scores_df.select(
            col("id").alias(id_col), "score", predicted.alias("predicted")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    cost: float = 1.0,
    bound: SampleBound = SampleBound(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit a quality model on documents labelled 1 (good) or 0, sampled up to ``bound``.

    ``cost`` is the SVM C parameter, which trades hinge loss against regularisation. See
    ``labelled_sample`` for null and duplicate labels. With only one class, all scores are biased
    towards it; with no labels, all scores are 0.5.
    """
    sample_df = labelled_sample(
        docs, labels, label_col, style_features, bound, id_col, text_col
    )
    features, targets = collect_sample(sample_df)
    is_good = targets > 0
    held_out = np.arange(len(targets)) % _CALIBRATION_FOLDS == _CALIBRATION_FOLDS - 1
    margins = _fit_hinge(features, is_good, ~held_out, cost).margins(features)[held_out]
    inputs = np.column_stack([margins, np.ones(len(margins))])
    sample_weights = np.ones(len(margins))
    slope, intercept = fit_logistic(
        inputs, is_good[held_out], sample_weights, np.array([4.0, 0.0]), 0.5
    )
    model = _fit_hinge(features, is_good, np.ones(len(targets), bool), cost)
    return QualityModel(model.weights, model.bias, slope, intercept)


def log_count_ratios(
    features: Features, is_good: np.ndarray, is_bad: np.ndarray
) -> np.ndarray:
    """Return the log ratio of each feature's relative document frequency in good vs. bad texts.

    Smoothing splits two pseudo-counts in proportion to class size, so rare features stay near 0.
    """
    good_prior = np.float32((is_good.sum() + 1) / (is_good.sum() + is_bad.sum() + 2))
    ratios = features.holders(is_good) / good_prior + 2
    ratios /= features.holders(is_bad) / (1 - good_prior) + 2
    return np.log(ratios, out=ratios)


def _l2_scale_factors(features: Features) -> np.ndarray:
    """Return per-row L2 normalisation factors, so long and short texts are weighted equally."""
    return 1 / np.sqrt(np.maximum(features.sizes(), 1))


def _fit_hinge(
    features: Features, is_good: np.ndarray, train_mask: np.ndarray, cost: float
) -> QualityModel:
    """Fit a linear SVM by dual coordinate descent on the rows selected by ``train_mask``.

    Weights are stored premultiplied by the log-count ratios, so they apply to raw indicators.
    """
    sq_ratios = (
        log_count_ratios(features, train_mask & is_good, train_mask & ~is_good) ** 2
    )
    rows = list(features.rows())
    scales = _l2_scale_factors(features)
    hessian_diag = (features.dot(sq_ratios) * scales**2 + 1).tolist()
    signs = np.where(is_good, 1.0, -1.0).tolist()
    scales = scales.tolist()
    weights = np.zeros_like(sq_ratios)
    bias = 0.0
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    active = train_indices = np.flatnonzero(train_mask).tolist()
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(active).tolist():
            slack = 1 - signs[i] * (
                float(weights.take(rows[i]).sum()) * scales[i] + bias
            )
            delta = min(max(duals[i] + slack / hessian_diag[i], 0.0), cost) - duals[i]
            if delta:
                max_violation = max(max_violation, abs(slack))
                duals[i] += delta
                weights[rows[i]] += (
                    delta * signs[i] * scales[i] * sq_ratios.take(rows[i])
                )
                bias += delta * signs[i]
        if max_violation < _TOLERANCE and active is train_indices:
            break
        # Shrink the active set to the support vectors until convergence, then recheck all rows.
        active = (
            train_indices
            if max_violation < _TOLERANCE
            else [i for i in active if duals[i] > 0]
        )
    return QualityModel(weights, bias)
