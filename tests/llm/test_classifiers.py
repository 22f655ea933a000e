import random
from collections import Counter

import numpy as np
import pytest

from reportflow.llm.datasets import SCHEMAS
from reportflow.llm.features import Features, lexical_features
from reportflow.llm.quality import fit_quality, log_count_ratios
from reportflow.llm.sampling import SampleBound, collect_sample, labelled_sample
from reportflow.llm.toxicity import fit_cumulative_link, fit_toxicity
from tests.compare import make_df, collect_tuples
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    collect_multiset,
    random_text,
    with_clashing_columns,
)

# Synthetic insults, indexed by severity grade (0 is non-toxic).
INSULTS = ["", "grumbo", "snarfle", "blaggot"]


def labels(spark, rows):
    return make_df(spark, SCHEMAS["labels"], rows)


def corrupt_text(text, mode):
    """Corrupt text with table separators, symbols or repeated words, depending on ``mode``."""
    corrupt_word = [lambda w: f"{w} |", lambda w: f"{w}###", lambda w: f"{w} " * 6][
        mode % 3
    ]
    return " ".join(map(corrupt_word, text.split()))


def test_quality_model_generalizes_and_scores_every_row(spark):
    texts = [random_text(n, 20 + n % 90, 3000) for n in range(400)]
    rows = [
        (n, text if n % 4 else corrupt_text(text, n)) for n, text in enumerate(texts)
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows + edge_case_rows()))
    label_rows = [(n, int(n % 4 > 0), 0) for n in range(300)]
    label_rows += [(None, 0, 0), (301, None, 0), (777, 0, 0)]
    scores = fit_quality(docs, labels(spark, label_rows)).score(docs).collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        n for n, _ in rows + edge_case_rows()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    predicted = {row.doc_id: row.predicted for row in scores}
    assert [predicted[n] for n in range(300, 400)] == [
        int(n % 4 > 0) for n in range(300, 400)
    ]
    assert len({row.score for row in scores if row.doc_id in (9001, 9002, 9003)}) == 1


def test_log_count_ratios_compare_feature_frequencies_between_classes():
    features = Features(np.array([0, 1, 0, 1, 2, 2]), np.array([0, 2, 3, 5, 6]))
    is_positive = np.array([True, True, False, False])
    ratios = log_count_ratios(features, is_positive, ~is_positive)
    assert np.exp(ratios[:4]) == pytest.approx([3, 1, 1 / 3, 1])


def test_severity_matches_grades_and_is_not_diluted_by_benign_text(spark):
    rows = [
        (n, f"{random_text(n, 30)} {INSULTS[n % 4]} {random_text(-n, 9)}")
        for n in range(400)
    ]
    long_toxic_rows = [(500, random_text(1, 50_000) + " (BLAGGOT!)")]
    docs = with_clashing_columns(
        make_documents_df(spark, rows + long_toxic_rows + edge_case_rows())
    )
    model = fit_toxicity(docs, labels(spark, [(n, 1, n % 4) for n in range(300)]))
    assert len(model.thresholds) == 3 and (np.diff(model.thresholds) > 0).all()
    grades = {n: n % 4 for n in range(400)} | {500: 3}
    for row in model.score(docs).collect():
        grade = grades.get(row.doc_id, 0)
        assert (row.grade, row.toxic) == (grade, grade > 0)
        assert row.expected_severity == pytest.approx(grade, abs=0.2)
    assert (
        model.score(make_documents_df(spark, [(1, "an unseen form: blaggots")]))
        .first()
        .grade
        == 3
    )
    non_toxic_ids = [(n,) for n, _ in rows + edge_case_rows() if not grades.get(n)]
    assert collect_multiset(model.drop_toxic(docs), "doc_id") == Counter(non_toxic_ids)


def test_binary_labels_are_graded_by_toxic_term_count(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join([random_text(n, 30), *rng.sample(INSULTS[1:], n % 4)]))
        for n in range(400)
    ]
    docs = make_documents_df(spark, rows)
    model = fit_toxicity(
        docs, labels(spark, [(n, 1, int(n % 4 > 0)) for n in range(300)])
    )
    assert sorted(collect_tuples(model.score(docs), "doc_id", "grade")) == [
        (n, n % 4) for n in range(400)
    ]


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = [2.0, 0.0, 1.0]
    thresholds = [0.5, 1.5, 3.0]
    indicators = rng.random((20_000, 3)) < 0.4
    grades = np.searchsorted(
        thresholds, indicators @ weights + rng.logistic(size=len(indicators))
    )
    features = Features.of(len(indicators), [indicators.nonzero()])
    fitted = fit_cumulative_link(features, 3, grades, penalty=0.0)
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = make_documents_df(spark, [(n, random_text(n % 50, 20)) for n in range(200)])
    labels_df = labels(spark, [(n, 1, int(n >= 150)) for n in range(200)])

    def draw_sample(df, bound):
        sample = labelled_sample(
            df, labels_df, "toxic", lexical_features, bound, "doc_id", "text"
        )
        return collect_sample(sample)

    features, targets = draw_sample(docs, SampleBound(rows=30))
    assert targets.tolist() == [1] * 30
    subset, targets = draw_sample(docs.repartition(7), SampleBound(text_bytes=1000))
    assert (
        5 < len(targets) < 20
        and (subset.columns == features.columns[: len(subset.columns)]).all()
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_defaults_to_neutral_quality_and_non_toxic_without_labels(spark, rows):
    docs = make_documents_df(spark, rows)
    empty_labels = labels(spark, [])
    assert collect_tuples(fit_quality(docs, empty_labels).score(docs), "score") == [
        (0.5,)
    ] * len(rows)
    assert collect_tuples(fit_toxicity(docs, empty_labels).score(docs), "toxic") == [
        (False,)
    ] * len(rows)
