from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit, shiftrightunsigned, xxhash64

from reportflow.llm.mixing import SourceMixer
from tests.compare import make_df, collect_tuples
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    collect_multiset,
    uses_python_worker,
    with_clashing_columns,
    words_of,
)

SIZES = {"B": 100, "a": 4000, "é": 300, None: 1600}


@pytest.fixture(scope="module")
def mixer(spark):
    sources = [source for source, size in SIZES.items() for _ in range(size // 10)]
    rows = [(n, "word " * 10, source) for n, source in enumerate(sources)]
    return SourceMixer(with_clashing_columns(make_documents_df(spark, rows)))


def test_excess_budget_of_capped_sources_is_redistributed_by_weight(mixer):
    weights = mixer.cycled_weights([3, 1, 2])
    assert dict(collect_tuples(weights)) == {"B": 3, "a": 1, "é": 2, None: 3}
    plan = mixer.plan(weights, share=1.5, max_repeats=2)
    assert not uses_python_worker(plan)
    totals_df = plan.groupBy("source", "source_size", "target").agg(
        expr("sum(size * copies)")
    )
    targets = {"B": 200, "é": 600, None: 3200, "a": 9000 - 4000}
    assert set(collect_tuples(totals_df)) == {
        (s, SIZES[s], target, target) for s, target in targets.items()
    }


def test_mix_upsamples_whole_rows_and_excludes_unweighted_sources(spark, mixer):
    weights = make_df(
        spark, "source string, weight double", [("B", 1.0), ("a", 0.0), ("zz", 1.0)]
    )
    mixed_df = mixer.mix(weights, share=250 / 6000, max_repeats=4)
    assert (
        mixed_df.columns == with_clashing_columns(make_documents_df(spark, [])).columns
    )
    row_counts = collect_multiset(mixed_df, "doc_id", "source", "size")
    assert sorted(row_counts.values()) == [2] * 5 + [3] * 5
    assert {key[1:] for key in row_counts} == {("B", "other")}


def test_thresholds_are_monotonic_and_as_accurate_as_full_sort(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "'' AS text", "'hot' AS source"
    )
    mixer = SourceMixer(docs, size=col("doc_id") % 97)
    budgets = [0.0, 1e9, *(1234.5 * n**2 for n in range(1, 30))]
    budgets_df = make_df(
        spark, "source string, budget double", [("hot", b) for b in budgets]
    )
    thresholds_df = mixer.thresholds(budgets_df)
    hash_col = shiftrightunsigned(xxhash64(lit(0), "doc_id", "text"), 4)
    sorted_rows = sorted(collect_tuples(docs, hash_col, col("doc_id") % 97))
    prefix_sums = [0]
    for _, size in sorted_rows:
        prefix_sums.append(prefix_sums[-1] + size)
    thresholds = sorted(collect_tuples(thresholds_df, "budget", "threshold"))
    assert [t for _, t in thresholds] == sorted(t for _, t in thresholds)
    for budget, threshold in thresholds:
        sampled_size = sum(
            size for row_hash, size in sorted_rows if row_hash <= threshold
        )
        assert abs(sampled_size - budget) == min(
            abs(total - budget) for total in prefix_sums
        )


def test_plan_sizes_edge_case_rows_and_samples_duplicates_consistently(spark):
    rows = [*edge_case_rows(), (1, None, "empty"), (2, "", "empty")]
    mixer = SourceMixer(make_documents_df(spark, rows))
    plan = mixer.plan(mixer.cycled_weights([1]), 1.5, 2).collect()
    assert Counter((r.doc_id, r["size"]) for r in plan) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text, *_ in rows
    )
    assert {(r.target, r.copies) for r in plan if r.source == "empty"} == {(0, 0)}
    assert {r.copies for r in plan if r.source == "web"} <= {1, 2}
    assert len({r.copies for r in plan if r.doc_id == 9009}) == 1


def test_empty_input_returns_empty_mix(spark):
    mixer = SourceMixer(make_documents_df(spark, []))
    assert mixer.mix(mixer.cycled_weights([1])).collect() == []
