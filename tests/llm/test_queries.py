"""Tests for the corpus queries against the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import pytest

from reportflow.llm import queries, queries_sql
from tests.compare import assert_matches_sql, load_table, collect_tuples
from tests.llm.corpora import words_of
from tests.llm.pii_patterns import expected_pii_spans


def load_column_by_id(data_dir, table, column):
    rows = load_table(data_dir, table)
    return dict(zip(rows["doc_id"].to_pylist(), rows[column].to_pylist()))


def fold_index(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


@pytest.mark.parametrize("name", ["archived_pages", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    assert (
        assert_matches_sql(result_df, data_dir, getattr(queries_sql, name.upper())) > 0
    )


def test_every_embedding_is_assigned_to_a_component(spark, data_dir):
    ids = load_table(data_dir, "embeddings")["vec_id"].to_pylist()
    rows = queries.embedding_near_duplicates(spark, data_dir).collect()
    assert sorted(row.vec_id for row in rows) == sorted(ids)
    assert all(row.kept == (row.vec_id == row.component_id) for row in rows)


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, data_dir
):
    texts = load_column_by_id(data_dir, "documents", "text")
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert {r.doc_id: (r.held_out, r.n_tokens) for r in rows} == {
        n: (fold_index(n) == 1, len(words_of(text)) + 1) for n, text in texts.items()
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)


def test_packing_is_within_one_sequence_of_lower_bound(spark, data_dir):
    pieces = collect_tuples(
        queries.packed_pieces(spark, data_dir), "sequence_id", "length"
    )
    min_sequences = math.ceil(sum(length for _, length in pieces) / 4096)
    assert (
        min_sequences
        <= len({sequence_id for sequence_id, _ in pieces})
        <= min_sequences + 1
    )


def test_each_source_is_within_half_a_document_of_target_size(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
    assert all(row.taken in (0, row["size"], 2 * row["size"]) for row in rows)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row["size"] for row in source_rows) / 2
        )


def test_personal_data_includes_base_pii_spans(spark, data_dir):
    texts = load_column_by_id(data_dir, "documents", "text")
    rows = queries.personal_data(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = expected_pii_spans(texts[row.doc_id])
        serialized_spans, type_counts = [
            ":".join(map(str, span)) for span in spans
        ], Counter(s[0] for s in spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{pii_type}"] == type_counts[pii_type]
            for pii_type in ("email", "ip", "card", "phone")
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


# Toxic recall is capped at 94%: 6 of the 97 held-out texts labelled toxic contain no abusive word.
@pytest.mark.parametrize(
    ("query", "verdict", "label", "recalls"),
    [
        (queries.quality_scores, "predicted", "quality", (0.99, 0.99)),
        (queries.toxicity_scores, "toxic", "toxic", (0.99, 0.9)),
    ],
)
def test_classifier_meets_min_recall_on_held_out_labels(
    spark, data_root, query, verdict, label, recalls
):
    data_dir = str(data_root / "sf0.1")
    true_labels = load_column_by_id(data_dir, "labels", label)
    rows = query(spark, data_dir).collect()
    assert all(row.held_out == (fold_index(row.doc_id) == 0) for row in rows)
    for class_id, min_recall in enumerate(recalls):
        predictions = [
            row[verdict]
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == class_id
        ]
        assert predictions.count(class_id) >= min_recall * len(predictions) > 0
