from collections import Counter

import pytest

import corpus_pipeline
from reportflow.llm.datasets import SCHEMAS, read_table
from reportflow.session import materialize_as_table
from tests.compare import make_arrow_table, collect_tuples, write_table
from tests.llm.corpora import (
    edge_case_rows,
    make_document_rows,
    random_text,
    with_clashing_columns,
)


def write_data_dir(data_dir, rows, labels):
    write_table(
        data_dir,
        "documents",
        make_arrow_table(SCHEMAS["documents"], make_document_rows(rows)),
    )
    write_table(data_dir, "labels", make_arrow_table(SCHEMAS["labels"], labels))
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    # The toxic word and the email address are synthetic test data.
    clean_rows = [(n, random_text(n, 600), ["a", "b", None][n % 3]) for n in range(150)]
    toxic_rows = [(n, random_text(n, 60) + " blaggot") for n in range(200, 240)]
    duplicates = [(300, clean_rows[0][1]), (301, clean_rows[1][1] + " and so on")]
    pii_row = (400, "Write to ann@mail.example.com today")
    labels = [(n, 1, int(n >= 200)) for n in range(0, 240, 2)]
    data_dir = write_data_dir(
        tmp_path,
        [*clean_rows, *toxic_rows, *duplicates, pii_row, *edge_case_rows()],
        labels,
    )

    docs = input_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    results, id_counts = {}, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = results[name] = materialize_as_table(stage(spark, docs, data_dir))
        id_counts[name] = Counter(n for (n,) in collect_tuples(docs, "doc_id"))

    non_toxic_ids = Counter(
        row[0] for row in [*clean_rows, *duplicates, pii_row, *edge_case_rows()]
    )
    assert id_counts["toxicity"] == non_toxic_ids
    assert id_counts["near_duplicates"] == non_toxic_ids - Counter(
        [300, 301, 9005, 9009]
    )
    before, after = (
        set(collect_tuples(results[name], "doc_id", "text", "n_chars"))
        for name in ("near_duplicates", "personal_data")
    )
    assert after - before == {(400, "Write to [EMAIL] today", 22)} and len(
        after
    ) == len(before)
    word_counts = [
        sum(
            len((text or "").split())
            for (text,) in collect_tuples(results[name], "text")
        )
        for name in ("personal_data", "source_mix")
    ]
    # Documents are sampled whole, so the tolerance allows for the 60,000-word one repeating or not.
    assert word_counts[1] == pytest.approx(1.5 * word_counts[0], abs=31_000)
    assert max(id_counts["source_mix"].values()) == 2
    first_pieces_df = results["packing"].filter("piece = 0")
    assert (
        Counter(n for (n,) in collect_tuples(first_pieces_df, "doc_id"))
        == id_counts["source_mix"]
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_data_dir(tmp_path, [], [])).collect()
        == []
    )
