import pytest
from pyspark.sql.functions import col

from reportflow.llm.fingerprints import (
    SENTENCE_BREAK,
    compare_versions,
    fingerprint_difference,
    paragraph_digests,
)
from reportflow.session import materialize_as_table
from tests.compare import collect_tuples
from tests.llm.corpora import (
    make_documents_df,
    uses_python_worker,
    with_clashing_columns,
)


def make_paragraphs(*ranges):
    return "\n".join(f"Paragraph {n} é😀" for numbers in ranges for n in numbers)


VERSIONS = {
    1: (make_paragraphs(range(10)), make_paragraphs(range(10))),
    2: (make_paragraphs(range(5000)), make_paragraphs(range(1, 5002))),
    3: (make_paragraphs(range(3000)), make_paragraphs(range(1000, 4000))),
    4: (make_paragraphs(range(40)), make_paragraphs(range(40, 45))),
    5: (None, " \n\t\r\n"),
    6: ("", make_paragraphs(range(3))),
    7: ("a\nb\na", "  b\r\n\r\na"),
    8: ("x" * 300_000, "x" * 300_000 + "y"),
    **{
        100 + n: (make_paragraphs(range(2 * n)), make_paragraphs(range(n, 3 * n)))
        for n in range(1, 40)
    },
}


@pytest.fixture(scope="module")
def snapshots(spark):
    old, new = (
        [(n, texts[version]) for n, texts in VERSIONS.items()] for version in (0, 1)
    )
    old += [(20, "gone"), (None, "nameless"), old[0]]
    return [
        with_clashing_columns(make_documents_df(spark, rows))
        for rows in (old, [*new, (21, "come")])
    ]


@pytest.fixture(scope="module")
def changes(snapshots):
    diff_df = compare_versions(*snapshots)
    assert not uses_python_worker(diff_df)
    return materialize_as_table(diff_df)


def test_recovers_exact_paragraph_diff_of_any_size(snapshots, changes):
    old, new = (
        dict(collect_tuples(docs, "doc_id", paragraph_digests("text")))
        for docs in snapshots
    )
    rows = changes.collect()
    assert sorted(row.doc_id for row in rows) == sorted([*VERSIONS, 20, 21])
    for row in rows:
        before = set(old.get(row.doc_id, ()))
        after = set(new.get(row.doc_id, ()))
        assert (row.removed, row.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert (row.old_fingerprint == row.new_fingerprint) == (before == after)
        assert len(row.old_fingerprint) < 1000


def test_likeness_is_paragraph_jaccard_similarity(changes):
    actual = dict(collect_tuples(changes.filter("doc_id <= 101"), "doc_id", "likeness"))
    expected = {
        1: 1,
        2: 4999 / 5002,
        3: 0.5,
        4: 0,
        5: 1,
        6: 0,
        7: 1,
        8: 0,
        20: 0,
        21: 0,
        101: 1 / 3,
    }
    assert actual == pytest.approx(expected)


def test_fingerprints_decode_small_diffs_and_flag_large_diffs_as_incomplete(changes):
    diff_col = fingerprint_difference(col("old_fingerprint"), col("new_fingerprint"))
    rows = {row.doc_id: row for row in changes.withColumn("found", diff_col).collect()}
    assert rows[2].found.complete and not rows[3].found.complete
    for row in rows.values():
        is_complete = (row.found.removed, row.found.added) == (row.removed, row.added)
        assert row.found.complete == is_complete


def test_compares_single_line_text_by_sentence(spark):
    old_df = make_documents_df(
        spark, [(1, "It rose by 1.5 metres. Why? Rain fell! It stopped.")]
    )
    new_df = make_documents_df(
        spark, [(1, "It rose by 1.5 metres.  Why?\nRain fell! It went on.")]
    )
    change = compare_versions(old_df, new_df, separator=SENTENCE_BREAK).first()
    assert (len(change.removed), len(change.added), change.likeness) == (1, 1, 3 / 5)


def test_empty_snapshots_have_no_changes(spark):
    assert (
        compare_versions(
            make_documents_df(spark, []), make_documents_df(spark, [])
        ).collect()
        == []
    )
