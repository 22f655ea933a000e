from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reportflow.llm.components import component_roots, local_component_roots
from reportflow.llm.corpus_counts import HashCounts, map_with_counts
from reportflow.llm.words import split_lowercase_words, hash_strings
from tests.compare import make_df, collect_tuples
from tests.llm.corpora import expected_component_ids, random_text, words_of


@given(
    st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\xa0aBÉ😀", max_size=12), max_size=6)
)
def test_tokenizes_on_ascii_whitespace(texts):
    words = split_lowercase_words(pa.array(texts, pa.string()))
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    assert words.vocabulary.take(words.codes).to_pylist() == sum(
        map(words_of, texts), []
    )


@pytest.mark.parametrize("fan_bits", [8, 2])
def test_every_block_receives_global_counts_at_any_tree_depth(spark, fan_bits):
    class WordCounts:
        def __init__(self, block):
            self.words = split_lowercase_words(block["text"])

        def tallies(self):
            return [
                HashCounts(
                    hash_strings(self.words.vocabulary), np.bincount(self.words.codes)
                )
            ]

        def finish(self, totals):
            return pa.table({"word": self.words.vocabulary, "total": totals[0]})

    texts = [random_text(seed, 40) for seed in range(60)] + [""]
    docs = make_df(spark, "id long, text string", list(enumerate(texts)))
    word_counts = map_with_counts(
        docs, 27, WordCounts, "word string, total long", 1, fan_bits
    )
    assert set(collect_tuples(word_counts)) == set(
        Counter(" ".join(texts).split()).items()
    )


@given(st.lists(st.tuples(st.integers(-5, 25), st.integers(-5, 25)), max_size=30))
def test_local_component_roots_are_minimum_node_ids(edges):
    nodes, roots = local_component_roots(*np.array(edges, np.int64).reshape(-1, 2).T)
    assert dict(zip(nodes, roots)) == expected_component_ids(
        {n for edge in edges for n in edge}, edges
    )


@pytest.mark.parametrize("task_links", [1000, 3])
def test_single_task_and_distributed_components_match(spark, task_links):
    edges = [(5, 9), (9, 2), (2, 7), (7, 7), (20, 21), (21, 20), (None, 5), (1, None)]
    roots = component_roots(make_df(spark, "a long, b long", edges), task_links)
    assert sorted(collect_tuples(roots)) == [(5, 2), (7, 2), (9, 2), (21, 20)]
