import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from reportflow.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from reportflow.llm.lm_scoring import score_documents
from reportflow.llm.words import split_lowercase_words
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    random_text,
    with_clashing_columns,
    words_of,
)

BEGIN, END = 0, 1


def brute_force_scores(rows, is_held_out, order):
    """Compute reference scores by interpolating token probabilities from raw n-gram counts."""
    counts = Counter()
    for doc_id, text in rows:
        tokens = [BEGIN, *words_of(text), END] * (not is_held_out(doc_id))
        for n in range(1, order + 1):
            counts.update(zip(*(tokens[i:] for i in range(n))))
    unigram_counts = [
        count
        for ngram, count in counts.items()
        if len(ngram) == 1 and ngram != (BEGIN,)
    ]
    total = sum(unigram_counts)
    smoothing = Smoothing()
    for doc_id, text in rows:
        tokens, base_score, score = (BEGIN, *words_of(text), END), 0.0, 0.0
        for pos in range(1, len(tokens)):
            prob = (counts[tokens[pos],] + 0.5) / (
                total + 0.5 * (len(unigram_counts) + 1)
            )
            base_score += math.log10(prob)
            for start in range(pos - 1, max(pos - order, -1), -1):
                context_count = counts[tokens[start:pos]]
                prior = smoothing.strength * max(context_count, 1) ** smoothing.growth
                prob = (counts[tokens[start : pos + 1]] + prior * prob) / (
                    context_count + prior
                )
            score += math.log10(prob)
        n_known = sum(counts[token,] > 0 for token in tokens[1:])
        yield doc_id, is_held_out(doc_id), len(
            tokens
        ) - 1, n_known, total, base_score, score


@pytest.mark.parametrize("order", [1, 3, 4])
def test_automaton_scores_match_brute_force_interpolation(spark, order):
    rows = [(n, random_text(n % 70, 3 * n, 60)) for n in range(90)] + edge_case_rows()
    rows += [(None, "wa we wi"), (100, "wa wa")] * 50
    docs = with_clashing_columns(make_documents_df(spark, rows))
    scores = score_documents(docs, col("doc_id") % 3 == 0, order, fingerprint_bits=64)
    expected = list(
        brute_force_scores(rows, lambda n: n is not None and n % 3 == 0, order)
    )
    assert_same_rows(collect_tuples(scores.drop("perplexity")), expected)


def test_next_token_probabilities_sum_to_one_in_every_reachable_state():
    words = split_lowercase_words(
        pa.array([random_text(n, 50, 12) for n in range(8)] + ["unseen"])
    )
    ngrams = NGrams.of(words, np.arange(9) < 8, 3)
    counts = [level.train_counts for level in ngrams.levels]
    tokens = np.unique(ngrams.tokens)
    unigram_probs = (counts[0] + 0.5) / (counts[0][tokens] + 0.5).sum()
    automaton = BackoffAutomaton.compile(
        ngrams.levels, counts, unigram_probs, Smoothing()
    )
    for state in {0, *automaton.arc_targets}:
        _, log_probs = automaton.step(np.full(len(tokens), state), tokens)
        assert (10**log_probs).sum() == pytest.approx(1)


def test_all_tokens_are_unknown_without_training_rows(spark):
    scores = score_documents(
        make_documents_df(spark, [(1, "a b"), (2, None)]), lit(True)
    )
    assert sorted(collect_tuples(scores)) == [
        (1, True, 3, 0, 0, 0, 0, 1),
        (2, True, 1, 0, 0, 0, 0, 1),
    ]


def test_empty_input_returns_no_scores(spark):
    assert score_documents(make_documents_df(spark, []), lit(False)).count() == 0
