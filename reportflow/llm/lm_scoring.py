"""Score every document under an n-gram model of the corpus, for perplexity filtering.

The model keeps every training n-gram, so it is as large as the corpus and is never collected on
one node. Each block of documents fetches the counts of its own n-grams, compiles the reachable
states into a backoff automaton, and uses it to score its texts.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    monotonically_increasing_id,
)

from reportflow.llm.arrays import offsets, text_chunks
from reportflow.llm.automaton import BackoffAutomaton, NGrams, Smoothing
from reportflow.llm.columns import select_id_and_text
from reportflow.llm.corpus_counts import BLOCK_BYTES, HashCounts, map_with_counts
from reportflow.llm.words import split_lowercase_words, hash_strings
from reportflow.operators.groups import find_large_groups
from reportflow.operators.joins import join_lookup
from reportflow.session import materialize_as_table

_MAX_UNSALTED_REPEATS = 4
_SCORES_SCHEMA = (
    "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


def score_documents(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    fingerprint_bits: int = 32,
    block_bytes: int = BLOCK_BYTES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows that are not ``held_out``, and score all rows.

    Tokens are the ASCII-lowercased words plus one end-of-text token. Returns each row's id,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (add-half unigram model, with one class for unknown words) and
    ``score`` (the n-gram model, which backs off to it), and the n-gram ``perplexity``.

    Words are keyed by 64-bit hashes, and longer n-grams by ``fingerprint_bits``-bit fingerprints
    (see ``HashCounts``). Using 64 makes their counts exact too, but doubles the shuffle size.

    A null text is treated as empty and has only the end-of-text token. A null ``held_out`` is
    treated as false. Null and duplicate ids pass through, and every occurrence of a duplicate row
    is trained on and scored. With no training rows, every token is unknown and all scores are 0.
    Other columns are ignored.
    """
    if order < 1:
        raise ValueError("The order of the model must be at least 1.")
    texts = select_id_and_text(
        docs, id_col, text_col, held_out=coalesce(held_out, lit(False))
    )
    stats = texts.mapInArrow(_training_words, "word long, tokens long, bytes long")
    vocab_size, train_tokens, total_bytes = (
        stats.agg(count_distinct("word"), F.sum("tokens"), F.sum("bytes"))
        .fillna(0)
        .first()
    )
    distinct_tokens = vocab_size + (train_tokens > 0)

    def read_block(rows):
        return _ScoringBlock(
            rows, order, smoothing, fingerprint_bits, train_tokens, distinct_tokens
        )

    scores = map_with_counts(
        _salt_hot_ids(texts), total_bytes, read_block, _SCORES_SCHEMA, block_bytes
    )
    perplexity = F.pow(10.0, -col("score") / col("n_tokens"))
    return scores.withColumn("perplexity", perplexity).withColumnRenamed("id", id_col)


def _salt_hot_ids(texts: DataFrame) -> DataFrame:
    """Salt hot ids to avoid skew, since their rows may be identical and hash to one block."""
    hot_ids = find_large_groups(texts, ["id"], _MAX_UNSALTED_REPEATS)
    if hot_ids is None:
        return texts
    others, hot = (
        join_lookup(texts, hot_ids, ["id"], how) for how in ("left_anti", "left_semi")
    )
    salted = materialize_as_table(hot.withColumn("salt", monotonically_increasing_id()))
    return others.unionByName(salted, allowMissingColumns=True)


def _training_words(batches):
    """Yield each chunk's distinct training word hashes, then a row of token and byte counts."""
    for chunk in text_chunks(batches, BLOCK_BYTES):
        words = split_lowercase_words(
            chunk["text"].filter(pc.invert(chunk["held_out"]))
        )
        hashes = hash_strings(words.vocabulary).view(np.int64)
        nulls = pa.nulls(len(hashes), pa.int64())
        yield pa.record_batch({"word": hashes, "tokens": nulls, "bytes": nulls})
        sizes = {
            "tokens": [len(words.codes) + len(words.counts)],
            "bytes": [chunk.nbytes],
        }
        yield pa.record_batch({"word": pa.nulls(1, pa.int64()), **sizes})


class _ScoringBlock:
    def __init__(
        self,
        rows: pa.Table,
        order: int,
        smoothing: Smoothing,
        fingerprint_bits: int,
        train_tokens: int,
        distinct_tokens: int,
    ):
        words = split_lowercase_words(rows["text"])
        self.rows, self.lengths = rows, words.counts + 1
        self.ngrams = NGrams.of(words, ~rows["held_out"].to_numpy(), order)
        self.smoothing = smoothing
        self.fingerprint_bits = fingerprint_bits
        self.train_tokens = train_tokens
        self.distinct_tokens = distinct_tokens

    def tallies(self) -> list[HashCounts]:
        return [
            HashCounts(
                level.hashes, level.train_counts, self.fingerprint_bits if n else 64
            )
            for n, level in enumerate(self.ngrams.levels)
        ]

    def finish(self, totals: list[np.ndarray]) -> pa.Table:
        tokens = self.ngrams.tokens
        starts = offsets(self.lengths)[:-1]
        unigram = (totals[0] + 0.5) / (
            self.train_tokens + 0.5 * (self.distinct_tokens + 1)
        )
        automaton = BackoffAutomaton.compile(
            self.ngrams.levels, totals, unigram, self.smoothing
        )
        return pa.table(
            {
                "id": self.rows["id"],
                "held_out": self.rows["held_out"],
                "n_tokens": self.lengths,
                "n_known": np.add.reduceat(
                    (totals[0] > 0)[tokens], starts, dtype=np.int64
                ),
                "train_tokens": np.full(len(starts), self.train_tokens),
                "base_score": np.add.reduceat(np.log10(unigram)[tokens], starts),
                "score": np.add.reduceat(automaton.walk(tokens), starts),
            }
        )
