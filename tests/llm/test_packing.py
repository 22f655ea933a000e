import os
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reportflow.llm.pack_plan import best_fit, plan_patterns
from reportflow.llm.packing import (
    TOKENIZER_FILE,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from reportflow.llm.tokens import TextEncoder
from tests.compare import make_df, collect_tuples
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    collect_multiset,
    random_text,
    with_clashing_columns,
)

CHARACTERS = " \n\t\xa0 .,!'sİßΣé😀7ǅ́\x1c"
FRAGMENTS = [
    *CHARACTERS,
    *"S_$<|>",
    "word",
    "Word",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "J̌",
]
TRICKY_TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def make_encoder(file_name, **options):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )
    return TextEncoder(tokenizer_json, **options)


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoder(request):
    encoder = make_encoder(request.param)
    assert encoder.by_word == (request.param == TOKENIZER_FILE)
    return encoder


@settings(deadline=None, max_examples=300)
@given(st.lists(TRICKY_TEXTS | st.text(), max_size=4))
def test_encoder_matches_tokenizer_ids(encoder, texts):
    expected = [
        encoder.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("text", ["İ.", "HADİ!?", "\u095b,", "\ufb2a."])
def test_encodes_punctuation_after_letter_that_normalizes_to_combining_mark(
    encoder, text
):
    expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert encoder.encode(pa.array([text])).to_pylist() == [expected]


@pytest.mark.parametrize("remembered_words", [0, 3, 200])
def test_full_cache_and_hash_collisions_do_not_change_token_ids(remembered_words):
    encoder = make_encoder(TOKENIZER_FILE, remembered_words=remembered_words)
    for seed in range(8):
        texts = [
            random_text(seed, 300),
            f"{random_text(seed % 3, 40).title()}?! No. {seed}, déjà vu.",
        ]
        expected = [
            encoder.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


@pytest.mark.parametrize("plan", [plan_patterns, best_fit])
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 9) | st.integers(1, 10**12)))
def test_plan_packs_each_piece_once_within_capacity(plan, counts):
    packed_counts = Counter()
    for lengths, repeats in plan(np.array([counts.get(n, 0) for n in range(25)])):
        assert repeats > 0 and sum(lengths) <= 24
        for length in lengths:
            packed_counts[length] += repeats
    assert packed_counts == counts


def test_exact_fit_patterns_use_fewer_sequences_than_best_fit():
    counts = np.bincount([5, 4, 3, 3, 3, 2], minlength=11)
    assert sorted(sorted(p.lengths) for p in plan_patterns(counts)) == [
        [2, 3, 5],
        [3, 3, 4],
    ]
    assert sum(pattern.repeats for pattern in best_fit(counts)) == 3


def test_pieces_are_packed_intact_and_contiguously(spark):
    capacity = 64
    tokenizer = make_encoder(TOKENIZER_FILE).tokenizer
    boundary_rows = [(1000 + n, "a " * n) for n in (62, 63, 64, 127)]
    rows = [(n, random_text(n, n % 50)) for n in range(200)] + [(7, "a b c")] * 150
    rows += boundary_rows + edge_case_rows()
    pieces = tokenize_pieces(
        with_clashing_columns(make_documents_df(spark, rows)), capacity=capacity
    )
    packed_df = pack_pieces(pieces, capacity, share_tokens=20_000)

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            expected[
                doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()
            ] += 1
    assert (
        collect_multiset(packed_df, "doc_id", "piece", "start", "length", "ids")
        == expected
    )

    sequences = defaultdict(bytes)
    for sequence_id, offset, ids in sorted(
        collect_tuples(packed_df, "sequence_id", "offset", "ids")
    ):
        assert 4 * offset == len(sequences[sequence_id])
        sequences[sequence_id] += ids
    assert max(map(len, sequences.values())) == 4 * capacity
    assert len(sequences) <= sum(map(len, sequences.values())) / (4 * capacity) + 2
    assert (
        dict(collect_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_pieces(make_documents_df(spark, []))).count() == 0


def test_oversized_or_null_piece_length_raises(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(make_df(spark, "length long", [(3,), (11,), (None,)]), capacity=10)
