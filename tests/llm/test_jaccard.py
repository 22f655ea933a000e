import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from reportflow.llm.jaccard import JaccardJoin, drop_near_duplicates
from reportflow.llm.shingles import Similarity, build_bitmaps
from tests.compare import collect_tuples
from tests.llm.corpora import (
    edge_case_rows,
    make_documents_df,
    expected_component_ids,
    collect_multiset,
    random_text,
    with_clashing_columns,
    words_of,
)


def make_shingles(text, width=5):
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def expected_similar_pairs(texts, similarity):
    shingle_sets = [make_shingles(text, similarity.words) for text in texts]
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
    )
    return {
        pair
        for pair in pairs
        if pair[2] and 100 * pair[2] >= similarity.percent * pair[3]
    }


def make_near_duplicate_texts():
    """Generate distinct texts by successive random edits, so many pairs are near the threshold."""
    rng, texts = random.Random(1), []
    for cluster_id, n_variants in enumerate([90, *[8] * 25]):
        versions = [random_text(cluster_id, rng.randint(12, 150), 5000).split()]
        for n in range(n_variants):
            words = list(rng.choice(versions))
            pos = rng.choice([0, len(words), rng.randrange(len(words))])
            inserted = random_text(f"{cluster_id} {n}", rng.randint(0, 4)).split()
            words[pos : pos + rng.randint(0, 2)] = inserted
            versions.append(words)
        texts += map(" ".join, versions)
    shared_prefix = random_text("passage", 70, 5000)
    texts += [f"{shared_prefix} {random_text(n, 4 + n % 12, 5000)}" for n in range(60)]
    texts = sorted(set(texts))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("similarity", "part_shingles"),
    [(Similarity(), 500_000), (Similarity(3, 55), 4_000)],
)
def test_groups_and_pairs_match_brute_force(spark, similarity, part_shingles):
    texts = make_near_duplicate_texts()
    expected_pairs = expected_similar_pairs(texts, similarity)
    join = JaccardJoin(
        make_documents_df(spark, enumerate(texts)), similarity, part_shingles
    )
    component_ids = expected_component_ids(
        range(len(texts)), [pair[:2] for pair in expected_pairs]
    )
    sizes = [len(make_shingles(text, similarity.words)) for text in texts]
    assert sorted(collect_tuples(join.groups())) == [
        (n, sizes[n], component_ids[n]) for n in range(len(texts))
    ]
    assert sorted(collect_tuples(join.pairs().pairs)) == sorted(expected_pairs)


def test_grouping_uses_inclusive_threshold_and_handles_edge_cases(spark):
    words = [f"w{n}" for n in range(15)]
    # A Jaccard similarity of 8/10 meets the threshold; 8/11 does not.
    boundary_rows = enumerate(
        map(" ".join, (words[:12], words[:14], [*"abc", *words[:12]])), 1
    )
    shared_id = [
        (7, random_text(1, 20)),
        (7, random_text(2, 20)),
        (8, random_text(1, 20)),
        (6, random_text(2, 20)),
    ]
    rows = [
        *boundary_rows,
        *shared_id,
        *edge_case_rows(),
        (9010, ""),
        (9011, random_text("nameless", 30)),
    ]
    join = JaccardJoin(with_clashing_columns(make_documents_df(spark, rows)))
    component_ids = {2: 1, 7: 6, 8: 6, 9005: 9004}
    expected = [
        (n, len(make_shingles(text)), component_ids.get(n, n)) for n, text in rows
    ]
    assert collect_multiset(join.groups()) == Counter(expected)
    assert {(8, 7), (7, 6), (7, 7), (9010, 9010)} <= set(
        collect_tuples(join.pairs().membership)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(0, 200)
    duplicates = [(n, text) for n in range(10, 400)]
    rows = [
        (5, text + " more"),
        (5, text + " more"),
        *duplicates,
        (1, None),
        (2, None),
        (None, text),
    ]
    docs = with_clashing_columns(make_documents_df(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_multiset(deduplicated_df, "doc_id") == Counter(
        [(5,), (1,), (2,), (None,)]
    )


def test_empty_input_returns_no_groups(spark):
    assert JaccardJoin(make_documents_df(spark, [])).groups().count() == 0


@given(*[st.sets(st.integers(0, 2**64 - 1), min_size=1, max_size=80)] * 3)
def test_bitmap_hamming_distance_never_exceeds_symmetric_difference(
    shared, left, right
):
    sets = [shared | left, shared | right]
    a, b = build_bitmaps([np.array(sorted(members), np.uint64) for members in sets])
    assert np.bitwise_count(a ^ b).sum() <= len(sets[0] ^ sets[1])
