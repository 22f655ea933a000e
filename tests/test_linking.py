"""Tests for chain resolution, connected components and name grouping against brute-force results."""

import random
from collections import Counter
from itertools import combinations

import pytest

from reportflow.analytics.operator_names import spelling_groups
from reportflow.operators.chains import connected_groups, follow_chains
from reportflow.queries.records import operator_spelling_groups
from tests.builders import record
from tests.compare import assert_same_rows, make_df, load_table, collect_tuples

EDGE_SCHEMA = "node bigint, target bigint"


def expected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    shorter, longer = sorted((a, b), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def expected_spelling_groups(operators):
    counts = Counter(
        name.strip().upper() for name in operators if name and name.strip()
    )
    groups = expected_components(
        counts, (pair for pair in combinations(counts, 2) if one_edit_apart(*pair))
    )
    return [
        (
            name,
            counts[name],
            min(group, key=lambda variant: (-counts[variant], variant)),
            len(group),
        )
        for name, group in groups.items()
    ]


def test_follow_chains_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(-3000, 70)]
    cycles = [(100, 101), (101, 100), (99, 100), (200, 201), (201, 202), (202, 200)]
    expected = [(n, 70, 70 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]
    assert_same_rows(
        collect_tuples(follow_chains(make_df(spark, EDGE_SCHEMA, chain + cycles))),
        expected,
    )


@pytest.mark.parametrize("follow", [follow_chains, connected_groups])
def test_empty_edge_list_returns_no_rows(spark, follow):
    assert follow(make_df(spark, EDGE_SCHEMA, [])).collect() == []


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(200), 200)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(300, 400))]
    edges += [(rng.randrange(500, 700), rng.randrange(500, 700)) for _ in range(120)]
    components = expected_components(range(1000), edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        collect_tuples(connected_groups(make_df(spark, EDGE_SCHEMA, edges))), expected
    )


def test_spelling_groups_on_edge_case_names(spark):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("ab\U0001f6e2 \xdf", k=rng.randint(0, 7)))
        for _ in range(250)
    ]
    names += [None, "XYZW", "XZYW", "q" * 600, "q" * 300 + "r" + "q" * 300]
    records_df = make_df(
        spark, "raw_records", [record(n, operator=name) for n, name in enumerate(names)]
    )
    assert_same_rows(
        collect_tuples(spelling_groups(records_df)), expected_spelling_groups(names)
    )


def test_spelling_groups_on_sample_records(spark, data_dir):
    expected = expected_spelling_groups(
        load_table(data_dir, "raw_records")["operator"].to_pylist()
    )
    assert_same_rows(
        collect_tuples(operator_spelling_groups(spark, data_dir)), expected
    )
