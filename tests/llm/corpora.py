"""Small synthetic corpora and pure-Python reference implementations of the operators."""

import random
import re
import string
from collections import Counter

from pyspark.sql.functions import lit

from reportflow.llm.datasets import SCHEMAS
from tests.compare import make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = "id row size hash digest block root score copies length key".split()


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


def random_text(seed, num_words, vocab_size=400):
    """Generate random alphabetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    ranks = rng.choices(
        range(vocab_size), [1 / (n + 3) for n in range(vocab_size)], k=num_words
    )
    return " ".join(
        "w" + "".join("aeioubdkmr"[int(d)] for d in str(rank)) for rank in ranks
    )


def make_documents_df(spark, rows):
    """Build a documents DataFrame from ``(doc_id, text[, source])`` tuples."""
    return make_df(spark, SCHEMAS["documents"], make_document_rows(rows))


def make_document_rows(rows):
    return [
        (doc_id, text, "en", source[0] if source else "web", text and len(text) or 0)
        for doc_id, text, *source in rows
    ]


def with_clashing_columns(df):
    return df.withColumns(
        {name: lit("other") for name in (*CLASHING_COLUMNS, "odd.name")}
    )


def edge_case_rows():
    """Return rows with null, blank, short, very long or duplicate text and null or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\v\f "),
        (9004, "One"),
        (9005, "oNE"),
        (9006, "É é 😀 \x1c x y\x00z"),
        (9007, random_text("long", 60_000)),
        (9008, "x" * 200_000),
        (9009, random_text("twice", 30)),
        (9009, random_text("twice", 30)),
        (None, random_text("nameless", 30)),
        (-(2**62), random_text("low", 30)),
    ]


def expected_component_ids(nodes, edges):
    """Map each node to the minimum node ID in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def collect_multiset(df, *columns):
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_worker(df):
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
