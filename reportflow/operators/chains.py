"""Resolve link chains and find connected components in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from reportflow.operators.joins import join_lookup
from reportflow.session import materialize_as_table


def follow_chains(links: DataFrame) -> DataFrame:
    """Resolve each ``node`` to the end of its chain, given a single ``target`` per node.

    Returns ``node``, the terminal ``target`` and the number of ``hops``. The last two are null for
    nodes in or leading into a cycle. Pointer jumping doubles the distance covered each iteration,
    so once an iteration resolves no new chain, none of the remaining chains terminates.
    """
    is_unresolved = col("is_open")
    non_terminal_df = links.select(
        col("node").alias("target"), lit(True).alias("goes_on")
    )
    paths_df = materialize_as_table(
        join_lookup(links, non_terminal_df, ["target"]).select(
            "node",
            "target",
            lit(1).cast("long").alias("hops"),
            col("goes_on").isNotNull().alias("is_open"),
        )
    )
    previous_count = None
    while (unresolved_count := paths_df.filter(is_unresolved).count()) not in (
        0,
        previous_count,
    ):
        next_paths_df = paths_df.toDF(
            "target", "next_target", "next_hops", "next_is_open"
        )
        extended_df = (
            paths_df.filter(is_unresolved)
            .join(next_paths_df, "target")
            .select(
                "node", "next_target", col("hops") + col("next_hops"), "next_is_open"
            )
        )
        paths_df = materialize_as_table(
            paths_df.filter(~is_unresolved).union(extended_df)
        )
        previous_count = unresolved_count
    return paths_df.select(
        "node",
        *(when(~is_unresolved, col(name)).alias(name) for name in ("target", "hops")),
    )


def connected_groups(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` holds undirected edges as ``node`` and ``target``. Each iteration links every node to
    its smallest neighbour, if smaller than itself, and contracts the resulting trees to their roots.
    This at least halves the number of linked nodes every two iterations. Adjacency lists are never
    built, so a high-degree node costs no more than any other.
    """
    root_mappings = []
    edges = materialize_as_table(_canonicalize_edges(edges))
    while not edges.isEmpty():
        min_neighbours_df = edges.groupBy("node").agg(F.min("target").alias("target"))
        roots_df = follow_chains(min_neighbours_df).select("node", "target")
        root_mappings.append(roots_df)
        edges = materialize_as_table(
            _canonicalize_edges(
                _relabel(_relabel(edges, "node", roots_df), "target", roots_df)
            )
        )
    components_df = root_mappings.pop() if root_mappings else edges
    for roots_df in reversed(root_mappings):
        components_df = materialize_as_table(
            _relabel(roots_df, "target", components_df).unionByName(components_df)
        )
    return components_df.select("node", col("target").alias("root"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient edges from the larger node to the smaller, and deduplicate."""
    endpoint_cols = ("node", "target")
    return (
        edges.filter(col("node") != col("target"))
        .select(
            greatest(*endpoint_cols).alias("node"),
            least(*endpoint_cols).alias("target"),
        )
        .distinct()
    )


def _relabel(edges: DataFrame, endpoint_col: str, roots_df: DataFrame) -> DataFrame:
    """Replace each node in ``endpoint_col`` with its root, if it has one."""
    lookup_df = roots_df.select(
        col("node").alias(endpoint_col), col("target").alias("root")
    )
    return (
        edges.join(lookup_df, endpoint_col, "left")
        .withColumn(endpoint_col, coalesce("root", endpoint_col))
        .drop("root")
    )
