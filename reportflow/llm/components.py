"""Find the connected components of a graph of ids."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from reportflow.operators.chains import connected_groups
from reportflow.session import materialize_as_table

MAX_EDGES_PER_TASK = 1_000_000


def local_component_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the edges ``left`` - ``right`` and the lowest node each can reach."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = np.split(endpoints, 2)
    root = np.arange(len(nodes))
    while (unmerged := root[a] != root[b]).any():
        a, b = root[a[unmerged]], root[b[unmerged]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    return nodes, nodes[root]


def component_roots(
    edges: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` to its ``root``, the lowest id in its connected component.

    ``edges`` has two id columns; edges with a null endpoint are ignored. Edges are counted first:
    up to ``max_task_edges`` are processed in a single task, and larger graphs use distributed
    contraction. Both paths return the same rows.
    """

    def find_roots(batches):
        if batches := list(batches):
            endpoints = pa.Table.from_batches(batches).columns
            nodes, roots = local_component_roots(
                *(column.to_numpy() for column in endpoints)
            )
            yield pa.record_batch({"id": nodes, "root": roots}).filter(nodes != roots)

    edges = materialize_as_table(
        edges.toDF("node", "target").filter(col("node") != col("target"))
    )
    if edges.count() > max_task_edges:
        return connected_groups(edges).toDF("id", "root")
    return materialize_as_table(
        edges.coalesce(1).mapInArrow(find_roots, "id long, root long")
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each row's component ``root``, defaulting to its own ``id`` if not in ``roots``."""
    return df.join(roots, "id", "left").withColumn("root", coalesce("root", "id"))
