"""Cluster near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Exact duplicates are collapsed into one vector with a count. Each remaining vector is indexed in
its nearest (home) cell, and queries the nearby cells that the traversal reaches. Column and field
names call these roles *host* and *visitor*. A query probes only cells with an id at or above its
home cell's, so each pair is compared at most once and links can be counted without being listed.
Consecutive cells form a tile, to which a query is shuffled once; skewed tiles are partitioned.

A large cluster of near-duplicates would still take quadratic time. To avoid this, members of a
dense core, which are known to be linked, are only compared with vectors outside the core.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exists,
    explode,
    expr,
    first,
    forall,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    unhex,
    when,
)

from reportflow.llm.arrays import (
    to_matrix,
    offsets,
    segment_ids,
    run_bounds,
    run_starts,
)
from reportflow.llm.components import component_roots, local_component_roots, with_root
from reportflow.llm.dense_cores import DenseCores
from reportflow.llm.multi_index import MultiIndex, normalize_rows
from reportflow.llm.sampling import sample_by_hash
from reportflow.llm.tiles import PARTS, split_tiles
from reportflow.operators.joins import join_lookup
from reportflow.session import materialize_as_table

_BATCH_ROWS = 1024
_TILE_SCHEMA = "tile long, is_host boolean, host_parts long, visitor_parts long"
_RESULT_SCHEMA = "slot long, links long, id long, root long"


@dataclass(frozen=True)
class IndexSettings:
    """Index training and partitioning settings. Every vector is indexed regardless of these.

    ``recall`` is the target recall for links at exactly the threshold; it is higher for more
    similar pairs. Codebooks are trained on at most ``sample_values`` scalar values, and grow up to
    ``max_centroids`` to keep about ``cell_vectors`` vectors per cell. A tile partition holds about
    ``part_values`` scalar values of query vectors, and an eighth as many of indexed vectors.
    """

    recall: float = 0.97
    sample_values: int = 2**21
    max_centroids: int = 1024
    cell_vectors: int = 32
    part_values: int = 2**21


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Returns each row's id, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the lowest id in its connected component) and ``kept`` (whether that id is its own). Every
    link is verified, but a few may be missed; see ``IndexSettings`` and ``measure_recall``.

    Rows with a null id, and vectors that are null, empty or zero or contain a null or non-finite
    value, have no links and are kept. Only vectors of the same dimension are compared. Duplicate
    rows are linked to each other, and rows that share an id share a component. Other columns
    are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("The threshold must lie between 0 and 1.")
    vectors = _prepare_vectors(embeddings, id_col, vector_col)
    vectors = vectors.withColumn(
        "digest", unhex(sha2(col("vector").cast("string"), 256))
    )
    distinct = materialize_as_table(
        vectors.filter("vector IS NOT NULL")
        .groupBy("digest")
        .agg(F.min("id"), F.count("*"), first("vector"))
        .toDF("digest", "id", "copies", "vector")
        .withColumns({"slot": monotonically_increasing_id(), "length": size("vector")})
    )
    results_by_dim = [
        _search_tiles(
            distinct.filter(col("length") == dim), count, dim, threshold, settings
        )
        for dim, count in distinct.groupBy("length")
        .count()
        .filter("count > 1")
        .collect()
    ]
    empty_df = embeddings.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    results = (
        materialize_as_table(reduce(DataFrame.union, results_by_dim))
        if results_by_dim
        else empty_df
    )

    link_counts = results.groupBy("slot").agg(F.sum("links").alias("links"))
    digest_stats = distinct.join(link_counts, "slot", "left").select(
        "digest",
        col("id").alias("first"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    row_stats = materialize_as_table(
        join_lookup(vectors.select("id", "digest"), digest_stats, ["digest"]).drop(
            "digest"
        )
    )
    roots = component_roots(
        results.select("id", "root").union(row_stats.select("id", "first"))
    )
    return with_root(row_stats, roots).select(
        col("id").alias(id_col),
        coalesce("n_links", lit(0)).alias("n_links"),
        col("root").alias("component_id"),
        col("id").eqNullSafe(col("root")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = 0.95,
    max_queries: int = 2000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> float:
    """Estimate the fraction of true links counted in ``results``, or return 1 if there are none.

    A hash sample of ``max_queries`` rows is compared with all rows by brute force, in batches.
    Assumes that ids are unique.
    """
    vectors = _prepare_vectors(embeddings, id_col, vector_col).filter(
        "vector IS NOT NULL"
    )
    queries = materialize_as_table(
        sample_by_hash(vectors, col("id"), vectors.count(), max_queries)
    )
    queries_by_dim = _unit_vectors_by_dimension(queries.toArrow())

    def count_matches(batches):
        for batch in _slice_batches(batches):
            for dim, unit_vectors in _unit_vectors_by_dimension(batch).items():
                if dim in queries_by_dim:
                    matches = np.count_nonzero(
                        unit_vectors @ queries_by_dim[dim].T >= threshold
                    )
                    yield pa.record_batch({"matches": [int(matches)]})

    matches = (
        vectors.mapInArrow(count_matches, "matches long")
        .agg(F.sum("matches"))
        .first()[0]
    )
    expected_links = (matches or 0) - queries.count()
    query_results = results.join(
        broadcast(queries.select(col("id").alias(id_col))), id_col, "left_semi"
    )
    return (
        query_results.agg(F.sum("n_links")).first()[0] / expected_links
        if expected_links
        else 1.0
    )


def _prepare_vectors(embeddings: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector``, setting the vector to null if either is invalid."""
    vector = col(vector_col)
    is_valid = (
        col(id_col).isNotNull()
        & forall(vector, lambda x: F.abs(x) < math.inf)
        & exists(vector, lambda x: x != 0)
    )
    return embeddings.select(
        col(id_col).cast("long").alias("id"), when(is_valid, vector).alias("vector")
    )


def _unit_vectors_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, np.ndarray]:
    dims = pc.list_value_length(rows["vector"])
    return {
        dim: _unit_vectors(rows.filter(pc.equal(dims, dim)))
        for dim in pc.unique(dims).to_pylist()
    }


def _search_tiles(
    distinct: DataFrame, count: int, dim: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Run a tiled similarity search over ``count`` distinct vectors of dimension ``dim``."""
    sample_rows = max(settings.sample_values // dim, 2)
    sample = sample_by_hash(distinct, col("digest"), count, sample_rows).select(
        "vector"
    )
    sample = _unit_vectors(sample.toArrow())
    num_centroids = min(
        math.isqrt(count // settings.cell_vectors) + 1,
        settings.max_centroids,
        len(sample),
    )
    index = MultiIndex.fit(sample, num_centroids, threshold, settings.recall)
    cores = DenseCores.find(sample, threshold)

    def assign_cells(batches):
        for batch in _slice_batches(batches):
            unit_vectors = _unit_vectors(batch)
            core, (rows, cells) = cores.of(unit_vectors), index.traverse(unit_vectors)
            # Core members have no home cell (-1), so the filter below keeps all their probes.
            home_cells = np.where(core < 0, cells[: len(batch)], -1)
            order = np.lexsort((cells, rows))
            order = order[cells[order] >= home_cells[rows[order]]]
            probes = pa.ListArray.from_arrays(run_bounds(rows[order]), cells[order])
            yield pa.record_batch(
                {
                    **_columns_by_name(batch),
                    "core": core,
                    "home": home_cells,
                    "cells": probes,
                }
            )

    vectors = distinct.select("slot", "id", "copies", "vector")
    schema = f"{vectors.schema.toDDL()}, core long, home long, cells array<long>"
    assigned = materialize_as_table(vectors.mapInArrow(assign_cells, schema))
    # Collects one row per cell, so at most max_centroids squared rows.
    cell_counts = (
        assigned.select("home", explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(expr("count_if(cell = home) AS hosts"), F.count("*").alias("visits"))
        .filter("hosts > 0")
        .toArrow()
    )
    layout = _Layout.of(cell_counts, num_centroids, max(settings.part_values // dim, 8))
    routed = assigned.mapInArrow(
        lambda batches: layout.route(batches), f"{schema}, {_TILE_SCHEMA}"
    )
    partitions = split_tiles(routed, col("slot")).groupBy("tile", *PARTS)
    verified = partitions.applyInArrow(
        lambda partition: _verify_candidates(partition, threshold), _RESULT_SCHEMA
    )
    return verified.union(_links_within_cores(assigned.filter("core >= 0")))


def _links_within_cores(members: DataFrame) -> DataFrame:
    """Count each member's links to the rest of its core. Broadcasts at most about 1,000 cores."""
    cores = members.groupBy("core").agg(
        F.sum("copies").alias("rows"), F.min("id").alias("root")
    )
    members = members.join(broadcast(cores), "core")
    return members.selectExpr("slot", "rows - copies AS links", "id", "root")


def _unit_vectors(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return normalize_rows(to_matrix(rows["vector"]))


def _columns_by_name(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    return dict(zip(batch.column_names, batch.columns))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield batch.slice(start, _BATCH_ROWS)


@dataclass(frozen=True)
class _Layout:
    """The cell-to-tile mapping (-1 for empty cells) and the partition counts of each tile."""

    tile_of: np.ndarray
    host_parts: np.ndarray
    visitor_parts: np.ndarray

    @classmethod
    def of(
        cls, cell_counts: pa.Table, num_centroids: int, queries_per_part: int
    ) -> "_Layout":
        cells, sizes, probes = (
            column.to_numpy() for column in cell_counts.sort_by("cell").columns
        )
        indexed_per_part = queries_per_part // 8
        # Give each oversized cell its own tile, so that only its queries are replicated.
        is_tile_start = run_starts(offsets(sizes)[:-1] // indexed_per_part) | (
            sizes > indexed_per_part
        )
        tile_of = np.full(num_centroids * num_centroids, -1)
        starts = np.flatnonzero(is_tile_start)
        tile_of[cells] = np.cumsum(is_tile_start) - 1
        host_parts = np.maximum(np.add.reduceat(sizes, starts) // indexed_per_part, 1)
        return cls(
            tile_of, host_parts, -(-np.add.reduceat(probes, starts) // queries_per_part)
        )

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each vector once for its home cell and once per probed tile with its cells there."""
        for batch in _slice_batches(batches):
            home_cells = batch["home"].to_numpy()
            yield self._addressed(
                batch,
                np.flatnonzero(home_cells >= 0),
                home_cells[home_cells >= 0],
                True,
            )
            rows, cells = _explode_cells(batch["cells"])
            is_nonempty = self.tile_of[cells] >= 0
            yield self._addressed(batch, rows[is_nonempty], cells[is_nonempty], False)

    def _addressed(
        self,
        batch: pa.RecordBatch,
        rows: np.ndarray,
        cells: np.ndarray,
        is_indexed: bool,
    ) -> pa.RecordBatch:
        bounds = run_bounds(rows * len(self.host_parts) + self.tile_of[cells])
        tiles = self.tile_of[cells[bounds[:-1]]]
        return pa.record_batch(
            {
                **_columns_by_name(batch.take(rows[bounds[:-1]])),
                "cells": pa.ListArray.from_arrays(bounds, cells),
                "tile": tiles,
                "is_host": np.full(len(tiles), is_indexed),
                "host_parts": self.host_parts[tiles],
                "visitor_parts": self.visitor_parts[tiles],
            }
        )


def _explode_cells(cells: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten the cell lists into parallel arrays of row indices and cell ids."""
    return segment_ids(cells.value_lengths().to_numpy()), cells.flatten().to_numpy()


def _verify_candidates(partition: pa.Table, threshold: float) -> pa.Table:
    """Return each linked vector's link count and component root within one tile partition."""
    unit_vectors = _unit_vectors(partition)
    slots, ids, copies, home_cells, is_indexed = (
        partition[name].to_numpy()
        for name in ("slot", "id", "copies", "home", "is_host")
    )
    rows, cells = _explode_cells(partition["cells"].combine_chunks())
    order = np.argsort(cells, kind="stable")
    rows, cells = rows[order], cells[order]

    link_counts = np.zeros(len(partition), np.int64)
    forest = [np.empty((2, 0), np.int64)]
    for start, end in pairwise(run_bounds(cells)):
        cell_rows = rows[start:end]
        indexed = cell_rows[is_indexed[cell_rows]]
        all_queries = cell_rows[~is_indexed[cell_rows]]
        for offset in range(0, len(all_queries), _BATCH_ROWS // 2):
            queries = all_queries[offset : offset + _BATCH_ROWS // 2]
            adjacency = unit_vectors[queries] @ unit_vectors[indexed].T >= threshold
            in_home_cell = home_cells[queries] == cells[start]
            adjacency[in_home_cell] &= (
                slots[queries[in_home_cell], None] < slots[indexed]
            )
            if (has_link := adjacency.any(axis=1)).any():
                queries = queries[has_link]
                adjacency = adjacency[has_link]
                link_counts[queries] += adjacency @ copies[indexed]
                link_counts[indexed] += copies[queries] @ adjacency
                forest.append(_spanning_links(adjacency, ids[queries], ids[indexed]))
    nodes, roots = local_component_roots(*np.concatenate(forest, axis=1))
    matched = np.flatnonzero(link_counts)
    roots = roots[np.searchsorted(nodes, ids[matched])]
    return pa.table(
        {
            "slot": slots[matched],
            "links": link_counts[matched],
            "id": ids[matched],
            "root": roots,
        }
    )


def _spanning_links(
    adjacency: np.ndarray, query_ids: np.ndarray, indexed_ids: np.ndarray
) -> np.ndarray:
    """Reduce ``adjacency`` to one (id, root) column per linked id, preserving its components."""
    first_match = adjacency.argmax(axis=1)
    order = np.argsort(first_match)
    starts = run_bounds(first_match[order])[:-1]
    groups, neighbors = np.nonzero(np.logical_or.reduceat(adjacency[order], starts))
    left = np.concatenate([query_ids, indexed_ids[neighbors]])
    right = indexed_ids[
        np.concatenate([first_match, first_match[order][starts][groups]])
    ]
    return np.array(local_component_roots(left, right))
