"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts and compute each shingle's document frequency over the corpus.
2. Apply length and prefix filters: two sets can match only if they are similar in size and share
   one of their rarest shingles. A document is assigned to a tile (a candidate block) for each such
   shingle and size band: as a *host* (build side) in its own band, and as a *visitor* (probe side)
   in the bands of candidates no larger than itself. Most documents are assigned to no tile.
3. Merge tiles that have the same leader host, and split large tiles into parts of bounded size.
4. Within each part, prune pairs using an upper bound on their overlap from hashed bitmaps, then
   verify the remaining candidates by intersecting their sorted arrays.

There are no false negatives, barring collisions of the 64-bit shingle hashes.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    octet_length,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from reportflow.llm.columns import select_id_and_text
from reportflow.llm.components import component_roots, with_root
from reportflow.llm.corpus_counts import map_with_counts
from reportflow.llm.shingles import ShingleBlock, Similarity, tile_links
from reportflow.llm.tiles import PARTS, split_tiles
from reportflow.operators.joins import join_lookup, broadcast_if_small
from reportflow.session import materialize_as_table

# Shingle budget for each side of a tile part. Every document adds a fixed overhead to its shingle
# count, which also bounds the number of tiny documents per part.
PART_SHINGLES = 500_000
_DOCUMENT_SHINGLES = 200

_BLOCK_BYTES = 4 * 2**20
_LINK_COLUMNS = ["host", "visitor", "intersection_size", "union_size"]


class SimilarPairs(NamedTuple):
    """Matching pairs of distinct texts, and a mapping from documents to representative ids."""

    pairs: DataFrame
    membership: DataFrame


class JaccardJoin:
    """Blocks a corpus into tiles for computing near-duplicate groups or similar pairs.

    Null and blank texts have no shingles and never match, even each other. Rows with null ids get
    a shingle count but are not matched. Rows that share an id form one node, regardless of text.
    Every input row has one row in ``groups`` and in ``membership``. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity = Similarity(),
        part_shingles: int = PART_SHINGLES,
        id_col: str = "doc_id",
        text_col: str = "text",
    ):
        self.similarity = similarity
        self.part_shingles = part_shingles
        self.id_col = id_col
        texts = select_id_and_text(docs, id_col, text_col)
        texts = texts.withColumn("digest", unhex(substring(sha2("text", 256), 1, 32)))
        metadata = materialize_as_table(
            texts.select("id", "digest", octet_length("text").alias("bytes"))
        )
        duplicate_digests = (
            metadata.groupBy("digest").count().filter("count > 1").select("digest")
        )
        duplicate_digests = broadcast_if_small(materialize_as_table(duplicate_digests))
        duplicate_groups = texts.join(duplicate_digests, "digest", "left_semi").groupBy(
            "digest"
        )
        distinct_texts = texts.join(
            duplicate_digests, "digest", "left_anti"
        ).unionByName(
            duplicate_groups.agg(F.min("id").alias("id"), first("text").alias("text"))
        )

        total_bytes = metadata.agg(F.sum(col("bytes") + 64)).first()[0] or 0
        read_block = partial(ShingleBlock, similarity=similarity)
        self._sets = materialize_as_table(
            map_with_counts(
                distinct_texts,
                total_bytes,
                read_block,
                ShingleBlock.SCHEMA,
                _BLOCK_BYTES,
            )
        )
        set_sizes = self._sets.select("digest", "size", col("id").alias("first"))
        representative_id = when(
            (col("size") > 0) & col("id").isNotNull(), col("first")
        )
        self._documents = materialize_as_table(
            metadata.join(set_sizes, "digest").select(
                "id", "size", coalesce(representative_id, "id").alias("first")
            )
        )
        self._members = materialize_as_table(self._tile_members())

    def groups(self) -> DataFrame:
        """Return each row's id, ``n_shingles`` and ``component_id`` (its component's lowest id).

        Visitors are first compared only with their tile's leader. This connects most of each
        near-duplicate group in linear time, and only documents still in different connected
        components are compared further.
        """
        is_leader = col("id") == col("tile")
        star_members = self._members.withColumns(
            {"is_host": is_leader, "root": col("id")}
        )
        roots = component_roots(
            self._compare(star_members, ["tile"], True).select("host", "visitor")
        )

        leader_roots = roots.toDF("tile", "leader_root")
        members = with_root(self._members, roots).join(leader_roots, "tile", "left")
        is_disconnected = col("root") != coalesce("leader_root", "tile")
        # Compare hosts disconnected from the leader with all visitors, and other hosts only with
        # disconnected visitors.
        subgroups = (
            when(col("is_host"), array(is_disconnected))
            .when(is_disconnected, lit([True, False]))
            .otherwise(lit([True]))
        )
        candidates = _assign_join_roles(members).withColumn(
            "hosts_apart", explode(subgroups)
        )
        edges = self._compare(candidates, ["tile", "hosts_apart"], True).select(
            "host", "visitor"
        )
        roots = component_roots(
            edges.union(roots).union(self._documents.select("id", "first"))
        )
        return with_root(self._documents, roots).select(
            col("id").alias(self.id_col),
            col("size").alias("n_shingles"),
            col("root").alias("component_id"),
        )

    def pairs(self) -> SimilarPairs:
        """Return all matching pairs of distinct texts, up to n^2 / 2 for n near duplicates.

        ``pairs`` has ``left_id`` < ``right_id``, ``intersection_size`` and ``union_size``.
        ``membership`` has each row's id and ``representative_id``, the lowest id with that text.
        """
        members = _assign_join_roles(self._members.withColumn("root", col("id")))
        pairs = self._compare(members, ["tile"], False).select(
            least("host", "visitor").alias("left_id"),
            greatest("host", "visitor").alias("right_id"),
            "intersection_size",
            "union_size",
        )
        membership = self._documents.select("id", "first").toDF(
            self.id_col, "representative_id"
        )
        return SimilarPairs(pairs.distinct(), membership)

    def _tile_members(self) -> DataFrame:
        """Return tile assignments: ``tile`` (the leader's id), ``id``, ``size``, ``may_host``."""
        percent = self.similarity.percent
        size = col("size")

        def to_band(value: Column) -> Column:
            return floor(log(value) / math.log(max(100 / percent, 1.1))).cast("int")

        # Positional filter: the overlap is limited to the shingles from the first shared one on.
        max_overlap = size - col("unshared") - col("pos")
        max_match_size = floor(max_overlap * (100 + percent) / percent) - size
        min_match_size = ceil(size * percent / 100)
        bands = sequence(to_band(min_match_size), to_band(least(size, max_match_size)))
        entries = (
            self._sets.filter("id IS NOT NULL")
            .select(
                "id", "size", "unshared", posexplode("prefix").alias("pos", "shingle")
            )
            .filter(max_match_size >= min_match_size)
            .withColumn("band", explode(bands))
            .withColumn(
                "may_host", (max_match_size >= size) & (col("band") == to_band(size))
            )
        )
        # The host with the lowest fraction of unshared shingles is most likely to match the rest.
        leaders = (
            entries.filter("may_host")
            .groupBy("shingle", "band")
            .agg(F.min(struct(col("unshared") / size, "id"))["id"].alias("tile"))
        )
        return (
            join_lookup(entries, leaders, ["shingle", "band"], "inner")
            .groupBy("tile", "id")
            .agg(F.max("size").alias("size"), F.max("may_host").alias("may_host"))
        )

    def _compare(
        self, members: DataFrame, keys: list[str], spanning: bool
    ) -> DataFrame:
        """Return the matching host-visitor pairs within each group of ``members``."""
        similarity = self.similarity

        def compare_part(part):
            edges = np.array(list(tile_links(part, similarity, spanning)), np.int64)
            return pa.table(list(edges.reshape(-1, 4).T), names=_LINK_COLUMNS)

        def count_parts(side: Column) -> Column:
            shingles = F.sum(when(side, col("size") + _DOCUMENT_SHINGLES))
            return ceil(shingles / self.part_shingles)

        is_host = col("is_host")
        part_counts = members.groupBy(*keys).agg(
            count_parts(is_host).alias("host_parts"),
            count_parts(~is_host).alias("visitor_parts"),
        )
        shingle_sets = self._sets.filter("shingles IS NOT NULL").select(
            "id", "shingles"
        )
        rows = join_lookup(members, part_counts.dropna(), keys, "inner").join(
            shingle_sets, "id"
        )
        return (
            split_tiles(rows, col("id"))
            .select(*keys, *PARTS, "id", "root", "is_host", "shingles")
            .groupBy(*keys, *PARTS)
            .applyInArrow(
                compare_part, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
            )
        )


def _assign_join_roles(members: DataFrame) -> DataFrame:
    """Emit a visitor row for every member, plus a host row where ``may_host`` is true."""
    roles = when(col("may_host"), lit([True, False])).otherwise(lit([False]))
    return members.withColumn("is_host", explode(roles))


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate ``docs``, keeping the row with the lowest id in each near-duplicate group.

    Ties on id are broken by the text that sorts first. Rows with null ids belong to no group and
    are always kept. Columns are unchanged.
    """
    groups = JaccardJoin(docs, similarity, id_col=id_col, text_col=text_col).groups()
    ids_to_dedupe = materialize_as_table(
        groups.toDF("id", "size", "root")
        .groupBy("id", (col("id") == col("root")).alias("is_lowest"))
        .count()
        .filter("id IS NOT NULL AND (count > 1 OR NOT is_lowest)")
    )
    rows = select_id_and_text(docs, id_col, text_col, row=struct("*"))
    deduped = rows.join(
        broadcast_if_small(ids_to_dedupe.select("id")), "id", "left_anti"
    ).select("row")
    tied_ids = ids_to_dedupe.filter("is_lowest").select("id")
    if not tied_ids.isEmpty():
        tied_rows = rows.join(broadcast_if_small(tied_ids), "id", "left_semi")
        deduped = deduped.union(
            tied_rows.groupBy("id").agg(min_by("row", "text")).drop("id")
        )
    return deduped.select("row.*")
