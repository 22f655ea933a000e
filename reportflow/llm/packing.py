"""Pack documents into training sequences with minimal padding, splitting only oversized ones.

Packing is planned globally across the corpus. Only the histogram of piece lengths is collected to
the driver. The resulting plan is broadcast as a small slot table, and each piece is matched to a
slot by its length and its rank among pieces of that length.
"""

import os
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    from_json,
    get,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from reportflow.llm.arrays import offsets, segment_ids, text_chunks
from reportflow.llm.columns import select_id_and_text
from reportflow.llm.pack_plan import PackingPattern, plan_patterns
from reportflow.llm.tokens import TextEncoder
from reportflow.session import materialize_as_table

CAPACITY = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
# Target tokens per salt bucket when ranking, and the fixed per-piece overhead in tokens.
SHARE_TOKENS, _PIECE_TOKENS = 2**21, 512

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "first_sequence",
    "first_offset",
    "each",
]


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = CAPACITY,
    eos_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns the id, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). The tokenizer file is read once and broadcast; it defaults
    to ``TOKENIZER_FILE`` in the directory set by the TOKENIZER_DIR environment variable.

    A null or empty text yields one piece containing only ``eos_id``. Null ids pass through, and
    duplicate rows yield duplicate pieces. Other columns are ignored.
    """
    path = Path(tokenizer_path or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )

    def tokenize(batches):
        # Disable tokenizer threads, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for chunk in text_chunks(batches):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            yield _split_into_pieces(
                chunk["id"], encoder.encode(chunk["text"]), capacity, eos_id
            )

    pieces = select_id_and_text(docs, id_col, text_col).mapInArrow(
        tokenize, "id long, piece int, start long, length long, ids binary"
    )
    return pieces.withColumnRenamed("id", id_col)


def pack_pieces(
    pieces: DataFrame, capacity: int = CAPACITY, share_tokens: int = SHARE_TOKENS
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, based on ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by row hash, so the result is deterministic; duplicate rows are all packed. Existing
    ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError`` if a length is null
    or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64("*").alias("hash")
    hashed_df = materialize_as_table(
        pieces.select(struct("*").alias("row"), "length", row_hash)
    )
    counts = np.zeros(capacity + 1, np.int64)
    valid_length = when(col("length").between(1, capacity), col("length"))
    for length, count in hashed_df.groupBy(valid_length).count().collect():
        if length is None:
            raise ValueError(f"{count} pieces have no length from 1 to {capacity}.")
        counts[length] = count

    # Safe to broadcast: there are only a few slots per length, regardless of the piece count.
    slots_df = broadcast(spark.createDataFrame(_build_slots(plan_patterns(counts))))
    joined_df = _rank_within_length(hashed_df, counts, share_tokens).join(
        slots_df, "length"
    )
    return joined_df.filter("first_rank <= rank AND rank < end_rank").selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV each AS sequence_id",
        "first_offset + (rank - first_rank) % each * length AS offset",
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    return packed_df.groupBy("sequence_id").agg(
        aggregate(sorted_pieces["ids"], lit(b""), lambda acc, x: concat(acc, x)).alias(
            "ids"
        ),
        sorted_pieces["offset"].alias("offsets"),
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    sizes = encoded.value_lengths().to_numpy()
    token_ids = np.insert(
        encoded.flatten().to_numpy(), offsets(sizes)[1:], eos_id
    ).astype("<u4")
    piece_counts = sizes // capacity + 1
    doc_indices = segment_ids(piece_counts)
    piece_indices = np.arange(len(doc_indices)) - offsets(piece_counts)[doc_indices]
    lengths = np.minimum(sizes[doc_indices] + 1 - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": [
                ids.tobytes() for ids in np.split(token_ids, offsets(lengths)[1:-1])
            ],
        }
    )


def _build_slots(patterns: list[PackingPattern]) -> pa.Table:
    """Build the slot table: one rank range per run of ``each`` equal lengths in a pattern."""
    slots, next_rank, sequence_id = [], {}, 0
    for lengths, repeats in patterns:
        offset = 0
        for length, run in groupby(sorted(lengths, reverse=True)):
            run_size = len(list(run))
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + run_size * repeats
            slots.append(
                (length, first_rank, next_rank[length], sequence_id, offset, run_size)
            )
            offset += run_size * length
        sequence_id += repeats
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(list(columns), names=_SLOT_COLUMNS)


def _rank_within_length(
    df: DataFrame, counts: np.ndarray, share_tokens: int
) -> DataFrame:
    """Add each row's ``rank`` within its length. Frequent lengths are salted to avoid skew."""
    loads = counts * (np.arange(len(counts)) + _PIECE_TOKENS)
    n_buckets = from_json(lit(str((loads // share_tokens + 1).tolist())), "array<long>")
    salted_df = df.withColumn(
        "salt", pmod("hash", get(n_buckets, col("length").cast("int")))
    )
    base_rank = F.sum("count").over(Window.partitionBy("length").orderBy("salt")) - col(
        "count"
    )
    offsets_df = (
        salted_df.groupBy("length", "salt").count().withColumn("base", base_rank)
    )
    local_rank = row_number().over(Window.partitionBy("length", "salt").orderBy("hash"))
    ranked_df = salted_df.withColumn("rank", local_rank - 1).join(
        offsets_df, ["length", "salt"]
    )
    return ranked_df.withColumn("rank", col("base") + col("rank"))
