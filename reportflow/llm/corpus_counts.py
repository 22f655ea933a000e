"""Compute corpus-wide counts for the n-grams in each block of documents.

The naive plan explodes every n-gram into a row, aggregates, and joins the counts back. That
shuffles about twenty times the corpus size, and common n-grams skew the join. Instead, each block
sends each of its distinct keys once, sorted and compressed by hash range, and receives only the
counts in the same order: about four bytes per key in total.

Counts are summed by tree aggregation. Regardless of key skew or corpus size, no group receives
from more than ``2 ** fanout_bits`` senders or holds more than about one block's worth of keys.
"""

import math
from collections.abc import Callable, Iterable
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from reportflow.llm.arrays import offsets, release_memory

BLOCK_BYTES = 6 * 2**20
FANOUT_BITS = 8

_REQUEST = "sender long, receiver long, keys array<binary>, counts array<binary>"
_REPLY = "sender long, receiver long, totals array<binary>"


class HashCounts(NamedTuple):
    """64-bit hashes and a count for each.

    Hashes are truncated to their partition prefix plus the next ``bits`` bits. Keys that collide
    after truncation are counted as one, which at 32 bits overcounts about one key in 5,000.
    """

    keys: np.ndarray
    counts: np.ndarray
    bits: int = 64


class Block(Protocol):
    """A processor for one block of documents, built from its rows."""

    def tallies(self) -> list[HashCounts]:
        """Return the block's local counts, one entry per kind of key, independent of row order."""

    def finish(self, totals: list[np.ndarray]) -> pa.Table:
        """Return the block's result, given the corpus-wide count of each key from ``tallies``."""


class _TreeLevel(NamedTuple):
    """An aggregation tree level, which replaces one address digit with that digit of the key."""

    address_bits: int
    shift: int
    bits: int


def map_with_counts(
    texts: DataFrame,
    total_bytes: int,
    block_factory: Callable[[pa.Table], Block],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    fanout_bits: int = FANOUT_BITS,
) -> DataFrame:
    """Hash-partition ``texts`` into blocks and return the combined output of ``Block.finish``."""
    min_blocks = 2 * texts.sparkSession.sparkContext.defaultParallelism
    block_count = max(min_blocks, math.ceil(total_bytes / block_bytes))
    address_bits = (block_count - 1).bit_length()
    bit_bounds = (
        np.linspace(address_bits, 0, math.ceil(address_bits / fanout_bits) + 1)
        .astype(int)
        .tolist()
    )
    levels = [
        _TreeLevel(address_bits, low, high - low) for high, low in pairwise(bit_bounds)
    ]

    def request_counts(key, rows):
        release_memory()
        sorted_counts = []
        for keys, counts, bits in block_factory(rows).tallies():
            unused_bits = max(0, 64 - address_bits - bits)
            order = np.argsort(keys)
            sorted_counts.append(
                HashCounts(keys[order] >> unused_bits << unused_bits, counts[order])
            )
        return _build_requests(key[0].as_py(), sorted_counts, levels[0])

    def finish_block(rows, replies):
        release_memory()
        block, totals = block_factory(rows), []
        for kind, local_counts in enumerate(block.tallies()):
            totals.append(np.empty(len(local_counts.keys), np.int64))
            totals[-1][np.argsort(local_counts.keys)] = _totals(replies, kind)
        return block.finish(totals)

    blocks = texts.withColumn("block", pmod(xxhash64(*texts.columns), block_count))
    replies = _resolve_requests(
        blocks.groupBy("block").applyInArrow(request_counts, _REQUEST), levels[1:]
    )
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("sender"))
        .applyInArrow(finish_block, schema)
    )


def _resolve_requests(requests: DataFrame, levels: list[_TreeLevel]) -> DataFrame:
    """Aggregate requests through the remaining tree ``levels`` and reply with the totals."""

    def reply_directly(received):
        return _build_replies(received, lambda kind, merged: merged.counts)

    def forward_requests(key, received):
        return _build_requests(
            key[0].as_py(),
            [merged for merged, _ in _merge_requests(received)],
            levels[0],
        )

    def relay_replies(received, replies):
        return _build_replies(received, lambda kind, merged: _totals(replies, kind))

    groups = requests.groupBy("receiver")
    if not levels:
        return groups.applyInArrow(reply_directly, _REPLY)
    replies = _resolve_requests(
        groups.applyInArrow(forward_requests, _REQUEST), levels[1:]
    )
    return groups.cogroup(replies.groupBy("sender")).applyInArrow(relay_replies, _REPLY)


def _build_requests(
    sender: int, sorted_counts: list[HashCounts], level: _TreeLevel
) -> pa.Table:
    """Partition key-sorted counts into one request per value of this level's digit."""
    digits = np.arange(2**level.bits)
    mask = 2**level.bits - 1
    keys, counts = [], []
    for entry in sorted_counts:
        key_digits = (
            (entry.keys >> (64 - level.address_bits + level.shift)) & mask
        ).astype(np.int64)
        splits = np.searchsorted(key_digits, digits[1:])
        deltas = (
            np.diff(part, prepend=np.uint64(0)) for part in np.split(entry.keys, splits)
        )
        keys.append(_compress_arrays(deltas))
        counts.append(_compress_arrays(np.split(entry.counts, splits)))
    return pa.table(
        {
            "sender": np.full(len(digits), sender),
            "receiver": (sender & ~(mask << level.shift)) | (digits << level.shift),
            "keys": list(zip(*keys)),
            "counts": list(zip(*counts)),
        }
    )


def _merge_requests(
    requests: pa.Table,
) -> Iterable[tuple[HashCounts, list[np.ndarray]]]:
    """For each kind of key, yield the summed counts and each request's indices into them."""
    kinds = zip(
        zip(*requests["keys"].to_pylist()), zip(*requests["counts"].to_pylist())
    )
    for compressed_keys, compressed_counts in kinds:
        parts = [np.cumsum(deltas) for deltas in _decompress_arrays(compressed_keys)]
        keys, indices = np.unique(np.concatenate(parts), return_inverse=True)
        counts = np.zeros(len(keys), np.uint64)
        np.add.at(
            counts, indices, np.concatenate(_decompress_arrays(compressed_counts))
        )
        yield HashCounts(keys, counts), np.split(
            indices, offsets([len(part) for part in parts])[1:-1]
        )


def _build_replies(
    requests: pa.Table, get_totals: Callable[[int, HashCounts], np.ndarray]
) -> pa.Table:
    compressed = []
    for kind, (merged, request_indices) in enumerate(_merge_requests(requests)):
        totals = get_totals(kind, merged)
        compressed.append(
            _compress_arrays(totals[indices] for indices in request_indices)
        )
    addresses = {name: requests[name] for name in ("sender", "receiver")}
    return pa.table({**addresses, "totals": list(zip(*compressed))})


def _totals(replies: pa.Table, kind: int) -> np.ndarray:
    """Concatenate the totals returned to one sender, in the order of its sorted keys."""
    compressed = (
        totals[kind].as_py() for totals in replies.sort_by("receiver")["totals"]
    )
    return np.concatenate(_decompress_arrays(compressed))


def _compress_arrays(arrays: Iterable[np.ndarray]) -> list[bytes]:
    """Compress integer arrays by byte plane, so that unused bytes take almost no space."""
    compressor = zstandard.ZstdCompressor(level=1)
    planes = (values.astype("<u8").view(np.uint8).reshape(-1, 8).T for values in arrays)
    return [
        compressor.compress(np.ascontiguousarray(plane).tobytes()) for plane in planes
    ]


def _decompress_arrays(compressed: Iterable[bytes]) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        np.frombuffer(decompressor.decompress(data), np.uint8) for data in compressed
    )
    return [plane.reshape(8, -1).T.flatten().view("<u8") for plane in planes]
