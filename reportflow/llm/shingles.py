"""Build word shingle sets for a block of documents and compare them within a join tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from reportflow.llm.arrays import chain_hash, offsets, segment_ids, run_starts, spans
from reportflow.llm.corpus_counts import HashCounts
from reportflow.llm.words import split_lowercase_words

_BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """Jaccard match criteria: shingle width in ``words`` and minimum similarity in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and a similarity from 1 to 100."
            )

    def is_met(self, overlap, total_size):
        """Check the threshold for two sets, given their intersection size and summed sizes."""
        return 100 * overlap >= self.percent * (total_size - overlap)

    def prefix_length(self, size):
        """Return the prefix filter length: any subset this large intersects every matching set."""
        return size - (self.percent * size + 99) // 100 + 1


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes, concatenated, and the count per text.

    A text with fewer than ``width`` words yields one shingle, and a text with no words yields none.
    """
    words = split_lowercase_words(texts)
    padding = np.where(words.counts > 0, np.maximum(width - words.counts, 0), 0)
    word_hashes = np.insert(
        words.hashes(), np.repeat(offsets(words.counts)[1:], padding), 0
    )
    counts = np.maximum(words.counts + padding - width + 1, 0)
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for shift in range(width):
        hashes = chain_hash(hashes, word_hashes[shift : shift + len(hashes)])
    hashes = hashes[spans(offsets(words.counts + padding)[:-1], counts)]
    for start, end in pairwise(offsets(counts).tolist()):
        hashes[start:end].sort()
    doc_indices = segment_ids(counts)
    distinct_mask = run_starts(hashes) | run_starts(doc_indices)
    return hashes[distinct_mask], np.bincount(
        doc_indices[distinct_mask], minlength=len(counts)
    )


class ShingleBlock:
    """Selects each document's rarest shingles by document frequency, for prefix filtering."""

    SCHEMA = "id long, digest binary, size long, unshared long, prefix array<long>, shingles binary"

    def __init__(self, rows: pa.Table, similarity: Similarity):
        self.rows, self.similarity = rows, similarity
        self.shingles, self.sizes = shingle_sets(self.rows["text"], similarity.words)
        self.distinct, self.places = np.unique(self.shingles, return_inverse=True)

    def tallies(self) -> list[HashCounts]:
        # 32-bit keys are enough: collisions overcount equally for all documents, and prefix
        # filtering is exact under any consistent ordering.
        return [HashCounts(self.distinct, np.bincount(self.places), bits=32)]

    def finish(self, totals: list[np.ndarray]) -> pa.Table:
        """Return one row per document, including its shingle set only if it could have a match.

        ``unshared`` counts shingles that occur in no other document. They sort first and count
        towards the prefix length, but are omitted from ``prefix``.
        """
        doc_freqs = totals[0][self.places]
        bounds = offsets(self.sizes)
        unshared = np.diff(offsets(doc_freqs == 1)[bounds])
        prefix_lens = np.minimum(self.similarity.prefix_length(self.sizes), self.sizes)
        prefixes = [None] * len(prefix_lens)
        sets = [None] * len(prefix_lens)
        for i in np.flatnonzero(unshared < prefix_lens):
            doc_slice = slice(bounds[i], bounds[i + 1])
            rarest = np.argsort(doc_freqs[doc_slice], kind="stable")[
                unshared[i] : prefix_lens[i]
            ]
            prefixes[i] = self.shingles[doc_slice][rarest].view(np.int64)
            sets[i] = self.shingles[doc_slice].tobytes()
        return pa.table(
            {
                "id": self.rows["id"],
                "digest": self.rows["digest"],
                "size": self.sizes,
                "unshared": unshared,
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(sets, pa.binary()),
            }
        )


def build_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one XOR bitmap of 64-bit words per set; each shingle flips the bit it hashes to.

    Shared shingles cancel, so the Hamming distance between two bitmaps is a lower bound on the
    size of the sets' symmetric difference.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    width = 1 << int(_BITMAP_BITS_PER_SHINGLE * sizes.max() // 64).bit_length()
    shingles = np.concatenate(sets)
    bitmaps = np.zeros(len(sets) * width, np.uint64)
    word_indices = segment_ids(sizes) * width + ((shingles >> 6) & (width - 1)).astype(
        np.int64
    )
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(len(sets), width)


def tile_links(
    tile: pa.Table, similarity: Similarity, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (left id, right id, intersection size, union size) for each matching pair in a tile.

    Rows with ``is_host`` form the left side of the join, and the rest form the right. Rows with
    the same ``root`` are not compared. With ``spanning``, each match merges two components, so the
    output is a spanning forest with fewer edges than the tile has rows.
    """
    sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    ids = tile["id"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    sizes = np.array([len(shingles) for shingles in sets])
    bitmaps = build_bitmaps(sets)
    is_left = tile["is_host"].to_numpy()
    right_indices = np.flatnonzero(~is_left)
    for left in np.flatnonzero(is_left):
        candidates = right_indices[roots[right_indices] != roots[left]]
        totals = sizes[candidates] + sizes[left]
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[left]).sum(
            1, dtype=np.int64
        )
        max_overlap = np.minimum(
            (totals - hamming) // 2, np.minimum(sizes[candidates], sizes[left])
        )
        for right in candidates[similarity.is_met(max_overlap, totals)]:
            if roots[right] == roots[left]:
                continue
            probed = sets[left].take(
                np.searchsorted(sets[left], sets[right]), mode="clip"
            )
            overlap = np.count_nonzero(probed == sets[right])
            total = sizes[left] + sizes[right]
            if similarity.is_met(overlap, total):
                yield ids[left], ids[right], overlap, total - overlap
                if spanning:
                    roots[roots == roots[right]] = roots[left]
