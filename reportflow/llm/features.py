"""Hashed text features for the linear classifiers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reportflow.llm.arrays import (
    chain_hash,
    offsets,
    segment_ids,
    run_bounds,
    run_starts,
)
from reportflow.llm.words import hash_strings, split_words

FEATURE_BITS = 22
FEATURE_COUNT = 2**FEATURE_BITS

_STEM_LENGTHS = range(3, 9)
_LENGTH_THRESHOLDS = np.array([128, 256, 512, 1024, 2048])


class Features(NamedTuple):
    """A CSR-style sparse matrix with column indices in ``columns`` and row offsets in ``bounds``.

    A column's value in a row is the number of times its index appears in that row.
    """

    columns: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        row_count: int,
        groups: Iterable[tuple[np.ndarray, np.ndarray]],
        log_counts: bool = False,
    ) -> "Features":
        """Build a matrix from groups of row and column indices, in any order.

        A feature that occurs has the value 1, or 1 + floor(log2(count)) with ``log_counts``.
        """
        entries = np.concatenate(
            [rows << FEATURE_BITS | columns for rows, columns in groups]
        )
        entries.sort()
        runs = run_bounds(entries)
        entries = entries[runs[:-1]]
        if log_counts:
            entries = np.repeat(entries, np.log2(np.diff(runs)).astype(int) + 1)
        bounds = np.searchsorted(entries, np.arange(row_count + 1) << FEATURE_BITS)
        return cls((entries & (FEATURE_COUNT - 1)).astype(np.int32), bounds)

    @classmethod
    def from_lists(cls, rows: pa.ListArray) -> "Features":
        return cls(rows.flatten().to_numpy(), offsets(rows.value_lengths().to_numpy()))

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds, self.columns.astype(np.int32))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def rows(self) -> Iterator[np.ndarray]:
        return (
            self.columns[start:end] for start, end in pairwise(self.bounds.tolist())
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        sums = np.zeros(len(self.bounds) - 1)
        is_nonempty = self.sizes() > 0
        sums[is_nonempty] = np.add.reduceat(
            weights[self.columns], self.bounds[:-1][is_nonempty]
        )
        return sums

    def holders(self, row_mask: np.ndarray) -> np.ndarray:
        """Return each column's document frequency among the rows selected by ``row_mask``."""
        counts = np.zeros(FEATURE_COUNT, np.float32)
        for row, is_selected in zip(self.rows(), row_mask):
            if is_selected:
                counts[row] += 1
        return counts

    def restricted(self, selected: np.ndarray) -> "Features":
        """Keep only the ``selected`` columns, which must be sorted, and reindex them from 0."""
        is_selected = np.zeros(FEATURE_COUNT, bool)
        is_selected[selected] = True
        positions = np.flatnonzero(is_selected[self.columns])
        return Features(
            np.searchsorted(selected, self.columns[positions]),
            np.searchsorted(positions, self.bounds),
        )


def style_features(texts: pa.Array) -> Features:
    """Extract word unigrams and bigrams, and word-shape n-grams up to trigrams.

    A shape keeps a word's punctuation, collapses runs of letters and digits to their character
    class, and flags whether the word repeats the previous one. Shapes capture tables, noise and
    repeated words in any language.
    """
    words = split_words(texts)
    rows = segment_ids(words.counts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    letter_shapes = pc.replace_substring_regex(words.vocabulary, r"\pL+", "a")
    shapes = hash_strings(pc.replace_substring_regex(letter_shapes, "[0-9]+", "0"))[
        words.codes
    ]
    shapes = chain_hash(shapes, run_starts(word_hashes) | run_starts(rows))
    groups = enumerate([*_ngrams(rows, word_hashes, 2), *_ngrams(rows, shapes, 3)])
    return Features.of(
        len(texts),
        (
            (row_ids, _feature_indices(hashes, namespace))
            for namespace, (row_ids, hashes) in groups
        ),
    )


def lexical_features(texts: pa.Array, only: np.ndarray | None = None) -> Features:
    """Extract log counts of lowercased words and their prefixes, which approximate stems.

    Length features (see ``length_feature_indices``) are also set. If ``only`` is given, word and
    prefix columns outside it are filtered at the vocabulary level to avoid per-occurrence work.
    """
    tokens = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.vocabulary), r"[^\pL\pM\pN]+", " "
    )
    words = split_words(normalized)
    token_words = pa.ListArray.from_arrays(offsets(words.counts), words.codes).take(
        tokens.codes
    )
    rows = segment_ids(tokens.counts)[token_words.value_parent_indices().to_numpy()]
    codes = token_words.flatten().to_numpy()
    lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def build_group(
        strings: pa.Array, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        columns = _feature_indices(hash_strings(strings), min_length)
        mask = lengths >= min_length
        if only is not None:
            mask &= np.isin(columns, only, kind="table")
        positions = np.flatnonzero(mask[codes])
        return rows[positions], columns[codes[positions]]

    stems = (
        build_group(pc.utf8_slice_codeunits(words.vocabulary, 0, n), n)
        for n in _STEM_LENGTHS
    )
    short_rows, threshold_indices = np.nonzero(
        tokens.counts[:, None] < _LENGTH_THRESHOLDS
    )
    groups = [
        build_group(words.vocabulary, 0),
        *stems,
        (short_rows, length_feature_indices()[threshold_indices]),
    ]
    return Features.of(len(texts), groups, log_counts=True)


def length_feature_indices() -> np.ndarray:
    """Return the indices of the features flagging texts under 128 words, under 256, and so on."""
    return _feature_indices(_LENGTH_THRESHOLDS.astype(np.uint64), 1)


def _feature_indices(hashes: np.ndarray, namespace: int) -> np.ndarray:
    """Map hashes to column indices, salted by ``namespace`` to separate feature types."""
    return (chain_hash(hashes, namespace) >> (64 - FEATURE_BITS)).view(np.int64)


def _ngrams(rows: np.ndarray, tokens: np.ndarray, max_order: int):
    """Yield row indices and hashes for each n-gram order, skipping n-grams that span texts."""
    hashes = tokens
    yield rows, hashes
    for n in range(1, max_order):
        hashes = chain_hash(hashes[:-1], tokens[n:])
        same_text = rows[:-n] == rows[n:]
        yield rows[n:][same_text], hashes[same_text]
