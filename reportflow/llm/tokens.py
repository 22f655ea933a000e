"""Batch encoding of texts into token ids."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from reportflow.llm.arrays import offsets
from reportflow.llm.words import Words, hash_strings, split_words

WORD_CACHE_SIZE = 600_000

_IDS = pa.list_(pa.uint32())
_WORDS_PER_CALL = 64
_SLOTS_PER_WORD = 4
_PROBE_TEXT = f"It's  a Test,\tof 12 naïve words.\n\n(Straße) x.y ... {string.ascii_lowercase} end!"


class TextEncoder:
    """Encode texts to the same ids as the underlying tokenizer, without special tokens.

    If the tokenizer uses an end-of-word suffix, lowercases and drops whitespace, a word's ids are
    independent of its context. Each distinct word is then encoded once and cached, which is
    several times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str, remembered_words: int = WORD_CACHE_SIZE):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Words containing only a-z can skip normalisation, which is up to half the encoding cost.
        self._bare = Tokenizer(self.tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._memory = _WordCache(remembered_words)
        self.by_word = False
        if suffix := getattr(self.tokenizer.model, "end_of_word_suffix", None):
            vocabulary = self.tokenizer.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [
                    token_id
                    for token, token_id in vocabulary.items()
                    if token.endswith(suffix)
                ]
            ] = True
            self.by_word = self._word_by_word(pa.array([_PROBE_TEXT])).equals(
                self._whole([_PROBE_TEXT])
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return (
            self._word_by_word(texts)
            if self.by_word
            else self._whole(texts.to_pylist())
        )

    def _whole(self, texts: list[str]) -> pa.ListArray:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _IDS)

    def _word_by_word(self, texts: pa.Array) -> pa.ListArray:
        words = split_words(texts.cast(pa.string()))
        parts = _split_trailing_punctuation(words.vocabulary)
        return _assemble_token_ids(
            words, _assemble_token_ids(parts, self._word_ids(parts.vocabulary))
        )

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words, batching cache misses by character class."""
        slots = self._memory.slots(words)
        is_cached, cached_ids = self._memory.recall(words, slots)
        is_alpha = _to_numpy_mask(pc.utf8_is_alpha(words))
        is_ascii_lower = _to_numpy_mask(
            pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
        )
        strategies = [
            (is_ascii_lower, lambda batch: self._joined(batch, self._bare)),
            (
                is_alpha & ~is_ascii_lower,
                lambda batch: self._joined(batch, self.tokenizer),
            ),
            (~is_alpha, self._whole),
        ]
        index_groups = []
        id_batches = [pa.array([], _IDS)]
        for mask, encode in strategies:
            index_groups.append(np.flatnonzero(mask & ~is_cached))
            uncached_words = (
                words.take(index_groups[-1]).to_numpy(zero_copy_only=False).tolist()
            )
            for start in range(0, len(uncached_words), _WORDS_PER_CALL):
                id_batches.append(
                    encode(uncached_words[start : start + _WORDS_PER_CALL])
                )
        miss_indices = np.concatenate(index_groups)
        new_ids = pa.concat_arrays(id_batches)
        self._memory.remember(words.take(miss_indices), slots[miss_indices], new_ids)
        input_order = np.argsort(
            np.concatenate([np.flatnonzero(is_cached), miss_indices])
        )
        return pa.concat_arrays([cached_ids, new_ids]).take(input_order)

    def _joined(self, words: list[str], tokenizer: Tokenizer) -> pa.ListArray:
        """Encode alphabetic words in one call, then split the ids at end-of-word tokens."""
        (encoding,) = tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, np.uint32)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(words):
            return self._whole(words)
        return pa.ListArray.from_arrays(np.append(0, end_offsets), ids)


class _WordCache:
    """Direct-mapped cache of token ids for the first words seen, which include the common ones.

    Each word hashes to a single slot and entries are never evicted, so lookups take constant time.
    A word that cannot get a slot is simply re-encoded.
    """

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._holders = np.full(_SLOTS_PER_WORD * capacity + 1, -1, np.int32)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)

    def slots(self, words: pa.Array) -> np.ndarray:
        return hash_strings(words) % len(self._holders)

    def recall(
        self, words: pa.Array, slots: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Return a cache-hit mask for ``words`` and the token ids of the hits."""
        entry_indices = self._holders[slots]
        cached_words = self._words.take(pa.array(entry_indices, mask=entry_indices < 0))
        is_cached = _to_numpy_mask(pc.equal(cached_words, words))
        return is_cached, self._ids.take(entry_indices[is_cached])

    def remember(self, words: pa.Array, slots: np.ndarray, ids: pa.ListArray) -> None:
        size = len(self._words)
        insert_indices = np.flatnonzero(self._holders[slots] < 0)[
            : self._capacity - size
        ]
        if len(insert_indices):
            self._holders[slots[insert_indices]] = size + np.arange(len(insert_indices))
            self._words = pa.concat_arrays([self._words, words.take(insert_indices)])
            self._ids = pa.concat_arrays([self._ids, ids.take(insert_indices)])


def _split_trailing_punctuation(words: pa.StringArray) -> Words:
    """Split each word into (lowercased letters, trailing punctuation), or else (word, '').

    Punctuation is only split off after an ASCII letter. Other letters, such as İ, may normalise
    to end in a combining mark, which the tokenizer groups with the punctuation that follows.
    """
    stems = pc.ascii_rtrim(words, string.punctuation)
    has_stem = pc.utf8_is_alpha(stems)
    lengths = pc.binary_length(words).to_numpy()
    words = pc.if_else(has_stem, pc.ascii_lower(words), words)
    ends_in_ascii = _to_numpy_mask(
        pc.string_is_ascii(pc.utf8_slice_codeunits(stems, -1))
    )
    prefix_lengths = np.where(
        _to_numpy_mask(has_stem) & ends_in_ascii,
        pc.binary_length(stems).to_numpy(),
        lengths,
    )
    part_offsets = offsets(
        np.column_stack([prefix_lengths, lengths - prefix_lengths]).ravel()
    ).astype(np.int32)
    data_buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
        0
    ].as_buffer()
    parts = pa.StringArray.from_buffers(
        2 * len(words), pa.py_buffer(part_offsets), data_buffer
    )
    encoded = parts.dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), np.full(len(words), 2))


def _assemble_token_ids(words: Words, ids: pa.ListArray) -> pa.ListArray:
    """Build each text's token ids from the ``ids`` of each vocabulary word."""
    ordered_ids = ids.take(words.codes)
    text_offsets = ordered_ids.offsets.to_numpy()[offsets(words.counts)]
    return pa.ListArray.from_arrays(text_offsets, ordered_ids.values)


def _to_numpy_mask(mask: pa.BooleanArray) -> np.ndarray:
    return mask.fill_null(False).to_numpy(zero_copy_only=False)
