"""An n-gram language model as a weighted automaton with failure arcs.

A state is a history. It has an arc for every token seen after that history in training, and one
failure arc to the history without its first token, to be taken when no other arc matches. The
empty history, state 0, has an arc for every token. All weights are log10 probabilities.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from reportflow.llm.arrays import chain_hash, offsets
from reportflow.llm.words import Words, hash_strings

# Sentinel hashes for the begin (BOS) and end (EOS) tokens, distinct from any word's hash.
_MARK_HASHES = chain_hash(np.array([1, 2], np.uint64), 0)
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Parameters for interpolating a history's counts with the lower-order estimate.

    P(w | h) = (c(h w) + a P(w | shorter h)) / (c(h) + a), with a = strength * c(h) ** growth.
    This is Witten-Bell interpolation with the number of distinct tokens following h estimated by
    Heaps' law instead of counted, so it needs only n-gram counts and still sums to one.
    """

    strength: float = 16.0
    growth: float = 0.7

    def prior_weight(self, history_counts: np.ndarray) -> np.ndarray:
        return self.strength * np.maximum(history_counts, 1) ** self.growth


class NgramLevel(NamedTuple):
    """The distinct n-grams of one length, sorted by history and then by last token.

    ``history`` and ``suffix`` are indices into the previous level: the n-gram without its last
    token and without its first token, respectively.
    """

    history: np.ndarray
    token: np.ndarray
    suffix: np.ndarray
    hashes: np.ndarray
    train_counts: np.ndarray


class NGrams(NamedTuple):
    """The tokens and n-grams of a batch of texts, with each text terminated by EOS."""

    tokens: np.ndarray
    levels: list[NgramLevel]

    @classmethod
    def of(cls, words: Words, is_training: np.ndarray, order: int) -> "NGrams":
        hashes = np.concatenate([hash_strings(words.vocabulary), _MARK_HASHES])
        vocab_size = len(hashes)
        bos, eos = vocab_size - 2, vocab_size - 1
        boundaries = np.repeat(offsets(words.counts), 2)[1:-1]
        stream = np.insert(
            words.codes, boundaries, np.tile([bos, eos], len(words.counts))
        )
        train_mask = np.repeat(is_training, words.counts + 2)

        empty = np.zeros(vocab_size, np.int32)
        counts = np.bincount(stream[train_mask], minlength=vocab_size)
        levels = [
            NgramLevel(
                empty, np.arange(vocab_size, dtype=np.int32), empty, hashes, counts
            )
        ]
        ngram_ending_at = stream
        for _ in range(1, order):
            positions = (
                np.flatnonzero((ngram_ending_at[:-1] >= 0) & (stream[1:] != bos)) + 1
            )
            pairs = (
                ngram_ending_at[positions - 1].astype(np.int64) * vocab_size
                + stream[positions]
            )
            pairs, ids = np.unique(pairs, return_inverse=True)
            history, token = (
                part.astype(np.int32) for part in np.divmod(pairs, vocab_size)
            )
            suffix = np.empty(len(pairs), np.int32)
            suffix[ids] = ngram_ending_at[positions]
            counts = np.bincount(
                ids[train_mask[positions]], minlength=len(pairs)
            ).astype(np.int32)
            ngram_hashes = chain_hash(levels[-1].hashes[history], hashes[token])
            levels.append(NgramLevel(history, token, suffix, ngram_hashes, counts))
            ngram_ending_at = np.full(len(stream), -1, np.int32)
            ngram_ending_at[positions] = ids
        return cls(stream[stream != bos], levels)


@dataclass(frozen=True)
class BackoffAutomaton:
    """A backoff n-gram automaton with arcs sorted by their key, ``state * alphabet + token``."""

    order: int
    alphabet: int
    arc_keys: np.ndarray
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    @classmethod
    def compile(
        cls,
        levels: list[NgramLevel],
        counts: list[np.ndarray],
        unigram_probs: np.ndarray,
        smoothing: Smoothing,
    ) -> "BackoffAutomaton":
        """Build the part of the model that the n-grams of ``levels`` can reach.

        ``counts`` are their counts in all training texts, and ``unigram_probs`` holds each token's
        probability without a history. EOS transitions to the BOS state.
        """
        order = len(levels)
        vocab_size = len(unigram_probs)
        bos, eos = vocab_size - 2, vocab_size - 1
        state_offsets = offsets([1, *(len(level.token) for level in levels)])
        start_state = state_offsets[1] + bos if order > 1 else 0
        arcs = []
        failure_arcs = [(np.zeros(1), np.zeros(1, np.int32))]
        probability = unigram_probs
        count = counts[0]
        has_arc = np.ones(vocab_size, bool)
        for n, level in enumerate(levels):
            if n:
                hist_count = count[level.history]
                prior = smoothing.prior_weight(hist_count)
                count = np.minimum(counts[n], hist_count)
                probability = (count + prior * probability[level.suffix]) / (
                    hist_count + prior
                )
                has_arc = count > 0
            target = backoff_state = (state_offsets[n] + level.suffix).astype(np.int32)
            if n + 1 < order:
                target = state_offsets[n + 1] + np.arange(len(count))
                prior = smoothing.prior_weight(count)
                failure_arcs.append((np.log10(prior / (count + prior)), backoff_state))
            keys = (state_offsets[n] + level.history) * vocab_size + level.token
            target = np.where(level.token == eos, start_state, target).astype(np.int32)
            arcs.append(
                (keys[has_arc], np.log10(probability[has_arc]), target[has_arc])
            )
        tables = (np.concatenate(parts) for parts in (*zip(*arcs), *zip(*failure_arcs)))
        return cls(order, vocab_size, *tables)

    def step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one token per state and return the next states and accumulated arc weights."""
        states, weights = states.copy(), np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            keys = states[pending] * self.alphabet + tokens[pending]
            key_order = np.argsort(keys)
            pending = pending[key_order]
            keys = keys[key_order]
            arcs = np.minimum(
                np.searchsorted(self.arc_keys, keys), len(self.arc_keys) - 1
            )
            found = self.arc_keys[arcs] == keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self.arc_weights[arcs]
            states[matched] = self.arc_targets[arcs]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failure_targets[states[pending]]
        return states, weights

    def walk(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token in a single left-to-right pass.

        Tokens are split into fixed-size lanes for vectorized processing, so one long text is as
        fast as many short ones. Each lane recovers its initial state from the preceding tokens.
        """
        context_len = self.order - 1
        num_lanes = -(-len(tokens) // _LANE_TOKENS)
        padding = (context_len, num_lanes * _LANE_TOKENS - len(tokens))
        padded = np.pad(tokens, padding, constant_values=self.alphabet - 1)
        states = np.zeros(num_lanes, np.int64)
        weights = np.empty((context_len + _LANE_TOKENS, num_lanes))
        for i in range(len(weights)):
            states, weights[i] = self.step(states, padded[i::_LANE_TOKENS][:num_lanes])
        return weights[context_len:].T.ravel()[: len(tokens)]
