"""Shard-level logic of the trigram model: tokenisation, shard routing and smoothed trie node scores.

Smoothing uses Dirichlet priors (MacKay and Peto, 1995), with each order serving as the prior for the next:

    P(w)       = (c(w) + 0.5) / (N + 0.5 (V + 1))
    P(w | v)   = (c(v w) + b P(w)) / (c(v) + b)
    P(w | u v) = (c(u v w) + a P(w | v)) / (c(u v) + a)

When expanded, the numerator needs only counts of n-grams that end in w, and the denominator only counts of those
that end in v. Each token's score therefore combines its numerator with the next token's denominator (Heafield et
al., 2012). This leaves one value per node, so a token can be scored without cross-shard lookups.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from yescast.llm.ngram_trie import TrieLevel, encode_trie
from yescast.llm.shards import TokenizedShard, splitmix64

ORDER = 3

# End-of-text token. Two of them also pad the context of a text's first word.
END = np.uint64(1)


def prior_weight(context_counts: np.ndarray) -> np.ndarray:
    """Return the lower-order pseudo-count. Like the number of distinct successors, it follows Heaps' law."""
    return 8 * (1 + context_counts) ** 0.75


def extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one column of word hashes (w, v, u) per token, and the index of each token's text."""
    words = TokenizedShard.of(texts)
    pad_positions = np.repeat(words.bounds, ORDER - 1)
    padded = np.insert(words.hashes(), pad_positions, END)
    text_indices = np.repeat(np.arange(len(texts)), words.counts + 1)
    positions = np.arange(len(text_indices)) + (ORDER - 2) * text_indices + ORDER - 1
    return np.stack([padded[positions - lag] for lag in range(ORDER)]), text_indices


def compute_suffix_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the hashes of the unigram, bigram and trigram ending at each token."""
    return list(
        accumulate(ngrams, lambda key, word: splitmix64(splitmix64(key) + word))
    )


@dataclass(frozen=True)
class CorpusSummary:
    """Corpus statistics shared by all shards. Their size is bounded regardless of corpus size.

    ``heavy`` holds the heavy hitters (n-grams that would overload a shard) in ``extract_trigrams`` format, with
    ``heavy_depths`` and ``heavy_counts``. ``words`` and ``counts`` cover their words plus the most frequent ones.
    """

    n_shards: int
    n_tokens: int
    n_distinct: int
    words: np.ndarray
    counts: np.ndarray
    heavy: np.ndarray
    heavy_depths: np.ndarray
    heavy_counts: np.ndarray

    def word_chances(self, counts: np.ndarray | int) -> np.ndarray:
        return (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_distinct + 1))

    def ranks(self, words: np.ndarray) -> np.ndarray:
        """Return each word's index among the frequent words, or -1 if absent."""
        return self._word_index.get_indexer(words)

    def route(self, ngrams: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Assign each token a shard by its shortest suffix that is not a heavy hitter, falling back to document ID."""
        keys = splitmix64(doc_ids.view(np.uint64))
        unassigned = np.arange(len(doc_ids))
        for suffix_keys in compute_suffix_keys(ngrams):
            is_heavy = self._heavy_index.get_indexer(suffix_keys[unassigned]) >= 0
            assigned = unassigned[~is_heavy]
            unassigned = unassigned[is_heavy]
            keys[assigned] = suffix_keys[assigned]
        return (keys % np.uint64(self.n_shards)).astype(
            np.min_scalar_type(self.n_shards)
        )

    @cached_property
    def base_scores(self) -> np.ndarray:
        """The log10 probability of each frequent word, indexed by rank. Rank -1 maps to 0."""
        return np.append(np.log10(self.word_chances(self.counts)), 0.0)

    @cached_property
    def _word_index(self) -> pd.Index:
        return pd.Index(self.words)

    @cached_property
    def _heavy_index(self) -> pd.Index:
        return pd.Index(
            np.choose(self.heavy_depths - 1, compute_suffix_keys(self.heavy))
        )


def build_shard(
    ngrams: np.ndarray,
    summary: CorpusSummary,
    rare_words: np.ndarray,
    rare_counts: np.ndarray,
) -> pa.Buffer:
    """Build one shard's trie from the training tokens routed to it and all heavy-hitter n-grams.

    ``rare_words`` are the context words of these tokens that occur more than once but are not in ``summary``.
    """
    (
        vocabulary,
        (_, word_counts),
        (bigrams, bigram_counts),
        (trigrams, trigram_counts),
    ) = _count_levels(ngrams, summary)
    w, v = np.divmod(bigrams, len(vocabulary))
    bigram_idx, u = np.divmod(trigrams, len(vocabulary))

    # Prior weights need corpus-wide word counts, which a shard can compute locally only for an n-gram's last word.
    corpus_counts = np.maximum(
        word_counts, np.append(summary.counts, 1)[summary.ranks(vocabulary)]
    )
    corpus_counts[np.searchsorted(vocabulary, rare_words)] = rare_counts
    bigram_weights = 1 / prior_weight(corpus_counts)

    def compute_trigram_weights(
        first_word: np.ndarray, second_word: np.ndarray
    ) -> np.ndarray:
        expected_count = (
            corpus_counts[first_word]
            / max(1, summary.n_tokens)
            * corpus_counts[second_word]
        )
        return (
            1 + corpus_counts[second_word] * bigram_weights[second_word]
        ) / prior_weight(expected_count)

    word_numer = summary.word_chances(word_counts)
    bigram_numer = word_numer[w] + bigram_counts * bigram_weights[v]
    trigram_numer = bigram_numer[bigram_idx] + trigram_counts * compute_trigram_weights(
        u, v[bigram_idx]
    )

    # The token after END starts a text, so its context is (END, END), which has the same count as END.
    word_denom = 1 + word_counts * bigram_weights
    end_idx = np.flatnonzero(vocabulary == END)
    word_denom[end_idx] += word_counts[end_idx] * compute_trigram_weights(
        end_idx, end_idx
    )
    bigram_denom = word_denom[w] + bigram_counts * compute_trigram_weights(v, w) * (
        vocabulary[w] != END
    )

    levels = TrieLevel(w, v, np.log10(bigram_numer / bigram_denom)), TrieLevel(
        bigram_idx, u, np.log10(trigram_numer / bigram_denom[bigram_idx])
    )
    return encode_trie(
        vocabulary, word_counts, np.log10(word_numer / word_denom), levels
    )


def _count_levels(ngrams: np.ndarray, summary: CorpusSummary) -> list:
    """Return the sorted vocabulary, then each depth's sorted nodes (parent * vocabulary size + word) and counts."""
    is_observed = summary.heavy_counts > 0
    n_tokens = ngrams.shape[1]
    depths = summary.heavy_depths[is_observed]
    heavy_counts = summary.heavy_counts[is_observed]
    word_ids, vocabulary = pd.factorize(
        np.hstack([ngrams, summary.heavy[:, is_observed]]).ravel(), sort=True
    )

    levels = [vocabulary]
    columns = np.arange(n_tokens + len(depths))
    parents = None
    for depth, row in enumerate(word_ids.reshape(ORDER, -1), 1):
        if parents is None:
            nodes = np.arange(len(vocabulary))
            node_indices = row
        else:
            nodes, node_indices = np.unique(
                parents * len(vocabulary) + row[columns], return_inverse=True
            )
        counts = np.bincount(node_indices[:n_tokens], minlength=len(nodes))
        counts[node_indices[n_tokens:][depths == depth]] = heavy_counts[depths == depth]
        levels.append((nodes, counts))

        has_next_level = np.append(np.ones(n_tokens, bool), depths > depth)
        columns = columns[has_next_level]
        parents = node_indices[has_next_level]
        depths, heavy_counts = depths[depths > depth], heavy_counts[depths > depth]
    return levels
