"""A linear-chain conditional random field (Lafferty et al., 2001) that tags spans using word-shape features.

A shard's tokens form one sequence, with padding around every text. Padding is always labelled "outside", so
each text is an independent chain. Computation is vectorized across chains, one array operation per time step.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from yescast.llm.shards import (
    TokenizedShard,
    byte_class,
    batch_indices_by_step,
    is_run_start,
)

# Number of context tokens on each side of the token being labelled.
CONTEXT_RADIUS = 2

# BIO encoding: label 0 is "outside". Entity kind k (zero-based) uses 2k + 1 for "begin" and 2k + 2 for "inside".
OUTSIDE_LABEL = 0

_TOKEN_BYTES = byte_class(rb"[A-Za-z0-9\x80-\xff@._+()/-]")
_CHARACTER_CLASSES = (
    rb"[0-9]",
    rb"[A-Z]",
    rb"[a-z\x80-\xff]",
    rb"[g-zG-Z]",
    rb"@",
    rb"\.",
    rb"-",
    rb"[_+()/]",
)
_CLASS_BITS = bytes(
    sum(is_member << bit for bit, is_member in enumerate(memberships))
    for memberships in zip(*map(byte_class, _CHARACTER_CLASSES), strict=True)
)
_NEIGHBOUR_CLASSES = np.array(
    [b" \n.,:=\"'".find(value) + 1 for value in range(256)], np.int32
)
_LENGTH_CLASSES = np.searchsorted(
    [1, 2, 3, 4, 5, 7, 9, 10, 11, 12, 14, 16, 19, 23, 31], np.arange(33)
)

# Cardinality of each token attribute: first x remaining character classes, length bucket x character classes,
# preceding character, following character, and cue group x first character class.
_MAX_CUE_GROUPS = 31
_ATTRIBUTE_SIZES = (8 * 256, 8 * 16, 9, 9, 8 * (_MAX_CUE_GROUPS + 1))
_PADDING = -1


@dataclass(frozen=True)
class Tokens:
    """A shard's featurized tokens. Tokens with identical attributes share a shape, which is scored once.

    ``shapes`` holds the shape id at each position of the padded sequence, ``features`` holds each shape's feature
    ids, and ``places`` holds each word's position in the sequence.
    """

    words: TokenizedShard
    places: np.ndarray
    shapes: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cue_groups: Sequence[str]) -> Tokens:
        words = TokenizedShard.of(texts, _TOKEN_BYTES, lower=False)
        data = np.frombuffer(words.data, np.uint8)
        ends_sentence = (data[words.ends - 1] == ord(".")) & (
            words.ends - words.starts > 1
        )
        words = dataclasses.replace(words, ends=words.ends - ends_sentence)

        positions = np.arange(len(words.starts)) + CONTEXT_RADIUS * (
            words.text_nos() + 1
        )
        codes = np.full(len(positions) + CONTEXT_RADIUS * (len(texts) + 1), _PADDING)
        codes[positions] = np.ravel_multi_index(
            _extract_attributes(words, cue_groups), _ATTRIBUTE_SIZES
        )
        shapes, codes = pd.factorize(codes)
        features = np.column_stack(np.unravel_index(codes.clip(0), _ATTRIBUTE_SIZES))
        features += np.cumsum((1, *_ATTRIBUTE_SIZES[:-1]))
        features[codes == _PADDING] = 0
        return cls(words, positions, shapes, features)

    def label_scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute each word's emission score per label from the shapes in its context window."""
        scores = np.zeros((len(self.places), weights.shape[-1]), weights.dtype)
        for offset, feature_weights in enumerate(weights, -CONTEXT_RADIUS):
            scores += (
                feature_weights[self.features]
                .sum(axis=1)
                .take(self.shapes[self.places + offset], axis=0)
            )
        return scores

    def character_ranges(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and start and end character offsets of each word span from ``first`` to ``last``."""
        text_idx = np.searchsorted(self.words.bounds, first, "right") - 1
        return text_idx, *self.words.code_points(
            np.stack([self.words.starts[first], self.words.ends[last]]), text_idx
        )


def _extract_attributes(
    words: TokenizedShard, cue_groups: Sequence[str]
) -> tuple[np.ndarray, ...]:
    data, bits = (
        np.frombuffer(buffer, np.uint8)
        for buffer in (words.data, words.data.translate(_CLASS_BITS))
    )
    starts, ends = words.starts, words.ends
    # Latin-1 uppercase letters are encoded in UTF-8 as C3 80 to C3 9E.
    first_class = np.where(
        (data[starts] == 0xC3) & (data[starts + 1] < 0x9F), 2, bits[starts] & 7
    ).astype(np.int32)
    rest_classes = np.bitwise_or.reduceat(
        bits, np.column_stack([starts + 1, ends]).ravel()
    )[::2] * (ends - starts > 1)
    length_bucket = _LENGTH_CLASSES[np.minimum(ends - starts, len(_LENGTH_CLASSES) - 1)]

    cues = TokenizedShard.of(pa.array(cue_groups, pa.string()))
    hashes = dataclasses.replace(words, data=words.data.lower()).hashes()
    cue_group = np.append(cues.text_nos() + 1, 0)[
        pd.Index(cues.hashes()).get_indexer(hashes)
    ]
    return (
        first_class * 256 + rest_classes,
        (first_class | rest_classes & 7) * 16 + length_bucket,
        _NEIGHBOUR_CLASSES[data[starts - 1]],
        _NEIGHBOUR_CLASSES[data[ends]],
        cue_group * 8 + first_class,
    )


def viterbi(
    scores: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring label sequence of each chain, assuming an "outside" token at both ends.

    A token is fixed to "outside" if no other label could offset its lower emission score through its incoming and
    outgoing transitions. Pruning these tokens splits the chains into shorter ones without changing the result.
    """
    max_gain = (transitions - transitions[:, [OUTSIDE_LABEL]]).max(axis=0) + (
        transitions - transitions[OUTSIDE_LABEL]
    ).max(axis=1)
    candidates = np.flatnonzero(
        (scores + max_gain > scores[:, [OUTSIDE_LABEL]]).any(axis=1)
    )
    steps = batch_indices_by_step(positions[candidates])
    best_scores = scores[candidates]
    for step, rows in enumerate(steps):
        incoming = (
            best_scores[rows - 1].T[:, :, None] + transitions[:, None]
            if step
            else transitions[[OUTSIDE_LABEL]]
        )
        best_scores[rows] += incoming.max(axis=0)

    labels = np.full(len(scores), OUTSIDE_LABEL)
    next_labels = np.empty(0, int)
    for rows in reversed(steps):
        next_labels = np.append(
            next_labels, np.full(len(rows) - len(next_labels), OUTSIDE_LABEL)
        )
        labels[candidates[rows]] = next_labels = (
            best_scores[rows] + transitions.T[next_labels]
        ).argmax(axis=1)
    return labels


def compute_marginals(
    scores: np.ndarray, positions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label probabilities and expected transition counts with the forward-backward algorithm."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = np.zeros((positions[-1] + 2, len(exp_transitions)), scores.dtype)
    forward[:, OUTSIDE_LABEL] = 1
    backward = forward.copy()
    steps = batch_indices_by_step(positions)
    for rows in steps:
        forward[positions[rows]] = _normalize_rows(
            forward[positions[rows] - 1] @ exp_transitions * exp_scores[rows]
        )
    for rows in reversed(steps):
        backward[positions[rows]] = _normalize_rows(
            backward[positions[rows] + 1] @ exp_transitions.T * exp_scores[rows]
        )

    to_positions = np.union1d(positions, positions + 1)
    alpha = forward[to_positions - 1]
    beta = backward[to_positions]
    totals = (alpha @ exp_transitions * beta).sum(axis=1, keepdims=True)
    return _normalize_rows(
        forward[positions - 1] @ exp_transitions * backward[positions]
    ), exp_transitions * (alpha.T @ (beta / totals))


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class Tagger:
    """A trained CRF with ``weights[window position, feature, label]`` and ``transitions[label, next label]``."""

    kinds: tuple[str, ...]
    cue_groups: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        texts: pa.Array,
        spans: Sequence[Sequence[Mapping]],
        cue_groups: Sequence[str],
        *,
        n_steps: int = 70,
        learning_rate: float = 0.2,
        l2_penalty: float = 0.1,
    ) -> Tagger:
        """Maximise the L2-regularized conditional likelihood of the spans (kind, start, end) with Adam.

        Each cue group is a string of lowercase words with the same role, such as titles that precede a name.
        """
        cue_words = " ".join(cue_groups).split()
        if len(cue_groups) > _MAX_CUE_GROUPS or len(set(cue_words)) < len(cue_words):
            raise ValueError(
                f"Give at most {_MAX_CUE_GROUPS} cue groups, and no word twice"
            )
        kinds = tuple(
            sorted({span["kind"] for text_spans in spans for span in text_spans})
        )
        tokens = Tokens.of(texts, cue_groups)
        n_labels = 2 * len(kinds) + 1
        weights = np.zeros(
            (2 * CONTEXT_RADIUS + 1, 1 + sum(_ATTRIBUTE_SIZES), n_labels)
        )
        transitions = np.zeros((n_labels, n_labels))

        labels = _spans_to_labels(tokens, spans, kinds)
        moments = [
            (np.zeros_like(params), np.zeros_like(params))
            for params in (weights, transitions)
        ]
        for step in range(1, n_steps + 1 if len(labels) else 0):
            gradients = likelihood_gradients(tokens, labels, weights, transitions)
            for params, gradient, (mean, mean_square) in zip(
                (weights, transitions), gradients, moments, strict=True
            ):
                gradient -= l2_penalty * params
                mean += 0.2 * (gradient - mean)
                mean_square += 0.1 * (gradient**2 - mean_square)
                params += (
                    learning_rate
                    * mean
                    / (1 - 0.8**step)
                    / (np.sqrt(mean_square / (1 - 0.9**step)) + 0.5)
                )
        return cls(
            kinds,
            tuple(cue_groups),
            weights.astype(np.float32),
            transitions.astype(np.float32),
        )

    def tag(self, texts: pa.Array) -> list[tuple[int, int, int, str]]:
        """Return the predicted spans for a shard of texts, in order, as (text index, start, end, kind)."""
        tokens = Tokens.of(texts, self.cue_groups)
        labels = viterbi(
            tokens.label_scores(self.weights), tokens.places, self.transitions
        )
        tagged_idx = np.flatnonzero(labels)
        kind_ids, is_inside = np.divmod(labels[tagged_idx] - 1, 2)
        is_span_start = is_run_start(
            kind_ids, tokens.places[tagged_idx] - np.arange(len(tagged_idx))
        ) | (is_inside == 0)
        ranges = tokens.character_ranges(
            tagged_idx[is_span_start], tagged_idx[np.roll(is_span_start, -1)]
        )
        kinds = [self.kinds[kind_id] for kind_id in kind_ids[is_span_start]]
        return list(zip(*(column.tolist() for column in ranges), kinds, strict=True))


def likelihood_gradients(
    tokens: Tokens, labels: np.ndarray, weights: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients: observed minus expected counts of each feature and transition."""
    marginals, expected = compute_marginals(
        tokens.label_scores(weights), tokens.places, transitions
    )
    residuals = (np.eye(len(transitions))[labels] - marginals).T.copy()
    feature_gradients = np.zeros_like(weights)
    for offset, gradient in enumerate(feature_gradients, -CONTEXT_RADIUS):
        shapes = tokens.shapes[tokens.places + offset]
        shape_gradients = np.column_stack(
            [np.bincount(shapes, row, len(tokens.features)) for row in residuals]
        )
        np.add.at(gradient, tokens.features, shape_gradients[:, None])

    padded_labels = np.full(len(tokens.shapes), OUTSIDE_LABEL)
    observed = np.zeros_like(transitions)
    padded_labels[tokens.places] = labels
    to_positions = np.union1d(tokens.places, tokens.places + 1)
    np.add.at(
        observed, (padded_labels[to_positions - 1], padded_labels[to_positions]), 1
    )
    return feature_gradients, observed - expected


def _spans_to_labels(
    tokens: Tokens, spans: Sequence[Sequence[Mapping]], kinds: tuple[str, ...]
) -> np.ndarray:
    """Convert character spans to BIO labels, tagging every word that overlaps a span."""
    labels = np.full(len(tokens.places), OUTSIDE_LABEL)
    _, starts, ends = tokens.character_ranges(
        np.arange(len(labels)), np.arange(len(labels))
    )
    for first, end, text_spans in zip(
        tokens.words.bounds[:-1], tokens.words.bounds[1:], spans, strict=True
    ):
        for span in text_spans:
            overlapping = first + np.flatnonzero(
                (starts[first:end] < span["end"]) & (ends[first:end] > span["start"])
            )
            labels[overlapping] = (
                2 * kinds.index(span["kind"]) + 1 + (np.arange(len(overlapping)) > 0)
            )
    return labels
