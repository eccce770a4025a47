"""A linear-chain conditional random field (CRF) for word tagging (Lafferty, McCallum and Pereira, 2001).

A word's emission score for a label is the sum of the weights of its hashed features: prefixes, suffixes,
character n-grams and lexicon membership. Learned transition scores model dependencies between adjacent labels.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartledger.llm.arrays import (
    split_ranges,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)
from chartledger.llm.words import SpanHashes, Words

# Maximum chain length. Texts are split into consecutive chains so inference can be vectorised across them.
CHAIN_WORDS = 256

_FEATURE_BITS = 16
_AFFIX_LENGTHS = (1, 2, 3, 4)
_GRAM_LENGTHS = (1, 2, 3)
_LEXICON_MIN_COUNT = 3

_EPOCHS = 30
_LEARNING_RATE = 0.2
_L2_PENALTY = 1.0


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each word's marginal label probabilities and the expected transition counts.

    ``scores`` has one row per word, and ``offsets`` holds the sequence boundaries.
    """
    _, starts, lengths = split_ranges(offsets[:-1], np.diff(offsets), CHAIN_WORDS)
    step_indices = [
        starts[lengths > step] + step for step in range(1, lengths.max(initial=0))
    ]
    emissions = np.exp(
        np.maximum(scores - scores.max(axis=1, keepdims=True), -80), dtype=np.float64
    )
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1))

    forward = emissions / (emissions @ ones)
    for indices in step_indices:
        unnormalised = (
            forward.take(indices - 1, axis=0)
            @ exp_transitions
            * emissions.take(indices, axis=0)
        )
        forward[indices] = unnormalised / (unnormalised @ ones)

    backward = np.ones_like(forward)
    expected_counts = np.zeros_like(exp_transitions)
    for indices in reversed(step_indices):
        prev_forward = forward.take(indices - 1, axis=0)
        message = backward.take(indices, axis=0) * emissions.take(indices, axis=0)
        message /= (prev_forward @ exp_transitions * message) @ ones
        backward[indices - 1] = message @ exp_transitions.T
        expected_counts += prev_forward.T @ message * exp_transitions
    return forward * backward, expected_counts


@dataclass(frozen=True)
class Lexicon:
    """Maps frequent words to a class: a hash of the set of labels under which the word is frequent."""

    words: pa.Array
    classes: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, labels: np.ndarray) -> "Lexicon":
        """Build a lexicon from word hashes and their labels."""
        entries, counts = np.unique(
            np.column_stack([hashes, labels.astype(np.uint64) + 1]),
            axis=0,
            return_counts=True,
        )
        entries = entries[counts >= _LEXICON_MIN_COUNT]
        words, word_indices = np.unique(entries[:, 0], return_inverse=True)
        classes = np.zeros(len(words) + 1, np.uint64)
        np.add.at(classes, word_indices, mix64(entries[:, 1]))
        return cls(pa.array(words), classes)

    def classes_of(self, hashes: np.ndarray) -> np.ndarray:
        """Look up each word's class, returning 0 for out-of-vocabulary words."""
        return self.classes[pc.index_in(hashes, self.words).fill_null(-1).to_numpy()]


class _Features:
    """Hashed feature ids for the distinct input words: one row per template, one column per word or character."""

    def __init__(self, words: Words, lexicon: Lexicon):
        encoded = pa.array(words.hashes).dictionary_encode()
        self._distinct = encoded.indices.to_numpy()
        unique_indices = np.zeros(len(encoded.dictionary), np.int64)
        unique_indices[self._distinct] = np.arange(len(self._distinct))
        self._lengths = (words.ends - words.starts)[unique_indices]
        spans = SpanHashes(
            words.points[concat_ranges(words.starts[unique_indices], self._lengths)]
        )

        offsets = lengths_to_offsets(self._lengths)
        starts = offsets[:-1]
        ends = offsets[1:]
        char_indices = np.arange(offsets[-1])
        word_features = [lexicon.classes_of(words.hashes[unique_indices])]
        word_features += [
            spans.of(starts, np.minimum(starts + length, ends))
            for length in _AFFIX_LENGTHS
        ]
        word_features += [
            spans.of(np.maximum(ends - length, starts), ends)
            for length in _AFFIX_LENGTHS
        ]
        word_ends = np.repeat(ends, self._lengths)
        char_features = (
            spans.of(char_indices, np.minimum(char_indices + length, word_ends))
            for length in _GRAM_LENGTHS
        )
        self._of_words = [
            self._ids(hashes, template) for template, hashes in enumerate(word_features)
        ]
        self._of_letters = [
            self._ids(hashes, template)
            for template, hashes in enumerate(char_features, len(word_features))
        ]

    @staticmethod
    def _ids(hashes: np.ndarray, template: int) -> np.ndarray:
        return ((hashes + template) & (2**_FEATURE_BITS - 1)).view(np.int64)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Compute emission scores per word and label, given one row of weights per label."""
        starts = lengths_to_offsets(self._lengths)[:-1]
        scores = [
            sum(map(row.take, self._of_words))
            + np.add.reduceat(sum(map(row.take, self._of_letters)), starts)
            for row in weights
        ]
        return np.column_stack(scores).take(self._distinct, axis=0)

    def gradient(self, errors: np.ndarray) -> np.ndarray:
        """Sum the per-word, per-label errors by feature (the transpose of ``scores``)."""
        gradient = np.zeros((errors.shape[1], 2**_FEATURE_BITS))
        for row, label_errors in zip(gradient, errors.T, strict=True):
            word_errors = np.bincount(self._distinct, label_errors)
            char_errors = np.repeat(word_errors, self._lengths)
            row += sum(
                np.bincount(ids, word_errors, len(row)) for ids in self._of_words
            )
            row += sum(
                np.bincount(ids, char_errors, len(row)) for ids in self._of_letters
            )
        return gradient


@dataclass(frozen=True)
class WordTagger:
    """A fitted CRF. Model size depends only on the number of labels and training words."""

    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, words: Words, labels: np.ndarray, label_count: int) -> "WordTagger":
        """Fit the CRF by maximising the L2-regularised conditional log-likelihood with AdaGrad."""
        lexicon = Lexicon.of(words.hashes, labels)
        features = _Features(words, lexicon)
        one_hot_labels = np.eye(label_count)[labels]
        _, starts, lengths = split_ranges(
            words.text_words[:-1], np.diff(words.text_words), CHAIN_WORDS
        )
        transition_starts = concat_ranges(starts, lengths - 1)
        observed_counts = (
            one_hot_labels[transition_starts].T @ one_hot_labels[transition_starts + 1]
        )

        parameters = weights, transitions = np.zeros(
            (label_count, 2**_FEATURE_BITS)
        ), np.zeros_like(observed_counts)
        accumulators = [np.ones_like(parameter) for parameter in parameters]
        for _ in range(_EPOCHS):
            probabilities, expected_counts = forward_backward(
                features.scores(weights), transitions, words.text_words
            )
            gradients = (
                features.gradient(one_hot_labels - probabilities),
                observed_counts - expected_counts,
            )
            for parameter, gradient, accumulator in zip(
                parameters, gradients, accumulators, strict=True
            ):
                gradient -= _L2_PENALTY * parameter
                accumulator += gradient**2
                parameter += _LEARNING_RATE * gradient / np.sqrt(accumulator)
        return cls(lexicon, weights.astype(np.float32), transitions)

    def probabilities(self, words: Words) -> np.ndarray:
        """Return each word's marginal label probabilities, given its context."""
        scores = _Features(words, self.lexicon).scores(self.weights)
        return forward_backward(scores, self.transitions, words.text_words)[0]
