"""Anchor points for a Hamming-distance join of 64-bit fingerprints.

The anchors are the codewords of the binary Golay code: every 23-bit word is within 3 bits of exactly one,
its *home* anchor. If two fingerprints differ in at most d bits, each is within 3 + d bits of the other's home
(Afrati et al., "Anchor-points algorithms for Hamming and edit distances using MapReduce", 2014). One block
of 23 bits gives 4,096 anchors; the product of the code over two or three blocks gives 4,096^2 or 4,096^3.
"""

import numpy as np

from chartledger.llm.arrays import lengths_to_offsets, concat_ranges

# The [23, 12, 7] Golay code: generator polynomial, length, data bits and covering radius.
_GENERATOR_POLYNOMIAL = 0b110001110101
_CODEWORD_BITS = 23
_DATA_BITS = 12
_COVERING_RADIUS = 3

_CHECK_BITS = _CODEWORD_BITS - _DATA_BITS
_MAX_BLOCKS = 3


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_DATA_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def choose_block_count(num_fingerprints: int, max_per_anchor: int) -> int:
    """Return the fewest blocks, up to ``_MAX_BLOCKS``, averaging at most ``max_per_anchor`` fingerprints per home anchor."""
    candidates = (
        count
        for count in range(1, _MAX_BLOCKS)
        if num_fingerprints <= max_per_anchor * 2 ** (_DATA_BITS * count)
    )
    return next(candidates, _MAX_BLOCKS)


class CoveringCode:
    """Generates anchors from a fingerprint's lowest ``num_blocks`` blocks, for pairs within ``max_distance`` bits."""

    def __init__(self, num_blocks: int, max_distance: int):
        self._blocks = num_blocks
        self._max_distance = max_distance
        errors = np.flatnonzero(
            np.bitwise_count(np.arange(2**_CODEWORD_BITS, dtype=np.uint32))
            <= _COVERING_RADIUS + max_distance
        )
        syndromes = _compute_syndromes(errors)
        excess = np.maximum(
            np.bitwise_count(errors).astype(np.int8) - _COVERING_RADIUS, 0
        )
        order = np.lexsort([excess, syndromes])
        self._errors = errors[order].astype(np.int32)
        self._excess = excess[order]
        counts = [
            np.bincount(syndromes[excess <= distance_budget])
            for distance_budget in range(max_distance + 1)
        ]
        self._reachable = np.column_stack(counts)
        self._starts = lengths_to_offsets(counts[-1])

    def anchors_near(
        self, fingerprints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return parallel arrays of fingerprint, anchor and home-anchor flag for each fingerprint's anchors in range.

        An anchor is in range if its distance beyond the covering radius, summed over all blocks, is at
        most ``max_distance``.
        """
        anchors = np.zeros(len(fingerprints), np.int64)
        distance_budget = np.full(len(fingerprints), self._max_distance)
        for block in range(self._blocks):
            words = (fingerprints.view(np.uint64) >> (block * _CODEWORD_BITS)).view(
                np.int64
            ) & (2**_CODEWORD_BITS - 1)
            syndromes = _compute_syndromes(words)
            counts = self._reachable[syndromes, distance_budget]
            error_indices = concat_ranges(self._starts[syndromes], counts)
            codewords = np.repeat(words, counts) ^ self._errors[error_indices]
            anchors = (np.repeat(anchors, counts) << _DATA_BITS) | (
                codewords >> _CHECK_BITS
            )
            fingerprints = np.repeat(fingerprints, counts)
            distance_budget = (
                np.repeat(distance_budget, counts) - self._excess[error_indices]
            )
        return fingerprints, anchors, distance_budget == self._max_distance
