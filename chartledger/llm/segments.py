"""Split texts into short segments so that identical byte windows fall in segments with the same anchor.

A window's *anchor* is its minimizer: the minimum hash of its half-length substrings (Roberts et al.,
"Reducing storage requirements for biological sequence comparison", 2004). Adjacent windows usually
share an anchor, so consecutive windows with the same anchor are grouped into one segment.
"""

from typing import NamedTuple

import numpy as np

from chartledger.llm.arrays import GOLDEN_RATIO_64, split_ranges, mix64

# Maximum windows per segment, so that any subset of them fits in a 32-bit mask.
MAX_WINDOWS = 32

# Windows are hashed in batches that fit in the CPU cache.
_STEP_WINDOWS = 32_768


class Segments(NamedTuple):
    """Runs of consecutive windows that belong to the same text and share an anchor."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def string_hashes(
    data: np.ndarray, length: int, starts: np.ndarray | slice = slice(None)
) -> np.ndarray:
    """Hash the ``length`` bytes at each offset in ``starts``, which defaults to every valid offset."""
    window_count = max(len(data) - length + 1, 0)
    words = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    hashes = (
        words[:window_count][starts] << (8 * max(8 - length, 0))
    ) * GOLDEN_RATIO_64
    for offset in range(length - 8, 0, -8):
        hashes ^= hashes >> 32
        hashes += words[offset : offset + window_count][starts]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int | None = None
) -> Segments:
    """Split the texts delimited by ``offsets`` into segments that cover every ``length``-byte window exactly once."""
    anchor_length = anchor_length or max(length // 2 - 1, 1)
    start_limits = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = is_boundary[::_STEP_WINDOWS] = (
        True
    )
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, len(data) - length + 1, _STEP_WINDOWS):
        hashes = string_hashes(
            data[start : start + _STEP_WINDOWS + length - 1], anchor_length
        )
        minima = _sliding_minima(hashes, length - anchor_length + 1)
        batch_mask = is_boundary[start : start + len(minima)]
        batch_mask[1:] |= minima[1:] != minima[:-1]
        anchors.append(minima.take(np.flatnonzero(batch_mask)))

    boundaries = np.flatnonzero(is_boundary)
    valid_indices = np.flatnonzero(
        boundaries[:-1]
        < np.repeat(start_limits, np.diff(np.searchsorted(boundaries, offsets)))
    )
    range_indices, starts, window_counts = split_ranges(
        boundaries[valid_indices], np.diff(boundaries)[valid_indices], MAX_WINDOWS
    )
    return Segments(
        starts,
        window_counts,
        mix64(np.concatenate(anchors)[valid_indices[range_indices]]),
    )
