"""Vectorized word tokenization and hashing for batches of texts."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from chartledger.llm.arrays import GOLDEN_RATIO_64, mix64, lengths_to_offsets

# Scripts written without spaces between words; each character is treated as a separate word.
_UNSPACED_SCRIPT_PATTERN = regex.compile(
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

_SEPARATOR, _JOINING, _ALONE = range(3)


def _powers(base: int, count: int) -> np.ndarray:
    return np.full(count, base, np.uint64).cumprod()


class SpanHashes:
    """Polynomial prefix sums over an array of code points, for hashing any span in constant time."""

    def __init__(self, points: np.ndarray):
        self._sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(
            _powers(int(GOLDEN_RATIO_64), len(points)) * points, out=self._sums[1:]
        )
        self._shifts = _powers(pow(int(GOLDEN_RATIO_64), -1, 2**64), len(points))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of each span's content."""
        return mix64((self._sums[ends] - self._sums[starts]) * self._shifts[starts])


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans over the concatenated lowercase code points."""

    points: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text_points: np.ndarray  # Offset of each text in the code point array.
    text_words: np.ndarray  # Offset of each text in the word arrays.


class WordSplitter:
    """Splits texts into maximal runs of the given Unicode categories, such as ``"LM"`` for letters and marks."""

    def __init__(self, categories: str):
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)
        self._lower = np.zeros(sys.maxunicode + 1, np.uint32)
        word_chars = "".join(
            c
            for c in map(chr, range(len(self._kinds)))
            if unicodedata.category(c)[0] in categories
        )
        code_points = np.frombuffer(word_chars.encode("utf-32-le"), np.uint32)
        self._kinds[code_points] = _JOINING
        self._kinds[
            code_points[
                [
                    match.start()
                    for match in _UNSPACED_SCRIPT_PATTERN.finditer(word_chars)
                ]
            ]
        ] = _ALONE
        self._lower[code_points] = [ord(char.lower()[0]) for char in word_chars]
        # Truncate the lookup tables; all code points above the last word character share the final entry.
        self._kinds, self._lower = (
            self._kinds[: code_points[-1] + 2],
            self._lower[: code_points[-1] + 2],
        )

    def split(self, texts: pa.Array) -> Words:
        """Tokenize the texts into words, treating null text as empty."""
        strings = [text or "" for text in texts.to_pylist()]
        code_points = np.frombuffer(
            " ".join([*strings, ""]).encode("utf-32-le"), np.uint32
        )
        text_offsets = lengths_to_offsets([len(text) + 1 for text in strings])
        char_classes = self._kinds.take(code_points, mode="clip")
        continues_word = np.zeros(len(code_points) + 1, bool)
        continues_word[1:-1] = (char_classes[1:] == _JOINING) & (
            char_classes[:-1] == _JOINING
        )
        in_word = char_classes != _SEPARATOR
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        code_points = self._lower.take(code_points, mode="clip")
        hashes = SpanHashes(code_points).of(starts, ends)
        return Words(
            code_points,
            starts,
            ends,
            hashes,
            text_offsets,
            np.searchsorted(starts, text_offsets),
        )
