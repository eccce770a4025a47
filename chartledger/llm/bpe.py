"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Each task pre-tokenizes its texts into pieces and encodes each distinct piece once. Pieces of similar length
are padded into one matrix. In each iteration, every row merges its leftmost lowest-rank pair, looked up in
a hash table, and the matrix is compacted by dropping one column and any finished rows.
Very long pieces are split across rows to keep the running time linear. No shuffle is required.
"""

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from chartledger.llm.arrays import (
    GOLDEN_RATIO_64,
    SLICE_BYTES,
    bounded_slices,
    to_binary_array,
    split_ranges,
    flatten_lists,
    flatten_strings,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary size is capped because every task gets a copy.
MAX_TOKENS = 2**20

# Maximum bytes per matrix row. Longer pieces are split across rows.
ROW_BYTES = 512

# Sentinel used as both the padding id and the rank of an unmergeable pair.
_NO_RANK = np.int32(MAX_TOKENS)


class _PairRanks:
    """An open-addressing hash table mapping a pair of token ids to the rank of their concatenation."""

    def __init__(self, ranks: Mapping[bytes, int]):
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        merges = [
            (ranks[left], ranks[right], rank)
            for left, right, rank in splits
            if left in ranks and right in ranks
        ]
        left, right, merge_ranks = np.array(merges, np.int32).reshape(-1, 3).T
        self._bits = (3 * len(merge_ranks) + 1).bit_length()
        self._keys = np.zeros(2**self._bits, np.uint64)
        self._ranks = np.full(2**self._bits, _NO_RANK)
        keys, slots = self._hashed(left, right)
        for key, slot, rank in zip(
            keys.tolist(), slots.tolist(), merge_ranks.tolist(), strict=True
        ):
            while self._ranks[slot] != _NO_RANK:
                slot = (slot + 1) % len(self._ranks)
            self._keys[slot], self._ranks[slot] = key, rank

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = ((left.astype(np.uint64) << 32) | right.astype(np.uint64)).ravel()
        return keys, ((keys * GOLDEN_RATIO_64) >> (64 - self._bits)).view(np.int64)

    def look_up(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hashed(left, right)
        ranks = self._ranks[slots]
        pending = np.flatnonzero((ranks != _NO_RANK) & (self._keys[slots] != keys))
        while len(pending):
            slots[pending] = next_slots = (slots[pending] + 1) % len(self._ranks)
            ranks[pending] = self._ranks[next_slots]
            pending = pending[
                (ranks[pending] != _NO_RANK) & (self._keys[next_slots] != keys[pending])
            ]
        return ranks.reshape(left.shape)


class Vocabulary:
    """A BPE vocabulary whose ranks are the token ids. Ranks must be contiguous from 0 and cover all 256 bytes."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if len(ranks) > MAX_TOKENS or sorted(ranks.values()) != list(range(len(ranks))):
            raise ValueError(
                f"The ranks must count up from 0 and stay below {MAX_TOKENS}"
            )
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("Every single byte must be a token")
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(sorted(ranks, key=ranks.get), pa.binary())
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairRanks(ranks)

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, pattern: str = SPLIT_PATTERN
    ) -> "Vocabulary":
        """Read a file with a base64 token and its rank on each line; the folder defaults to ``TOKENIZER_DIR``."""
        fields = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            ),
            pattern,
        )

    def _merged(self, ids: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each matrix row until no mergeable pair remains. Every row must end in padding."""
        result = np.full_like(ids, _NO_RANK)
        active_rows = np.arange(len(ids))
        ranks = self._pairs.look_up(ids, np.roll(ids, -1, axis=1))
        while len(ids):
            merge_pos = ranks.argmin(axis=1)
            can_merge = ranks[np.arange(len(ids)), merge_pos] != _NO_RANK
            if not can_merge.all():
                result[active_rows[~can_merge], : ids.shape[1]] = ids[~can_merge]
                ids = ids[can_merge]
                ranks = ranks[can_merge]
                merge_pos = merge_pos[can_merge]
                active_rows = active_rows[can_merge]
            rows = np.arange(len(ids))
            shape = (len(ids), ids.shape[1] - 1)
            ids[rows, merge_pos] = ranks[rows, merge_pos]
            keep_mask = np.ones(ids.shape, bool)
            keep_mask[rows, merge_pos + 1] = False
            ids = ids[keep_mask].reshape(shape)
            ranks = ranks[keep_mask].reshape(shape)
            # For a merge in the first column, index -1 wraps around to the last column, which is padding.
            stale_pos = np.stack([merge_pos - 1, merge_pos])
            ranks[rows, stale_pos] = self._pairs.look_up(
                ids[rows, stale_pos], ids[rows, stale_pos + 1]
            )
        return result

    def _padded(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Build a padded matrix of byte ids, with one row for each string concatenated in ``data``."""
        mask = np.arange(lengths.max() + 1) < lengths[:, None]
        matrix = np.full(mask.shape, _NO_RANK)
        matrix[mask] = self._byte_ids[data]
        return matrix

    def _merged_lists(self, data: np.ndarray, lengths: np.ndarray) -> list[list[int]]:
        return [
            row[row != _NO_RANK].tolist()
            for row in self._merged(self._padded(data, lengths))
        ]

    def _encode_long_piece(self, data: np.ndarray) -> list[int]:
        """Encode a long piece as independent rows, then re-encode the tokens around each row boundary.

        A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent pair.
        It is therefore enough to widen the window around a boundary until the token at each end is unchanged.
        """

        @cache
        def reencode(*tokens: int) -> list[int]:
            token_bytes, offsets = flatten_strings(self._tokens.take(list(tokens)))
            return self._merged_lists(token_bytes, offsets[-1:])[0]

        *_, lengths = split_ranges(np.array([0]), np.array([len(data)]), ROW_BYTES)
        ids, *rows = self._merged_lists(data, lengths)
        for row in rows:
            radius = 1
            left_stable = False
            right_stable = False
            while not (left_stable and right_stable):
                radius *= 2
                boundary_ids = reencode(*ids[-radius:], *row[:radius])
                left_stable = radius >= len(ids) or boundary_ids[0] == ids[-radius]
                right_stable = radius >= len(row) or boundary_ids[-1] == row[radius - 1]
            ids[-radius:] = boundary_ids + row[radius:]
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces into flat token ids and offsets. A piece already in the vocabulary maps directly to its id."""
        data, offsets = flatten_strings(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        ids = np.full(len(data), _NO_RANK)
        ids[starts] = (
            pc.index_in(pieces.cast(pa.binary()), self._tokens)
            .fill_null(_NO_RANK)
            .to_numpy()
        )
        needs_merge = ids[starts] == _NO_RANK
        is_long = lengths > ROW_BYTES
        buckets = np.where(needs_merge & ~is_long, np.ceil(2 * np.log2(lengths)), 0)
        for bucket in np.unique(buckets[buckets > 0]):
            piece_indices = np.flatnonzero(buckets == bucket)
            byte_indices = concat_ranges(starts[piece_indices], lengths[piece_indices])
            matrix = self._padded(data[byte_indices], lengths[piece_indices])
            mask = matrix != _NO_RANK
            ids[byte_indices] = self._merged(matrix)[mask]
        for piece_index in np.flatnonzero(needs_merge & is_long):
            tokens = self._encode_long_piece(
                data[offsets[piece_index] : offsets[piece_index + 1]]
            )
            ids[starts[piece_index] : starts[piece_index] + len(tokens)] = tokens
        return ids[ids != _NO_RANK], lengths_to_offsets(ids != _NO_RANK)[offsets]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        pieces_by_text = [
            pa.array(self._pattern.findall(text or ""), pa.large_string())
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(pieces_by_text, pa.large_string())
            .combine_chunks()
            .dictionary_encode()
        )
        ids, offsets = self._encode_pieces(pieces.dictionary)
        indices = pieces.indices.to_numpy()
        counts = np.diff(offsets)[indices]
        return to_list_array(
            ids[concat_ranges(offsets[indices], counts)],
            lengths_to_offsets(counts)[
                lengths_to_offsets(list(map(len, pieces_by_text)))
            ],
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        ids, offsets = flatten_lists(id_lists)
        data, token_offsets = flatten_strings(self._tokens.take(ids))
        return to_binary_array(data, token_offsets[offsets])


def _convert_column(
    rows: DataFrame,
    source: str,
    length_fn: Callable[[pa.Array], pa.Array],
    convert_fn: Callable[[pa.Array], list[pa.Array]],
    results: str,
) -> DataFrame:
    """Apply ``convert_fn`` to column ``source`` in bounded slices, replacing it with the ``results`` DDL columns."""
    result_schema = StructType.fromDDL(results)
    passthrough_cols = rows.drop(source, *result_schema.names).columns
    # Positional aliases let any column pass through Arrow, even one with a dot in its name.
    aliased_cols = (
        col(f"`{name}`").alias(f"_{i}") for i, name in enumerate(passthrough_cols)
    )
    rows = rows.select(*aliased_cols, col(source).alias(source))
    schema = StructType([*rows.schema[:-1], *result_schema])

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                length_fn(batch[source]).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                passthrough_arrays = batch[row_slice].drop_columns(source).columns
                yield pa.record_batch(
                    [*passthrough_arrays, *convert_fn(batch[source][row_slice])],
                    schema.names,
                )

    return rows.mapInArrow(convert_batches, schema).toDF(
        *passthrough_cols, *result_schema.names
    )


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Tokenize ``text`` and replace it with ``token_ids``. A null or empty text produces an empty array.

    No special tokens are used. With ``decode_again``, the same pass adds the round-tripped bytes as ``decoded``.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = vocabulary.encode(texts)
        return [ids, vocabulary.decode(ids)] if decode_again else [ids]

    result_ddl = (
        "token_ids array<int>, decoded binary"
        if decode_again
        else "token_ids array<int>"
    )
    return _convert_column(docs, "text", pc.binary_length, encode_batch, result_ddl)


def decode_tokens(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``token_ids`` with the ``decoded`` bytes. Null decodes to empty bytes; an unknown id raises an error."""
    return _convert_column(
        rows,
        "token_ids",
        pc.list_value_length,
        lambda ids: [vocabulary.decode(ids)],
        "decoded binary",
    )
