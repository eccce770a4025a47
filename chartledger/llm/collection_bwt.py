"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array for many short strings.

Implements Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for next-generation
sequencing datasets", 2012. Each round inserts one more symbol of every string, from right to left. It
streams the previous round's file and writes the next, so only one chunk and a few integers per string
are held in memory.

Because every round copies every row, each row is packed into one integer: the suffix's LCP, offset and BWT symbol.
String ids are stored separately: suffixes with the same offset keep their relative order, so the ids are written once.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from chartledger.llm.arrays import lengths_to_offsets
from chartledger.llm.storage import open_storage

CHUNK_ROWS = 262_144

_ALPHABET = np.arange(256, dtype=np.uint8)
_SYMBOL_BITS = 8


class Chunk(NamedTuple):
    """Consecutive suffixes in sorted order."""

    bwt: (
        np.ndarray
    )  # Symbol preceding each suffix; 0 if the suffix is the whole string.
    lcp: np.ndarray  # Length of the common prefix with the previous suffix.
    cell: (
        np.ndarray
    )  # Flat start index of the suffix: string_id * (width + 1) + offset.


class _BitLayout:
    """Bit layout of a packed row, from most to least significant: LCP, offset, symbol."""

    def __init__(self, width: int, max_lcp: int):
        self.max_lcp = min(max_lcp, width)
        self.lcp_shift = _SYMBOL_BITS + width.bit_length()
        self.below_lcp = (1 << self.lcp_shift) - 1
        self.dtype = np.uint32 if self.max_lcp << self.lcp_shift < 2**32 else np.uint64

    def lcp(self, rows: np.ndarray) -> np.ndarray:
        return (rows >> self.lcp_shift).astype(np.min_scalar_type(self.max_lcp))


class _RoundUpdates(NamedTuple):
    """The next round's inserts, and the LCP updates for those rows and their successors, ordered by position."""

    new_place: np.ndarray
    new_string: np.ndarray
    place: np.ndarray
    lcp: np.ndarray


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    minima = values.take(starts)
    # Reverse the ascending ranges so that ``reduceat`` does not scan the gaps between them.
    long_ranges = np.flatnonzero(stops - starts > 1)[::-1]
    minima[long_ranges] = np.minimum.reduceat(
        values,
        np.column_stack([starts.take(long_ranges), stops.take(long_ranges)]).ravel(),
    )[::2]
    return minima


class _RoundScanner:
    """Computes the next round's updates while streaming the current round's chunks.

    A suffix extended by its BWT symbol keeps its rank among the rows with that symbol (LF mapping). Its LCP
    with its new neighbour is one more than the minimum LCP between their two original rows.
    """

    def __init__(self, layout: _BitLayout):
        self._layout = layout
        self._counts = np.zeros(len(_ALPHABET), np.int64)
        self._least_since_last = np.full(len(_ALPHABET), -1)
        self._last_was_new = np.zeros(len(_ALPHABET), bool)
        self._found = [
            tuple(np.zeros(0, dtype) for dtype in (np.uint8, np.int64, np.int32, bool))
        ]

    def read(self, chunk: np.ndarray, is_new: np.ndarray) -> None:
        bwt = chunk.astype(np.uint8)
        lcp = self._layout.lcp(chunk)
        order = np.argsort(bwt, kind="stable")
        bounds = np.append(np.searchsorted(bwt, _ALPHABET, sorter=order), len(order))
        present_symbols = np.flatnonzero(np.diff(bounds))
        first_indices = bounds[present_symbols]
        last_indices = bounds[present_symbols + 1] - 1
        lcp = np.append(lcp, np.full(2, self._layout.max_lcp, lcp.dtype))

        is_new = is_new[order]
        follows_new = np.roll(is_new, 1)
        follows_new[first_indices] = self._last_was_new[present_symbols]
        update_indices = np.flatnonzero(is_new | follows_new)
        rows = order[update_indices]
        symbols = bwt[rows]
        ranks = update_indices - bounds.take(symbols)
        min_lcp = _range_minima(
            lcp, np.where(ranks > 0, order[update_indices - 1] + 1, 0), rows + 1
        ).astype(np.int32)
        first_in_chunk = np.flatnonzero(ranks == 0)
        min_lcp[first_in_chunk] = np.minimum(
            min_lcp[first_in_chunk], self._least_since_last[symbols[first_in_chunk]]
        )
        self._found.append(
            (
                symbols,
                self._counts.take(symbols) + ranks,
                min_lcp,
                is_new[update_indices],
            )
        )

        self._counts += np.diff(bounds)
        self._last_was_new[present_symbols] = is_new[last_indices]
        self._least_since_last = np.minimum(self._least_since_last, lcp.min())
        self._least_since_last[present_symbols] = _range_minima(
            lcp, order[last_indices] + 1, np.full(len(present_symbols), len(lcp) - 1)
        )

    def changes(
        self, extended_ids: np.ndarray, starting_ids: np.ndarray
    ) -> _RoundUpdates:
        """Return updates that insert an empty suffix for ``starting_ids``, then the next suffix for ``extended_ids``.

        ``extended_ids`` holds the string ids of this round's new rows, ordered by BWT symbol and then by row.
        """
        symbols, ranks, min_lcp, is_new = map(
            np.concatenate, zip(*self._found, strict=True)
        )
        order = np.argsort(symbols, kind="stable")
        empty_suffix_positions = len(extended_ids) + np.arange(len(starting_ids))
        positions = (
            len(extended_ids) + len(starting_ids) + lengths_to_offsets(self._counts)
        ).take(symbols) + ranks
        positions = np.concatenate([empty_suffix_positions, positions.take(order)])
        is_new = np.concatenate([np.ones(len(starting_ids), bool), is_new.take(order)])
        lcp = np.pad(
            np.minimum(min_lcp.take(order) + 1, self._layout.max_lcp),
            (len(starting_ids), 0),
        )
        return _RoundUpdates(
            positions.compress(is_new),
            np.concatenate([starting_ids, extended_ids]),
            positions,
            lcp,
        )


def _merged(
    chunks: Iterable[np.ndarray],
    updates: _RoundUpdates,
    new_rows: np.ndarray,
    layout: _BitLayout,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Apply the updates and yield each resulting chunk with a mask of its inserted rows."""
    old_rows_before = updates.new_place - np.arange(len(new_rows))
    lcp_bits = updates.lcp.astype(layout.dtype) << layout.lcp_shift
    num_read = num_inserted = 0
    for chunk in chunks:
        start = num_read + num_inserted
        num_read += len(chunk)
        insert_slice = slice(
            num_inserted,
            num_inserted := int(np.searchsorted(old_rows_before, num_read, "right")),
        )
        size = num_read + num_inserted - start
        positions = updates.new_place[insert_slice] - start
        is_old = np.ones(size, bool)
        is_old[positions] = False
        rows = np.empty(size, layout.dtype)
        rows[is_old], rows[positions] = chunk, new_rows[insert_slice]
        update_slice = slice(*np.searchsorted(updates.place, [start, start + size]))
        positions = updates.place[update_slice] - start
        rows[positions] = (rows.take(positions) & layout.below_lcp) | lcp_bits[
            update_slice
        ]
        if size:
            num_chunks = -(-size // CHUNK_ROWS)
            yield from zip(
                np.array_split(rows, num_chunks),
                np.array_split(~is_old, num_chunks),
                strict=True,
            )


def _consumed(fs: FileSystem, path: str) -> Iterator[np.ndarray]:
    """Yield the chunks in a round's file, then delete the file."""
    with fs.open_input_stream(path) as stream:
        for batch in pa.ipc.open_stream(stream):
            yield batch[0].to_numpy()
    fs.delete_file(path)


def _unpack_chunks(
    chunks: Iterable[np.ndarray],
    id_file: pa.NativeFile,
    list_starts: np.ndarray,
    layout: _BitLayout,
) -> Iterator[Chunk]:
    """Unpack the final round's rows, reading string ids from the per-offset lists at ``list_starts`` in ``id_file``."""
    for rows in chunks:
        offsets = ((rows & layout.below_lcp) >> _SYMBOL_BITS).astype(
            np.min_scalar_type(len(list_starts))
        )
        string_ids = np.empty(len(rows), np.uint32)
        sizes = np.bincount(offsets, minlength=len(list_starts)) * string_ids.itemsize
        id_bytes = b"".join(
            id_file.read_at(sizes[offset], list_starts[offset])
            for offset in np.flatnonzero(sizes)
        )
        list_starts = list_starts + sizes
        string_ids[np.argsort(offsets, kind="stable")] = np.frombuffer(
            id_bytes, np.uint32
        )
        yield Chunk(
            rows.astype(np.uint8),
            layout.lcp(rows),
            string_ids * len(list_starts) + offsets,
        )


def sorted_suffixes(
    matrix: np.ndarray, lengths: np.ndarray, max_lcp: int, folder: str
) -> Iterator[Chunk]:
    """Yield the sorted suffixes of the strings in a padded byte matrix, empty ones first, capping LCPs at ``max_lcp``.

    Intermediate files are written to a new subdirectory of ``folder``, which is deleted at the end.
    """
    num_strings, width = matrix.shape
    if num_strings * (width + 1) >= 2**32:
        raise ValueError("A collection must have fewer than 2^32 symbols")
    preceding_symbols = np.ascontiguousarray(np.pad(matrix, [(0, 0), (1, 0)]).T)
    layout = _BitLayout(width, max_lcp)
    schema = pa.schema({"row": pa.from_numpy_dtype(layout.dtype)})
    fs, path = open_storage(f"{folder}/bwt-{uuid.uuid4().hex}")
    fs.create_dir(path)
    try:
        chunks, scanner, extended_ids = (
            [np.zeros(0, layout.dtype)],
            _RoundScanner(layout),
            np.zeros(0, np.uint32),
        )
        list_starts = np.zeros(width + 1, np.int64)
        with fs.open_output_stream(f"{path}/strings") as id_file:
            for column in reversed(range(width + 1)):
                starting_ids = np.flatnonzero(lengths == column).astype(np.uint32)
                updates, scanner = scanner.changes(
                    extended_ids, starting_ids
                ), _RoundScanner(layout)
                list_starts[column] = id_file.tell()
                id_file.write(updates.new_string.tobytes())
                symbols = preceding_symbols[column].take(updates.new_string)
                extended_ids = updates.new_string.take(
                    np.argsort(symbols, kind="stable")
                )
                new_rows, round_path = (
                    symbols.astype(layout.dtype) | (column << _SYMBOL_BITS),
                    f"{path}/{column}",
                )
                with fs.open_output_stream(round_path) as stream, pa.ipc.new_stream(
                    stream, schema
                ) as writer:
                    for rows, is_new in _merged(chunks, updates, new_rows, layout):
                        writer.write_batch(pa.record_batch([rows], schema))
                        if column:
                            scanner.read(rows, is_new)
                chunks = _consumed(fs, round_path)
        with fs.open_input_file(f"{path}/strings") as id_file:
            yield from _unpack_chunks(chunks, id_file, list_starts, layout)
    finally:
        fs.delete_dir(path)
