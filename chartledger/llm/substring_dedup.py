"""Exact substring deduplication across documents, using column-wise suffix sorting.

Column-wise construction takes one iteration per symbol of the longest string, so it is impractical for whole
documents. Documents are instead split into short overlapping segments and hash-partitioned so that identical
windows always land in the same bucket. Each bucket is a string collection of bounded size:

1. Pack the texts into blocks, count the anchors in each block, and find the anchors that recur in the corpus.
2. Shuffle the segments with recurring anchors to their buckets, deduplicated within each block. To avoid
   skew, segments with a hot anchor are split into single windows, each partitioned by its own hash.
3. In each bucket, filter the segments again using longer anchors, then build their BWT and LCP array so that
   identical windows are adjacent. Occurrences outside the document with the smallest id are flagged as
   duplicates and removed from their source blocks.

Hashes are only used for routing. Window equality is determined by comparing bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from chartledger.llm.arrays import (
    to_binary_array,
    flatten_lists,
    flatten_strings,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from chartledger.llm.collection_bwt import sorted_suffixes
from chartledger.llm.frames import materialize_with_metrics
from chartledger.llm.segments import MAX_WINDOWS, split_into_segments, string_hashes
from chartledger.operators.sizing import task_count
from chartledger.sources.scratch import get_shared_folder, materialize_to_parquet

MIN_LENGTH = 50

# Target bytes of corpus text per block and per bucket.
BLOCK_BYTES = 4 * 1024 * 1024
BUCKET_BYTES = 4 * 1024 * 1024

# An anchor with more segments than this is a hot key and is spread across buckets.
HOT_SEGMENTS = 65_536

_CODEC = "zstd"
_NULL_ID_SENTINEL = np.iinfo(np.int64).max

_ANCHORS_SCHEMA = "block bigint, bucket bigint, anchors array<int>, counts array<int>"
_RECURRING_SCHEMA = "block bigint, recurring array<bigint>, is_hot array<boolean>"
_STRINGS_SCHEMA = "block bigint, bucket bigint, content binary, windows array<tinyint>, doc_ids array<bigint>"
_SEEN_SCHEMA = "block bigint, bucket bigint, seen array<int>"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


class _Candidates(NamedTuple):
    """A block's candidate duplicate segments and their distinct strings, sorted by bucket."""

    start: np.ndarray
    doc_id: np.ndarray
    string: np.ndarray
    strings: pa.Array
    buckets: np.ndarray
    first_ids: np.ndarray


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    options = pa.ipc.IpcWriteOptions(compression=_CODEC, use_threads=False)
    for batch in batches:
        for row_slice in text_slices(batch["text"], BLOCK_BYTES):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch[row_slice])
            yield pa.record_batch(
                {
                    "documents": [sink.getvalue().to_pybytes()],
                    "size": [batch[row_slice].nbytes],
                }
            )


def _unpack_block(documents: pa.Scalar) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block into its document ids, concatenated text bytes and text offsets."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    batch = pa.ipc.open_stream(documents.as_buffer(), options=options).read_next_batch()
    return batch["doc_id"], *flatten_strings(batch["text"])


def _bucket_rows(
    block: pa.Scalar, buckets: np.ndarray
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return key columns with one row per bucket, and each row's offsets into values sorted by bucket."""
    bucket_ids, counts = np.unique(buckets, return_counts=True)
    return {
        "block": pa.repeat(block, len(bucket_ids)),
        "bucket": pa.array(bucket_ids),
    }, lengths_to_offsets(counts)


def _find_recurring_anchors(bucket: pa.Table) -> pa.Table:
    """Return each block's anchors in this bucket that occur in more than one segment of the corpus."""
    anchors, offsets = flatten_lists(bucket["anchors"])
    anchor_codes = pa.array(anchors).dictionary_encode().indices.to_numpy()
    segment_counts = np.bincount(anchor_codes, flatten_lists(bucket["counts"])[0])[
        anchor_codes
    ]
    is_recurring = segment_counts > 1
    keys = (bucket["bucket"][0].as_py() << 32) | anchors[is_recurring].view(
        np.uint32
    ).astype(np.int64)
    offsets = lengths_to_offsets(is_recurring)[offsets]
    columns = {
        "recurring": to_list_array(keys, offsets),
        "is_hot": to_list_array(segment_counts[is_recurring] > HOT_SEGMENTS, offsets),
    }
    return pa.table({"block": bucket["block"], **columns}).filter(np.diff(offsets) > 0)


def _merge_windows_into_spans(
    is_start: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent flagged windows within each text, and return the span starts and ends."""
    continues_run = np.zeros(len(is_start) + 1, bool)
    continues_run[1:-1] = is_start[1:] & is_start[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_start & ~continues_run[:-1])
    ends = np.flatnonzero(is_start & ~continues_run[1:]) + length
    text_indices = np.searchsorted(offsets, starts, "right")
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > ends[:-1]) | (text_indices[1:] != text_indices[:-1])
    return starts[is_new_span], ends[np.roll(is_new_span, -1)]


@dataclass(frozen=True)
class _SubstringDeduplicator:
    """Executor-side deduplication steps for windows of ``length`` bytes."""

    length: int
    bucket_count: int
    folder: str

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build 64-bit keys with the bucket id in the upper half and the hash's low 32 bits in the lower half."""
        buckets = ((hashes >> 32) * self.bucket_count) >> 32
        return ((buckets << 32) | (hashes & 0xFFFFFFFF)).view(np.int64)

    def count_anchors(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, documents in zip(
                batch["block"], batch["documents"], strict=True
            ):
                _, data, offsets = _unpack_block(documents)
                anchors = split_into_segments(data, offsets, self.length).anchor
                keys, counts = np.unique(self._keys(anchors), return_counts=True)
                key_columns, row_offsets = _bucket_rows(block, keys >> 32)
                values = {
                    "anchors": keys.astype(np.int32),
                    "counts": counts.astype(np.int32),
                }
                yield pa.record_batch(
                    key_columns
                    | {
                        name: to_list_array(column, row_offsets)
                        for name, column in values.items()
                    }
                )

    def _candidates(
        self,
        doc_ids: pa.Array,
        data: np.ndarray,
        offsets: np.ndarray,
        bucket_results: pa.Table,
    ) -> _Candidates:
        segments = split_into_segments(data, offsets, self.length)
        keys = self._keys(segments.anchor)
        match_indices = (
            pc.index_in(keys, pa.array(flatten_lists(bucket_results["recurring"])[0]))
            .fill_null(-1)
            .to_numpy()
        )
        is_hot = np.append(flatten_lists(bucket_results["is_hot"])[0], False)[
            match_indices
        ]
        keep_unsplit = (match_indices >= 0) & ~is_hot
        hot_starts = concat_ranges(segments.start[is_hot], segments.windows[is_hot])
        starts = np.concatenate([segments.start[keep_unsplit], hot_starts])
        lengths = (
            np.concatenate([segments.windows[keep_unsplit], np.ones_like(hot_starts)])
            + self.length
            - 1
        )
        buckets = (
            np.concatenate(
                [
                    keys[keep_unsplit],
                    self._keys(mix64(string_hashes(data, self.length, hot_starts))),
                ]
            )
            >> 32
        )

        order = np.argsort(buckets, kind="stable")
        starts, lengths, content, string_to_code = (
            starts[order],
            lengths[order],
            data.tobytes(),
            {},
        )
        substrings = (
            content[start:end]
            for start, end in zip(starts.data, (starts + lengths).data, strict=True)
        )
        string_codes = np.fromiter(
            (
                string_to_code.setdefault(substring, len(string_to_code))
                for substring in substrings
            ),
            np.int64,
            len(starts),
        )
        segment_doc_ids = doc_ids.fill_null(_NULL_ID_SENTINEL).to_numpy()[
            np.searchsorted(offsets, starts, "right") - 1
        ]
        min_doc_ids = np.full(len(string_to_code), _NULL_ID_SENTINEL)
        string_buckets = np.zeros(len(string_to_code), np.int64)
        np.minimum.at(min_doc_ids, string_codes, segment_doc_ids)
        string_buckets[string_codes] = buckets[order]
        return _Candidates(
            starts,
            segment_doc_ids,
            string_codes,
            pa.array(string_to_code.keys(), pa.binary()),
            string_buckets,
            min_doc_ids,
        )

    def send_strings(self, block: pa.Table, bucket_results: pa.Table) -> pa.Table:
        candidates = self._candidates(
            *_unpack_block(block["documents"][0]), bucket_results
        )
        columns, row_offsets = _bucket_rows(block["block"][0], candidates.buckets)
        content, offsets = flatten_strings(candidates.strings)
        chunks = (content[start:end] for start, end in pairwise(offsets[row_offsets]))
        columns["content"] = pa.array(
            [pa.compress(chunk, _CODEC, asbytes=True) for chunk in chunks], pa.binary()
        )
        columns["windows"] = to_list_array(
            (np.diff(offsets) - self.length + 1).astype(np.int8), row_offsets
        )
        return pa.table(
            columns | {"doc_ids": to_list_array(candidates.first_ids, row_offsets)}
        )

    def _may_repeat(self, strings: pa.Array, copies: np.ndarray) -> np.ndarray:
        """Return the indices of strings that still have a recurring anchor when anchors are nearly window length.

        Short anchors produce fewer segments, but common phrases cause more false positives as the corpus grows.
        """
        content, offsets = flatten_strings(strings)
        segments = split_into_segments(
            content, offsets, self.length, self.length - self.length // 8
        )
        string_indices = np.searchsorted(offsets, segments.start, "right") - 1
        anchor_codes = pa.array(segments.anchor).dictionary_encode().indices.to_numpy()
        return np.unique(
            string_indices[
                np.bincount(anchor_codes, copies[string_indices])[anchor_codes] > 1
            ]
        )

    def _first_holders(self, strings: pa.Array, doc_ids: np.ndarray) -> np.ndarray:
        """Return the minimum document id in the LCP interval of each (string, window), given one id per string."""
        content, offsets = flatten_strings(strings)
        lengths = np.diff(offsets)
        content_mask = np.arange(lengths.max()) < lengths[:, None]
        matrix = np.zeros(content_mask.shape, np.uint8)
        matrix[content_mask] = content

        is_window = (
            np.arange(matrix.shape[1] + 1) + self.length <= lengths[:, None]
        ).ravel()
        cells, interval_start_masks = [], []
        for chunk in sorted_suffixes(matrix, lengths, self.length, self.folder):
            rows = np.flatnonzero(is_window.take(chunk.cell))
            cells.append(chunk.cell[rows])
            interval_start_masks.append(chunk.lcp[rows] < self.length)
        string_indices, window_offsets = np.divmod(
            np.concatenate(cells), matrix.shape[1] + 1
        )
        interval_starts = np.flatnonzero(np.concatenate(interval_start_masks))
        window_min_ids = np.full((len(matrix), MAX_WINDOWS), _NULL_ID_SENTINEL)
        interval_min_ids = np.minimum.reduceat(doc_ids[string_indices], interval_starts)
        window_min_ids[string_indices, window_offsets] = np.repeat(
            interval_min_ids, np.diff(interval_starts, append=len(string_indices))
        )
        return window_min_ids

    def find_seen_windows(self, bucket: pa.Table) -> pa.Table:
        """Return a bitmask per string flagging the windows that also occur in a document with a smaller id."""
        window_counts, row_offsets = flatten_lists(bucket["windows"])
        offsets = lengths_to_offsets(window_counts.astype(np.int64) + self.length - 1)
        doc_ids = flatten_lists(bucket["doc_ids"])[0]
        chunks = zip(bucket["content"], np.diff(offsets[row_offsets]), strict=True)
        content = b"".join(
            pa.decompress(chunk.as_buffer(), size, _CODEC) for chunk, size in chunks
        )
        # Deduplicate strings across blocks, keeping the minimum document id for each.
        strings = to_binary_array(
            np.frombuffer(content, np.uint8), offsets
        ).dictionary_encode()
        string_codes = strings.indices.to_numpy()
        min_doc_ids = np.full(len(strings.dictionary), _NULL_ID_SENTINEL)
        np.minimum.at(min_doc_ids, string_codes, doc_ids)
        window_min_ids = np.full((len(min_doc_ids), MAX_WINDOWS), _NULL_ID_SENTINEL)
        candidate_codes = self._may_repeat(
            strings.dictionary, np.bincount(string_codes)
        )
        if len(candidate_codes):
            window_min_ids[candidate_codes] = self._first_holders(
                strings.dictionary.take(candidate_codes), min_doc_ids[candidate_codes]
            )
        is_duplicate = np.column_stack(
            [column[string_codes] < doc_ids for column in window_min_ids.T]
        )
        return bucket.select(["block", "bucket"]).append_column(
            "seen", to_list_array(np.packbits(is_duplicate).view("<i4"), row_offsets)
        )

    def cut_out(self, block: pa.Table, bucket_results: pa.Table) -> pa.Table:
        doc_ids, data, offsets = _unpack_block(block["documents"][0])
        candidates = self._candidates(doc_ids, data, offsets, bucket_results)
        masks = flatten_lists(bucket_results.sort_by("bucket")["seen"])[0]
        # Each mask applies to the string's smallest document id in this block; for larger ids, all windows are duplicates.
        window_counts = (
            pc.binary_length(candidates.strings).to_numpy() - self.length + 1
        )
        full_masks = np.packbits(np.arange(MAX_WINDOWS) < window_counts[:, None]).view(
            "<i4"
        )
        masks = np.where(
            candidates.doc_id > candidates.first_ids[candidates.string],
            full_masks[candidates.string],
            masks[candidates.string],
        )
        is_start = np.zeros(len(data), bool)
        bits = masks.view(">u4").astype(np.uint32)
        for window_offset in range(MAX_WINDOWS):
            is_start[
                candidates.start[(bits & (1 << (MAX_WINDOWS - 1 - window_offset))) != 0]
                + window_offset
            ] = True

        starts, ends = _merge_windows_into_spans(is_start, offsets, self.length)
        run_lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(data)
        )
        span_offsets = np.searchsorted(starts, offsets)
        retained_bytes = data[
            np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        ]
        doc_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_bytes": np.diff(offsets),
                "spans": to_list_array(spans, span_offsets),
                "kept": to_binary_array(
                    retained_bytes,
                    offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, work_folder: str | None = None
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the text's UTF-8 length ``n_bytes``, the maximal removed ``spans``
    (byte offsets, end exclusive) and the ``kept`` bytes, which may end mid-character. Substrings are matched
    against the original input and never cross document boundaries. Null text is treated as empty. Documents
    with the same id, such as duplicate rows, are not deduplicated against each other.

    Temporary files from suffix sorting are written to ``work_folder``, which defaults to the shared folder.
    They exist only for the lifetime of the task that writes them.
    """
    if min_length < 1:
        raise ValueError("min_length must be at least 1")
    spark = docs.sparkSession
    blocks = docs.selectExpr("bigint(doc_id)", "text").mapInArrow(
        _pack_blocks, "documents binary, size bigint"
    )
    blocks, metrics = materialize_with_metrics(
        blocks.withColumn("block", monotonically_increasing_id()),
        "blocks",
        size="sum(size)",
    )
    bucket_count = max(ceil((metrics["size"] or 0) / BUCKET_BYTES), task_count(spark))
    deduplicator = _SubstringDeduplicator(
        min_length, bucket_count, work_folder or get_shared_folder(spark)
    )

    def cogroup_by_block(bucket_results: DataFrame, func, schema: str) -> DataFrame:
        return (
            blocks.groupBy("block")
            .cogroup(bucket_results.groupBy("block"))
            .applyInArrow(lambda left, right: func(left, right), schema)
        )

    anchors = blocks.mapInArrow(deduplicator.count_anchors, _ANCHORS_SCHEMA)
    recurring_anchors = materialize_to_parquet(
        anchors.groupBy("bucket").applyInArrow(
            _find_recurring_anchors, _RECURRING_SCHEMA
        ),
        "anchors",
    )
    strings_by_bucket = cogroup_by_block(
        recurring_anchors, deduplicator.send_strings, _STRINGS_SCHEMA
    ).groupBy("bucket")
    duplicate_masks = strings_by_bucket.applyInArrow(
        lambda bucket: deduplicator.find_seen_windows(bucket), _SEEN_SCHEMA
    )
    return cogroup_by_block(
        recurring_anchors.unionByName(duplicate_masks, allowMissingColumns=True),
        deduplicator.cut_out,
        _RESULT_SCHEMA,
    )
