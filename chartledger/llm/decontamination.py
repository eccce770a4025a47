"""Detect verbatim or edited copies of benchmark items in training documents using seed-and-extend alignment.

1. Use every word n-gram of an item as a seed, however common: it may be the only one left in an edited copy.
2. Join the passages around seed hits to the items that share a seed.
3. Score each candidate pair by local alignment.

A Bloom filter drops non-seed n-grams before the shuffles. Its size is fixed regardless of benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.llm.alignment import MATCH, local_alignment_scores
from chartledger.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    text_slices,
)
from chartledger.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    unpack_rows,
)
from chartledger.llm.words import Words, WordSplitter
from chartledger.operators.sizing import broadcast_if_small
from chartledger.sources.scratch import materialize_to_parquet

SEED_WORDS = 3
MIN_SIMILARITY = 0.5

# Longer items are split into parts of this many words, with 50% overlap.
PART_WORDS = 64

# Minimum alignment score, expressed in matching words. Shorter items must match in full.
MIN_EVIDENCE_WORDS = 8

_FILTER_CELLS = 2**20
_PAIRS_PER_BATCH = 256


@dataclass(frozen=True)
class _BloomFilter:
    """An 8 MB blocked Bloom filter. Each hash sets two bits in one 64-bit cell."""

    cells: np.ndarray

    def find(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the set, including false positives."""
        cells = self.cells[ngrams & (_FILTER_CELLS - 1)]
        return np.flatnonzero(
            (cells >> (ngrams >> 32 & 63)) & (cells >> (ngrams >> 38 & 63)) & 1
        )


def _build_bloom_filter(ngrams: DataFrame) -> _BloomFilter:
    bitmask_expr = "bit_or(shiftleft(1L, int(shiftright(gram, 32) & 63)) | shiftleft(1L, int(shiftright(gram, 38) & 63)))"
    cell_masks = (
        ngrams.groupBy(*aliased_exprs(cell=f"gram & {_FILTER_CELLS - 1}"))
        .agg(*aliased_exprs(bits=bitmask_expr))
        .toArrow()
    )
    cells = np.zeros(_FILTER_CELLS, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
    return _BloomFilter(cells)


@dataclass(frozen=True)
class _TextScanner:
    """Tokenises texts on the executors and extracts item parts and candidate passages."""

    splitter: WordSplitter
    seed_words: int

    def _slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, Words, np.ndarray]]:
        """Yield each batch slice without ``text``, its words, and the hash of the n-gram starting at each word."""
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words = self.splitter.split(batch["text"][row_slice])
                ngrams = np.zeros_like(words.hashes)
                for offset in range(self.seed_words):
                    ngrams = ngrams * GOLDEN_RATIO_64 + np.roll(words.hashes, -offset)
                yield batch[row_slice].drop_columns("text"), words, mix64(ngrams).view(
                    np.int64
                )

    def _hits(
        self, words: Words, ngrams: np.ndarray, seed_filter: _BloomFilter
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and row indices of filter hits, excluding n-grams that cross a text boundary."""
        hits = seed_filter.find(ngrams)
        row_indices = np.searchsorted(words.text_words, hits, "right") - 1
        in_bounds = hits + self.seed_words <= words.text_words[row_indices + 1]
        return hits[in_bounds], row_indices[in_bounds]

    @staticmethod
    def _excerpts(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Encode word ranges as binary values, using four bytes of each word's hash."""
        return to_binary_array(
            words.hashes[concat_ranges(starts, lengths)].astype("<u4").view(np.uint8),
            4 * lengths_to_offsets(lengths),
        )

    def cut_items(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items, words, ngrams in self._slices(batches):
            word_counts = np.diff(words.text_words)
            stride = PART_WORDS // 2
            last_starts = np.maximum(word_counts - PART_WORDS, 0)
            part_counts = np.where(
                word_counts >= self.seed_words, 1 - (-last_starts // stride), 0
            )
            row_indices = np.repeat(np.arange(len(word_counts)), part_counts)
            starts = words.text_words[row_indices] + np.minimum(
                concat_ranges(0, part_counts) * stride, last_starts[row_indices]
            )
            lengths = np.minimum(word_counts[row_indices], PART_WORDS)
            ngram_counts = lengths - self.seed_words + 1
            parts = items.take(row_indices).append_column(
                "item_words", self._excerpts(words, starts, lengths)
            )
            yield parts.append_column(
                "grams",
                to_list_array(
                    ngrams[concat_ranges(starts, ngram_counts)],
                    lengths_to_offsets(ngram_counts),
                ),
            )

    def cut_passages(
        self, batches: Iterator[pa.RecordBatch], seed_filter: _BloomFilter
    ) -> Iterator[pa.RecordBatch]:
        """Yield the seed hits in each ``PART_WORDS`` window, with enough context to cover any alignment."""
        for docs, words, ngrams in self._slices(batches):
            hits, row_indices = self._hits(words, ngrams, seed_filter)
            window_starts, hit_offsets = np.unique(
                hits - (hits - words.text_words[row_indices]) % PART_WORDS,
                return_index=True,
            )
            row_indices = row_indices[hit_offsets]
            starts = np.maximum(
                window_starts - 3 * PART_WORDS, words.text_words[row_indices]
            )
            ends = np.minimum(
                window_starts + 4 * PART_WORDS, words.text_words[row_indices + 1]
            )
            passages = docs.take(row_indices).append_column(
                "passage_words", self._excerpts(words, starts, ends - starts)
            )
            yield passages.append_column(
                "grams", to_list_array(ngrams[hits], np.append(hit_offsets, len(hits)))
            )


def _align(items: pa.Array, passages: pa.Array) -> pa.Array:
    scores = [np.zeros(0, np.int32)]
    for start in range(0, len(items), _PAIRS_PER_BATCH):
        batches = (
            column[start : start + _PAIRS_PER_BATCH].to_pylist()
            for column in (items, passages)
        )
        scores.append(
            local_alignment_scores(
                *([np.frombuffer(words, "<u4") for words in batch] for batch in batches)
            )
        )
    return pa.array(np.concatenate(scores))


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    seed_words: int = SEED_WORDS,
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``text_hash``, ``item_id`` and ``similarity``.

    ``items`` must have ``item_id`` and ``text`` columns. Words are case-insensitive runs of letters, marks
    and digits. Similarity is the best local alignment score divided by the score of a verbatim copy. A copy
    is a candidate if it preserves any ``seed_words`` consecutive words of the item, regardless of the rest
    of the corpus. Null texts and items shorter than a seed never match.
    """
    scanner = _TextScanner(WordSplitter("LMN"), seed_words)
    parts = items.selectExpr("bigint(item_id)", "text").distinct()
    parts = parts.mapInArrow(
        scanner.cut_items, "item_id bigint, item_words binary, grams array<bigint>"
    )
    parts = materialize_to_parquet(
        parts.withColumn("part", monotonically_increasing_id()), "items"
    )
    seeds = broadcast_if_small(
        parts.selectExpr("part", "explode(array_distinct(grams)) AS gram")
    )

    seed_filter = _build_bloom_filter(seeds)
    passages = docs.select(*document_key(), "text").mapInArrow(
        lambda batches: scanner.cut_passages(batches, seed_filter),
        "doc_id bigint, text_hash bigint, passage_words binary, grams array<bigint>",
    )
    passages = materialize_to_parquet(
        passages.withColumn("passage", monotonically_increasing_id()), "passages"
    )
    pairs = (
        passages.selectExpr("passage", "explode(grams) AS gram")
        .join(seeds, "gram")
        .select("passage", "part")
    )
    pairs = (
        pairs.distinct()
        .join(passages, "passage")
        .join(broadcast_if_small(parts.drop("grams")), "part")
    )

    scored = pairs.withColumn(
        "score", arrow_udf(_align, "int")("item_words", "passage_words")
    )
    scored = scored.withColumns(expr_map(perfect=f"{MATCH} * length(item_words) / 4"))
    meets_threshold = f"score >= greatest({min_similarity} * perfect, least({MATCH * MIN_EVIDENCE_WORDS}, perfect))"
    return (
        scored.where(meets_threshold)
        .groupBy(*DOCUMENT_KEY, "item_id")
        .agg(*aliased_exprs(similarity="max(score / perfect)"))
    )


def flag_contamination(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``contaminated``, the matching ``item_ids`` and the best ``similarity`` (0 if none) to every row."""
    aggregates = aliased_exprs(
        item_ids="sort_array(collect_list(item_id))", similarity="max(similarity)"
    )
    result_columns = expr_map(
        contaminated="similarity IS NOT NULL",
        item_ids="coalesce(item_ids, array())",
        similarity="coalesce(similarity, 0)",
    )
    joined = join_documents(docs, matches.groupBy(*DOCUMENT_KEY).agg(*aggregates))
    return unpack_rows(joined.withColumns(result_columns), list(result_columns))


def drop_contaminated(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop documents that appear in ``matches``, leaving the remaining rows unchanged."""
    return unpack_rows(
        join_documents(
            docs,
            broadcast_if_small(matches.select(*DOCUMENT_KEY).distinct()),
            "left_anti",
        ),
        [],
    )
