"""Tests for the column-wise BWT and substring deduplication against a naive sort and a brute-force window lookup."""

import random
import re
from collections import Counter
from hashlib import sha256
from os.path import commonprefix, getsize

import numpy as np
import pyarrow as pa
import pytest

from chartledger.llm import collection_bwt, jobs, segments, substring_dedup
from chartledger.llm.substring_dedup import remove_repeated_substrings
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    nulls_last_key,
    random_text,
    with_placeholder_columns,
)


def expected_rows(documents, length):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    first_doc_by_window = {}
    for doc_id, data in sorted(texts, key=lambda text: nulls_last_key(text[0])):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if first_doc_by_window[data[start : start + length]] != doc_id:
                removal_mask[start : start + length] = b"x" * length
        deduped = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        yield doc_id, len(data), tuple(
            match.span() for match in re.finditer(b"x+", removal_mask)
        ), deduped


def actual_rows(df):
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in df.collect()
    )


@pytest.mark.parametrize("chunk_rows", [7, 1000])
@pytest.mark.parametrize(
    ("alphabet", "max_lcp"), [(b"ab", 4), (b"a", 300), (b"\x00\xffxyz", 9)]
)
def test_suffix_order_bwt_and_lcp_match_naive_sort(
    tmp_path, monkeypatch, alphabet, max_lcp, chunk_rows
):
    monkeypatch.setattr(collection_bwt, "CHUNK_ROWS", chunk_rows)
    rng = random.Random(max_lcp)
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 11))) for _ in range(30)]
    matrix = np.array([list(string.ljust(11, b"\0")) for string in strings], np.uint8)
    chunks = collection_bwt.sorted_suffixes(
        matrix, np.array(list(map(len, strings))), max_lcp, str(tmp_path)
    )
    bwt, lcp, cells = (
        np.concatenate(column).tolist() for column in zip(*chunks, strict=True)
    )

    starts = [divmod(cell, 12) for cell in cells]
    suffixes = [strings[index][offset:] for index, offset in starts]
    assert sorted(starts) == [
        (index, offset)
        for index, s in enumerate(strings)
        for offset in range(len(s) + 1)
    ]
    assert suffixes == sorted(suffixes)
    assert bwt == [
        strings[index][offset - 1] if offset else 0 for index, offset in starts
    ]
    assert lcp == [
        0,
        *(
            min(len(commonprefix(pair)), max_lcp)
            for pair in zip(suffixes, suffixes[1:], strict=False)
        ),
    ]
    assert not list(tmp_path.iterdir())


def test_each_round_spills_about_four_bytes_per_suffix(tmp_path, monkeypatch):
    file_sizes = []
    original_read = collection_bwt._consumed
    monkeypatch.setattr(
        collection_bwt,
        "_consumed",
        lambda fs, path: file_sizes.append(getsize(path)) or original_read(fs, path),
    )
    matrix = np.random.default_rng(1).integers(256, size=(500, 81), dtype=np.uint8)
    chunks = collection_bwt.sorted_suffixes(matrix, np.full(500, 81), 50, str(tmp_path))
    assert sum(len(chunk.cell) for chunk in chunks) == 500 * 82
    assert max(file_sizes) < 4.1 * 500 * 82


def test_offsets_and_lcps_exceeding_four_byte_encoding_do_not_overflow(tmp_path):
    width = 4_100
    matrix = np.full((1, width), ord("a"), np.uint8)
    (chunk,) = collection_bwt.sorted_suffixes(
        matrix, np.array([width]), width, str(tmp_path)
    )
    assert chunk.cell.tolist() == list(range(width, -1, -1))
    assert chunk.lcp.tolist() == [0, *range(width)]


def test_segments_sharing_less_than_a_window_skip_suffix_sort(tmp_path, monkeypatch):
    counts = []
    original_sort = substring_dedup.sorted_suffixes
    monkeypatch.setattr(
        substring_dedup,
        "sorted_suffixes",
        lambda *args: counts.append(len(args[0])) or original_sort(*args),
    )
    rng = random.Random(3)
    phrase = rng.randbytes(30)
    window = rng.randbytes(50)
    duplicate = rng.randbytes(52)
    strings = [b"a" + window, window + b"b", duplicate, duplicate]
    strings += [rng.randbytes(20) + phrase + rng.randbytes(20) for _ in range(100)]
    rows = [
        {
            "block": n,
            "bucket": 0,
            "content": pa.compress(string, "zstd", asbytes=True),
            "doc_ids": [n],
        }
        for n, string in enumerate(strings)
    ]
    bucket = pa.Table.from_pylist(rows).append_column(
        "windows", pa.array([[len(string) - 49] for string in strings])
    )
    deduplicator = substring_dedup._SubstringDeduplicator(50, 1, str(tmp_path))

    def get_seen_windows(table):
        masks = np.array(
            deduplicator.find_seen_windows(table)["seen"].to_pylist(), "<i4"
        )
        return np.argwhere(np.unpackbits(masks.view(np.uint8), axis=1)).tolist()

    assert get_seen_windows(bucket) == [[1, 0], [3, 0], [3, 1], [3, 2]]
    assert get_seen_windows(bucket.slice(4)) == []
    assert counts == [3]


def test_removes_50_byte_duplicates_but_keeps_49_byte_duplicates(spark):
    passage = random_text(1, 30).encode("ascii", "ignore").decode()
    documents = [
        (5, passage + passage),
        (6, f"[{passage[:49]}]"),
        (7, f"<{passage[:50]}{passage[70:120]}>"),
    ]
    rows = remove_repeated_substrings(
        with_placeholder_columns(make_dataframe(spark, documents), "block", "kept")
    ).collect()
    assert {row.doc_id: row.spans for row in rows} == {5: [], 6: [], 7: [(1, 101)]}


@pytest.mark.parametrize(
    ("length", "hot_segments"), [(50, 65_536), (50, 3), (1, 50), (6, 20), (100, 10)]
)
def test_overlapping_duplicates_across_blocks_match_brute_force(
    spark, monkeypatch, length, hot_segments
):
    monkeypatch.setattr(substring_dedup, "HOT_SEGMENTS", hot_segments)
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(segments, "_STEP_WINDOWS", 500)
    rng = random.Random(length)
    source = random_text(2, 300) + "ab" * 150 + "a" * 200

    def make_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.randint(0, 160)] + random_text(
            start, rng.randint(0, 2)
        )

    documents = [
        (rng.randrange(70), "".join(make_excerpt() for _ in range(rng.randint(0, 5))))
        for _ in range(80)
    ]
    documents += edge_case_documents()
    result_df = remove_repeated_substrings(make_dataframe(spark, documents), length)
    assert actual_rows(result_df) == Counter(expected_rows(documents, length))


def test_texts_shorter_than_window_are_unchanged(spark):
    documents = [(1, None), (2, ""), (3, "short"), (4, "short")]
    assert actual_rows(
        remove_repeated_substrings(make_dataframe(spark, documents))
    ) == Counter(expected_rows(documents, 50))


def test_sample_data_matches_brute_force(spark, sample_dir, sample_documents):
    expected = expected_rows(
        [(doc["doc_id"], doc["text"]) for doc in sample_documents], 50
    )
    digests = [
        (i, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for i, size, spans, deduped in expected
    ]
    assert sorted(
        map(tuple, jobs.substring_dedup(spark, sample_dir).collect())
    ) == sorted(digests)
