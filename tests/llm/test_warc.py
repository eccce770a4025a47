"""Tests that WARC archives round-trip exactly and the merged index matches a naive sort. All pages are synthetic."""

import gzip
import io
import random
from collections import Counter
from datetime import UTC, datetime
from hashlib import sha256
from itertools import chain, groupby

import pytest
from pyspark.sql.functions import col

from chartledger.llm import capture_index, jobs
from chartledger.llm.inputs import read_pages
from chartledger.llm.loser_tree import merge_runs
from chartledger.llm.warc import read_archives, resolve_revisits, write_archives
from chartledger.llm.warc_records import format_record, read_records
from chartledger.operators import sizing
from tests.llm.builders import nulls_last_key, random_text, with_placeholder_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
RESULT_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def expected_rows(pages) -> Counter:
    originals, rows = {}, []
    for page_id, _, html in sorted(pages, key=lambda page: nulls_last_key(page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", originals[payload])
            if payload in originals and len(payload) >= 100
            else ("response", None)
        )
        originals.setdefault(payload, page_id)
        rows.append((page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref))
    return Counter(rows)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16, 33])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [
        sorted((rng.randrange(20),) for _ in range(rng.randrange(9)))
        for _ in range(count)
    ]
    assert list(merge_runs(runs)) == sorted(chain(*runs))


def test_corrupt_archive_is_rejected():
    # The corruption is synthetic.
    with pytest.raises(ValueError, match="cut off"):
        list(
            read_records(
                io.BytesIO(format_record({"WARC-Type": "resource"}, b"block")[:-3])
            )
        )
    with pytest.raises(ValueError, match="not one WARC record"):
        list(
            read_records(
                io.BytesIO(
                    gzip.compress(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nblock\r\n\r\n")
                )
            )
        )


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, -1])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    embedded_warc = (
        "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\nContent-Length: 0\r\n\r\n\x00😀" * 3
    )
    pages = [
        (page_id, f"http://example.org/{page_id}", "é" * 50)
        for page_id in range(9, 2, -1)
    ]
    pages += [
        (10, "http://example.org/a b\r\nWARC-Type: revisit", embedded_warc),
        (11, None, embedded_warc),
        (None, "", embedded_warc),
    ]
    pages += [
        (12, "a", "x" * 99),
        (13, "b", "x" * 99),
        (14, "c", None),
        (14, "c", None),
        (15, "d", random_text(1, 60_000)),
    ]
    pages += [(16, "e", "y" * 100)] * 3 + [
        (17, "e", "y" * 100),
        (None, None, "z" * 100),
        (None, "f", "z" * 100),
    ]
    output_dir = tmp_path / "some archives"
    archives_df = write_archives(
        with_placeholder_columns(
            spark.createDataFrame(pages, PAGE_SCHEMA), "digest", "payload"
        ),
        str(output_dir),
    )
    records = resolve_revisits(read_archives(archives_df)).collect()

    assert Counter(
        tuple(record[name] for name in RESULT_COLUMNS) for record in records
    ) == expected_rows(pages)
    assert len({record.record_id for record in records}) == len(pages)
    record = next(record for record in records if record.page_id == 10)
    assert (record.url, record.payload.decode()) == (
        "http://example.org/a%20b%0D%0AWARC-Type:%20revisit",
        embedded_warc,
    )
    with open(record.path, "rb") as archive:
        member = gzip.decompress(
            archive.read()[record.offset : record.offset + record.length]
        )
    assert member.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"WARC-Date: 1970-01-01T00:00:00Z\r\n" in member
    assert {str(path) for path in output_dir.iterdir()} == {
        row.path for row in archives_df.collect()
    }
    with pytest.raises(FileExistsError):
        write_archives(spark.createDataFrame(pages, PAGE_SCHEMA), str(output_dir))


def test_capture_timestamps_round_trip(spark, tmp_path):
    captured_at = datetime(2026, 3, 8, 7, 30, 0, 120, UTC)
    pages_df = spark.createDataFrame(
        [(1, "a", "b", captured_at)], f"{PAGE_SCHEMA}, fetched timestamp"
    )
    assert (
        read_archives(write_archives(pages_df, str(tmp_path), "fetched"))
        .first()
        .captured_at.astimezone(UTC)
        == captured_at
    )


def test_url_key_canonicalizes_equivalent_urls(spark):
    expected_keys = {
        "HTTP://user@www.Example.org:80/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "https://example.org/a?a=1&b=2": "org,example)/a?a=1&b=2",
        "https://m.example.org:8080": "org,example,m:8080)/",
        "No URL": "no url",
        None: "",
    }
    urls_df = spark.createDataFrame([(url,) for url in expected_keys], "url string")
    assert (
        dict(urls_df.select("url", capture_index.url_key(col("url"))).collect())
        == expected_keys
    )


def test_captures_are_ordered_across_runs_and_ranges(spark, monkeypatch):
    monkeypatch.setattr(capture_index, "RANGE_CAPTURES", 25)
    rng = random.Random(1)
    urls = [
        None,
        *["http://hot.example.org/"] * 20,
        *(f"http://example.org/{name}" for name in "abcdéz😀￮"),
    ]
    rows = [
        (rng.choice(urls), datetime(2026, 1, rng.randint(1, 9)), "file", offset)
        for offset in range(400)
    ]
    records_df = spark.createDataFrame(
        rows, "url string, captured_at timestamp, path string, offset bigint"
    )
    index = capture_index.index_captures(
        with_placeholder_columns(records_df.repartition(7), "run", "place", "url_key")
    ).collect()

    index.sort(key=lambda row: (row.url_key, row.captured_at, row.offset))
    assert [(row.index_position, row.run) for row in index] == [
        (position, "run") for position in range(400)
    ]
    for _, captures in groupby(index, lambda row: row.url_key):
        numbering = [(row.capture_number, row.capture_count) for row in captures]
        assert numbering == [(i + 1, len(numbering)) for i in range(len(numbering))]


def test_sample_data_round_trips_in_index_order(spark, sample_dir):
    rows = sorted(
        jobs.warc_capture_index(spark, sample_dir).collect(),
        key=lambda row: row.index_position,
    )
    assert Counter(row[:5] for row in rows) == expected_rows(
        read_pages(spark, sample_dir).collect()
    )
    assert [row.url_key for row in rows] == sorted(row.url_key for row in rows)
