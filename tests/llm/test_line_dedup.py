"""Test the suffix array and line deduplication against pure-Python reference implementations."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from xxhash import xxh64_digest

from chartledger.llm import jobs
from chartledger.llm.line_dedup import MIN_CHARS, MIN_LINES, remove_repeated_lines
from chartledger.llm.suffix_array import suffix_array
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    nulls_last_key,
    random_text,
    with_placeholder_columns,
)


def expected_rows(documents, min_lines=MIN_LINES, min_chars=MIN_CHARS) -> Counter:
    def sort_key(document):
        return nulls_last_key(document[0]), int.from_bytes(
            xxh64_digest((document[1] or "").encode(), 42), signed=True
        )

    def iter_candidate_runs(text):
        lines = [
            (line_number, line.strip(" \t\r\x0b\x0c"))
            for line_number, line in enumerate((text or "").split("\n"))
        ]
        lines = [(line_number, line) for line_number, line in lines if line]
        for start in range(len(lines)):
            for stop in range(start + 1, len(lines) + 1):
                if line_counts[lines[stop - 1][1]] < 2:
                    break
                yield tuple(line for _, line in lines[start:stop]), range(
                    lines[start][0], lines[stop - 1][0] + 1
                )

    distinct_docs = sorted(set(documents), key=sort_key)
    line_counts = Counter(
        line.strip(" \t\r\x0b\x0c")
        for _, text in distinct_docs
        for line in (text or "").split("\n")
    )
    run_counts = Counter(
        run for _, text in distinct_docs for run, _ in iter_candidate_runs(text)
    )
    seen, results = set(), {}
    for doc_id, text in distinct_docs:
        removed_lines, longest_repeat = set(), 0
        for run, line_numbers in iter_candidate_runs(text):
            if run in seen and (
                len(run) >= min_lines or sum(map(len, run)) >= min_chars
            ):
                removed_lines.update(line_numbers)
            seen.add(run)
            longest_repeat = max(longest_repeat, len(run) if run_counts[run] > 1 else 0)
        deduplicated_text = text and "\n".join(
            line
            for line_number, line in enumerate(text.split("\n"))
            if line_number not in removed_lines
        )
        results[doc_id, text] = (
            doc_id,
            deduplicated_text,
            tuple(sorted(removed_lines)),
            longest_repeat,
        )
    return Counter(results[document] for document in documents)


def actual_rows(deduplicated_df) -> Counter:
    return Counter(
        (row.doc_id, row.text, tuple(row.removed_lines), row.longest_repeat)
        for row in deduplicated_df.collect()
    )


def test_suffix_array_is_sorted_with_exact_lcp(spark):
    rng = random.Random(1)
    sequences = [rng.choices([5, -3, 70], k=rng.randint(1, 12)) for _ in range(40)]
    sequences += [[5] * 21, [5] * 21, [5, -3] * 9, [5] * 8, [9], sequences[0]]
    rows = suffix_array(
        spark.createDataFrame(
            enumerate(sequences), "sequence bigint, symbols array<bigint>"
        )
    ).collect()

    suffixes = sorted(
        (s[offset:], sequence_id, offset)
        for sequence_id, s in enumerate(sequences)
        for offset in range(len(s))
    )
    expected = [
        (
            rank + 1,
            sequence_id,
            offset,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, sequence_id, offset) in enumerate(suffixes)
    ]
    assert (
        sorted((row.place, row.sequence, row.offset, row.lcp) for row in rows)
        == expected
    )


def test_keeps_first_occurrences_and_short_duplicates(spark):
    long_line = "x" * MIN_CHARS
    documents = [
        (2, "intro\na\n\n b \nc\nd\nend"),
        (1, f"a\nb\nc\nd\n{long_line}\n{long_line[1:]}"),
        (3, f"a\nb\nother\n{long_line}\nmore\n{long_line[1:]}"),
        (4, "z\nz\nz\nz\nz"),
    ]
    docs_df = with_placeholder_columns(
        make_dataframe(spark, documents), "lines", "row", "text_hash", "N_LINES"
    )
    rows = {
        row.doc_id: row for row in remove_repeated_lines(docs_df, min_lines=3).collect()
    }
    expected_texts = {
        1: documents[1][1],
        2: "intro\nend",
        3: f"a\nb\nother\nmore\n{long_line[1:]}",
        4: "z",
    }
    assert {doc_id: row.text for doc_id, row in rows.items()} == expected_texts
    assert rows[2] == (
        2,
        "intro\nend",
        "lines",
        "row",
        "text_hash",
        7,
        [1, 2, 3, 4, 5],
        4,
    )


def test_keeps_short_headers_and_footers_only_in_first_document(spark):
    bodies = [random_text(i, 8) for i in range(30)]
    documents = [(i, f"Home\n{body}\nContact\n\nTop") for i, body in enumerate(bodies)]
    documents += [(30, "first\ntwice"), (31, "twice\nsecond")]
    texts = {
        row.doc_id: row.text
        for row in remove_repeated_lines(make_dataframe(spark, documents)).collect()
    }
    assert texts == dict(enumerate(bodies)) | {
        0: documents[0][1],
        30: "first\ntwice",
        31: "second",
    }


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 100), (4, 9)])
def test_random_and_edge_case_documents_match_reference(spark, min_lines, min_chars):
    rng = random.Random(min_lines)
    lines = ["a", "bb", "cccc ", " cccc\r", "", "dddddddd"]
    documents = [
        (i % 50, "\n".join(rng.choices(lines, k=rng.randint(0, 14)))) for i in range(60)
    ]
    documents += [
        (100 + i, random_text(i % 3, 40, 4) + "\n" + random_text(i, 4))
        for i in range(20)
    ]
    documents += edge_case_documents()
    deduplicated_df = remove_repeated_lines(
        make_dataframe(spark, documents), min_lines, min_chars
    )
    assert actual_rows(deduplicated_df) == expected_rows(
        documents, min_lines, min_chars
    )


def test_sample_matches_reference(spark, sample_dir, sample_documents):
    expected = expected_rows([(doc["doc_id"], doc["text"]) for doc in sample_documents])
    assert actual_rows(jobs.line_dedup(spark, sample_dir)) == expected
