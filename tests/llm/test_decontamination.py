"""Test alignment against textbook Smith-Waterman, and contamination search against all-pairs alignment."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from chartledger.llm import jobs
from chartledger.llm.alignment import local_alignment_scores
from chartledger.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from chartledger.llm.inputs import read_benchmark
from chartledger.operators import sizing
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)


def textbook_score(query, target) -> int:
    prev_row, best_score = [0] * (len(target) + 1), 0
    for query_symbol in query:
        row = [0]
        for column, target_symbol in enumerate(target):
            row.append(
                max(
                    0,
                    prev_row[column] + (2 if query_symbol == target_symbol else -1),
                    prev_row[column + 1] - 1,
                    row[-1] - 1,
                )
            )
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def apply_random_edits(rng, text: str, rate: float) -> str:
    edits = (lambda word: "", lambda word: "other", lambda word: f"{word} extra")
    return " ".join(
        rng.choice(edits)(word) if rng.random() < rate else word
        for word in text.split()
    )


def test_batched_alignment_matches_reference():
    rng = np.random.default_rng(1)
    queries, targets = (
        [rng.integers(0, 4, rng.integers(1, 25)) for _ in range(200)] for _ in range(2)
    )
    assert local_alignment_scores(queries, targets).tolist() == list(
        map(textbook_score, queries, targets)
    )


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, -1])
def test_edited_copy_scores_match_all_pairs_alignment(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    items = [(i, random_text(500 + i, 20 + 10 * i)) for i in range(5)]
    copies = [apply_random_edits(rng, items[i % 5][1], i / 100) for i in range(50)]
    documents = [
        (n, f"{random_text(n, rng.randint(0, 300))} {copy} {random_text(-n, n)}")
        for n, copy in enumerate(copies)
    ]
    scores = {
        (doc_id, item_id): textbook_score(item.split(), text.split())
        / (2 * len(item.split()))
        for doc_id, text in documents
        for item_id, item in items
    }
    matches = find_contamination(
        make_dataframe(spark, documents), make_dataframe(spark, items, "item_id")
    ).collect()
    assert {(row.doc_id, row.item_id): row.similarity for row in matches} == {
        k: s for k, s in scores.items() if s >= 0.5
    }


@pytest.mark.parametrize(("copies", "verbatim"), [(1, 0), (1000, 0), (1000, 1)])
def test_detects_low_trigram_overlap_regardless_of_copy_count(spark, copies, verbatim):
    # Synthetic leak: replacing every fourth word leaves a quarter of the trigrams intact.
    item = random_text(600, 42)
    leak = " ".join(
        "other" if position % 4 == 3 else word
        for position, word in enumerate(item.split())
    )
    texts = [leak] * copies + [item] * verbatim + [" ".join(item.split()[:3])]
    documents = [
        (i, f"{random_text(1000 + i, 5)} {text}") for i, text in enumerate(texts)
    ]
    scores = {
        doc_id: textbook_score(item.split(), text.split()) / (2 * 42)
        for doc_id, text in documents
    }
    matches = find_contamination(
        make_dataframe(spark, documents), make_dataframe(spark, [(1, item)], "item_id")
    ).collect()
    assert len(matches) == copies + verbatim
    assert {row.doc_id: row.similarity for row in matches} == {
        k: s for k, s in scores.items() if s >= 0.5
    }


def test_detects_widely_leaked_and_long_items_and_keeps_clean_rows(spark):
    common_phrase = "which of the following is true"
    long_item = random_text(2, 500)
    items = [
        (1, f"{common_phrase} {random_text(1, 20)}"),
        (2, long_item),
        (3, None),
        (4, "two words"),
        (None, random_text(5, 9)),
    ]
    items += [items[0], (6, "这是一个只为测试编造的句子")]
    reformatted = items[0][1].replace("a", "A").replace(" ", ", ")
    leaked = [(i, f"{random_text(100 + i, 30)} {reformatted}") for i in range(60)]
    leaked += [
        (70, " ".join(long_item.split()[200:300])),
        (None, random_text(5, 9)),
        (71, "前言这是一个只为测试编造的句子后记"),
    ]
    clean = [
        (100 + i, f"{common_phrase} {random_text(200 + i, 30)} two words")
        for i in range(60)
    ] + edge_case_documents()
    docs_df = with_placeholder_columns(
        make_dataframe(spark, leaked + clean), "similarity", "text_hash", "row"
    )
    matches_df = find_contamination(docs_df, make_dataframe(spark, items, "item_id"))

    flags = Counter(
        flag_contamination(docs_df, matches_df)
        .select("doc_id", "contaminated", "similarity")
        .collect()
    )
    assert flags == Counter(
        [(doc_id, True, 1) for doc_id, _ in leaked]
        + [(doc_id, False, 0) for doc_id, _ in clean]
    )
    retained_rows = Counter(
        map(tuple, drop_contaminated(docs_df, matches_df).collect())
    )
    assert retained_rows == Counter(
        (*document, "similarity", "text_hash", "row") for document in clean
    )


def test_empty_benchmark_produces_no_matches(spark):
    assert find_contamination(
        make_dataframe(spark, edge_case_documents()),
        make_dataframe(spark, [], "item_id"),
    ).isEmpty()


def test_sample_flags_verbatim_copies_but_not_unrelated_documents(
    spark, sample_dir, sample_documents
):
    def extract_five_grams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    items = [item.text for item in read_benchmark(spark, sample_dir).collect()]
    item_ngrams = set().union(*map(extract_five_grams, items))
    verbatim_ids = {
        doc["doc_id"]
        for doc in sample_documents
        if any(item in doc["text"] for item in items)
    }
    overlapping_ids = {
        doc["doc_id"]
        for doc in sample_documents
        if extract_five_grams(doc["text"]) & item_ngrams
    }
    rows = jobs.benchmark_contamination(spark, sample_dir).collect()
    assert len(rows) == len(sample_documents)
    assert (
        set()
        < verbatim_ids
        <= {row.doc_id for row in rows if row.contaminated}
        <= overlapping_ids
    )
