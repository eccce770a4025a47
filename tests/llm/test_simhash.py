"""Tests for SimHash fingerprints, anchors and near-duplicate groups against a brute-force pairwise comparison."""

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chartledger.llm import jobs, simhash
from chartledger.llm.covering_code import CoveringCode, choose_block_count
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    nulls_last_key,
    random_text,
    with_placeholder_columns,
    split_words,
)


def fingerprint(text) -> int:
    words = split_words(
        "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def components(nodes, edges) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in groups[a]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def hamming_components(values, max_distance=3) -> dict:
    return components(
        values,
        [
            (a, b)
            for a in values
            for b in values
            if ((a ^ b) % 2**64).bit_count() <= max_distance
        ],
    )


def expected_rows(documents) -> Counter:
    rows = [(doc_id, fingerprint(text)) for doc_id, text in documents]
    groups = hamming_components({value for _, value in rows})
    component_ids = {
        groups[value]: doc_id
        for doc_id, value in sorted(rows, key=lambda row: nulls_last_key(row[0]))[::-1]
    }
    return Counter(
        (doc_id, value, component_ids[groups[value]]) for doc_id, value in rows
    )


def flip_random_bits(rng, value: int, num_bits: int) -> int:
    return (
        value + 2**63 ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))
    ) - 2**63


@pytest.mark.parametrize("blocks", [1, 2, 3])
def test_fingerprint_has_one_home_anchor_probed_by_all_neighbours(blocks):
    code = CoveringCode(blocks, 3)
    rng = random.Random(blocks)
    for _ in range(1000):
        value = rng.getrandbits(64) - 2**63
        _, anchors, is_home = code.anchors_near(np.array([value]))
        assert is_home.sum() == 1 and len(set(anchors)) == len(anchors)
        assert (
            anchors[is_home][0]
            in code.anchors_near(np.array([flip_random_bits(rng, value, 3)]))[1]
        )


def test_block_count_scales_with_corpus_size():
    assert [
        choose_block_count(count, 1000) for count in (0, 4_096_000, 4_096_001, 10**12)
    ] == [1, 1, 2, 3]


@pytest.mark.parametrize(
    ("distance", "residents", "visitors"), [(3, 2048, 131_072), (3, 4, 16), (1, 4, 16)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, distance, residents, visitors
):
    monkeypatch.setattr(simhash, "TILE_RESIDENTS", residents)
    monkeypatch.setattr(simhash, "TILE_VISITORS", visitors)
    rng, values = random.Random(distance), [0, -1, 2**62 + 12345]
    for _ in range(150):
        values.append(
            flip_random_bits(rng, rng.choice(values), rng.randint(1, distance + 1))
        )
    values = set(values)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint bigint"
    )
    edges = simhash.link_fingerprints(fingerprints_df, len(values), distance).collect()
    assert components(values, edges) == hamming_components(values, distance)


def test_edge_case_rows_are_grouped_and_deduplicated(spark):
    base_text = random_text(1, 600)
    documents = [
        *edge_case_documents(),
        *((n, f"{base_text} {random_text(n, 2)}") for n in range(30)),
        (40, base_text.upper()),
    ]
    docs_df = with_placeholder_columns(
        make_dataframe(spark, documents), "fingerprint", "size", "row", "text_hash"
    )
    rows = simhash.near_duplicate_groups(docs_df).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == expected_rows(documents)

    deduped_df = simhash.drop_near_duplicates(docs_df)
    groups = hamming_components({fingerprint(text) for _, text in documents})
    representatives = {
        (groups[value], component_id)
        for _, value, component_id in expected_rows(documents)
    }
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(
        (groups[fingerprint(row.text)], row.doc_id) for row in deduped_df.collect()
    ) == Counter(representatives)


def test_sample_data_matches_brute_force(spark, sample_dir, sample_documents):
    expected = expected_rows([(doc["doc_id"], doc["text"]) for doc in sample_documents])
    rows = jobs.simhash_groups(spark, sample_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (i, f"{value:016x}", component_id) for i, value, component_id in expected
    )
