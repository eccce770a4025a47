"""Tests for sharding: balance across three dimensions, group co-location and contiguous slot numbers."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq

from chartledger.llm import jobs
from chartledger.llm.sharding import (
    assign_shards,
    bin_pack_groups,
    add_document_weights,
    write_shards,
)
from chartledger.operators import ranking, sizing
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    random_text,
    with_placeholder_columns,
)


def by(rows, key_col, value_col) -> dict:
    grouped = defaultdict(list)
    for row in rows:
        grouped[row[key_col]].append(row[value_col])
    return grouped


def imbalance(rows, value_col, agg_func=sum) -> float:
    loads = [agg_func(values) for values in by(rows, "shard", value_col).values()]
    return max(loads) / np.mean(loads)


def assert_contiguous_slots(rows):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for slots in by(rows, "shard", "slot").values()
    )


def test_bin_packing_picks_highest_dot_product_among_shards_with_capacity():
    capacities = np.array([[1.0, 0.1, 0.1], [0.8, 0.9, 0.1], [0.1, 9.0, 9.0]])
    shards, residual = bin_pack_groups(
        np.array([[0.2, 0.0, 0.0], [0.5, 0.5, 0.0]]), capacities
    )
    assert shards.tolist() == [0, 1]
    assert np.allclose(residual[:, 0], [0.8, 0.3, 0.1])


def test_mixed_documents_are_balanced_in_all_dimensions_regardless_of_plan(
    spark, monkeypatch
):
    rng = random.Random(1)
    words = ["a ", "a" * 19 + " "]
    documents = [
        (n, f"{n} " + rng.choice(words) * int(rng.expovariate(1 / 30)))
        for n in range(3000)
    ]
    documents += [(3000 + i, documents[i % 40][1]) for i in range(200)]
    rows = assign_shards(
        add_document_weights(make_dataframe(spark, documents)), 6
    ).collect()
    assert imbalance(rows, "size") < 1.005
    assert imbalance(rows, "n_tokens") < 1.03 and imbalance(rows, "slot", len) < 1.03
    assert all(len(set(shards)) == 1 for shards in by(rows, "text", "shard").values())
    assert_contiguous_slots(rows)

    monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(ranking, "ONE_TASK_ROWS", 0)
    assert sorted(
        assign_shards(
            add_document_weights(make_dataframe(spark, documents[::-1])), 6
        ).collect()
    ) == sorted(rows)


def test_group_larger_than_shard_is_split(spark):
    documents = [
        (doc_id, random_text(doc_id if doc_id % 3 else 0, 20)) for doc_id in range(900)
    ]
    rows = assign_shards(
        add_document_weights(make_dataframe(spark, documents)), 10
    ).collect()
    assert len(by(rows, "shard", "size")) == 10 and imbalance(rows, "size") < 1.02


def test_edge_case_rows_are_assigned_slots_and_written_in_order(spark, tmp_path):
    docs_df = with_placeholder_columns(
        make_dataframe(spark, edge_case_documents()), "piece", "row", "shard", "size"
    )
    sharded_df = assign_shards(add_document_weights(docs_df), 4)
    rows = sharded_df.collect()
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 16, "piece")
        for doc_id, text in edge_case_documents()
    )
    assert (
        Counter((row.doc_id, row.text, row["size"], row.piece) for row in rows)
        == expected
    )
    assert_contiguous_slots(rows)

    write_shards(sharded_df, str(tmp_path / "shards"))
    for shard, slots in by(rows, "shard", "slot").items():
        assert pq.read_table(tmp_path / f"shards/shard={shard}")[
            "slot"
        ].to_pylist() == sorted(slots)


def test_sample_data_produces_forty_balanced_shards(
    spark, sample_dir, sample_documents
):
    rows = jobs.balanced_shards(spark, sample_dir).collect()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in sample_documents}
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert sorted(by(rows, "shard", "size")) == list(range(40))
    assert (
        imbalance(rows, "size") < 1.01
        and imbalance(rows, "n_tokens") < 1.1
        and imbalance(rows, "slot", len) < 1.3
    )
    assert all(
        len(set(shards)) == 1 for shards in by(rows, "text_crc32", "shard").values()
    )
    assert_contiguous_slots(rows)
