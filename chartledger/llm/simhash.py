"""Detect near-duplicate documents using SimHash fingerprints (Charikar, 2002), bucketed by anchor point.

Each distinct fingerprint is indexed under its home anchor (as a *resident*) and probes every anchor in range
(as a *visitor*), where it is compared with the residents. Skewed anchors are split into tiles of bounded size.
Each tile emits a spanning forest instead of all matching pairs, and the forests are merged into connected components.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.llm.covering_code import CoveringCode, choose_block_count
from chartledger.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    join_documents,
    materialize_with_metrics,
    unpack_rows,
)
from chartledger.operators.components import connected_components
from chartledger.operators.sizing import broadcast_if_small, checkpoint_with_stats
from chartledger.sources.schemas import to_ddl
from chartledger.sources.scratch import materialize_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42

# Approximate upper bounds on the residents (build side) and visitors (probe side) compared in one task.
TILE_RESIDENTS = 2048
TILE_VISITORS = 131_072

_SHINGLES_PER_BATCH = 65_536
_FINGERPRINTS_PER_BATCH = 1024
_COMPARISONS_PER_BATCH = 131_072

_REPLICA_SCHEMA = {
    "fingerprint": "bigint",
    "anchor": "bigint",
    "is_resident": "boolean",
}


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False,
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_column(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Only A to Z are lowercased and only ASCII whitespace separates words. Text with fewer than ``shingle_words``
    words is treated as a single shingle; null text or text without words has fingerprint 0.
    """

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        binary_texts = texts.cast(pa.large_binary())
        return pa.array(
            [
                _compute_simhash(value.as_py() or b"", shingle_words)
                for value in binary_texts
            ],
            pa.int64(),
        )

    return compute_fingerprints(text)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union the given node pairs and return each node's root, the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _find_spanning_edges(tile: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest with the same connectivity as all resident-visitor pairs within ``max_distance``."""
    fingerprints = tile["fingerprint"].to_numpy()
    is_resident = tile["is_resident"].to_numpy()
    resident_indices = np.flatnonzero(is_resident)
    roots = np.arange(len(fingerprints))
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(fingerprints))
    for start in range(0, len(resident_indices), batch_size):
        batch = resident_indices[start : start + batch_size]
        matches = np.flatnonzero(
            np.bitwise_count((fingerprints[batch, None] ^ fingerprints).view(np.uint64))
            <= max_distance
        )
        roots = _union_components(
            roots, batch[matches // len(fingerprints)], matches % len(fingerprints)
        )
    differs_from_root = fingerprints != fingerprints[roots]
    return pa.table(
        {
            "a": fingerprints[differs_from_root],
            "b": fingerprints[roots[differs_from_root]],
        }
    )


def _replicate_to_anchors(fingerprints: DataFrame, code: CoveringCode) -> DataFrame:
    """Emit each fingerprint as a visitor row for every anchor in range, plus a resident row for its home anchor."""

    def replicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _FINGERPRINTS_PER_BATCH):
                values, anchors, is_home = code.anchors_near(
                    batch[0][start : start + _FINGERPRINTS_PER_BATCH].to_numpy()
                )
                yield pa.record_batch(
                    [values, anchors, np.zeros_like(is_home)], list(_REPLICA_SCHEMA)
                )
                yield pa.record_batch(
                    [values[is_home], anchors[is_home], is_home[is_home]],
                    list(_REPLICA_SCHEMA),
                )

    return fingerprints.select("fingerprint").mapInArrow(
        replicate, to_ddl(_REPLICA_SCHEMA)
    )


def _assign_tiles(replicas: DataFrame) -> DataFrame:
    """Add ``tile``, splitting each skewed anchor into a grid.

    A resident is replicated to every tile in one grid row, and a visitor to every tile in one grid column.
    """
    height_expr = f"int(ceil(count_if(is_resident) / {TILE_RESIDENTS}))"
    width_expr = f"int(ceil(count(*) / {TILE_VISITORS}))"
    grid_sizes = replicas.groupBy("anchor").agg(
        *aliased_exprs(height=height_expr, width=width_expr)
    )
    skewed_anchors = grid_sizes.where("height > 1 OR width > 1").withColumns(
        expr_map(height="greatest(height, 1)")
    )
    row_start_expr = "pmod(hash(fingerprint), height) * width"
    tiles_expr = f"""
        CASE WHEN height IS NULL THEN array(0)
             WHEN is_resident THEN sequence({row_start_expr}, {row_start_expr} + width - 1)
             ELSE sequence(pmod(hash(fingerprint), width), height * width - 1, width) END
    """
    joined = replicas.join(broadcast_if_small(skewed_anchors), "anchor", "left")
    return joined.selectExpr(*replicas.columns, f"explode({tiles_expr}) AS tile")


def link_fingerprints(
    fingerprints: DataFrame, count: int, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return edges (``a``, ``b``) between the ``count`` distinct fingerprints.

    The edges yield the same connected components as all pairs within Hamming distance ``max_distance``.
    """
    code = CoveringCode(choose_block_count(count, TILE_RESIDENTS // 2), max_distance)

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, max_distance)

    return (
        _assign_tiles(_replicate_to_anchors(fingerprints, code))
        .groupBy("anchor", "tile")
        .applyInArrow(find_tile_edges, "a bigint, b bigint")
    )


def _with_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's key and fingerprint, plus its group's size and canonical document key if it has duplicates."""
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be at least 1 and max_distance at least 0")
    rows = materialize_to_parquet(
        docs.select(
            *document_key(), simhash_column("text", shingle_words).alias("fingerprint")
        ),
        "simhash",
    )
    agg_cols = aliased_exprs(
        leader="min(struct(doc_id IS NULL AS unnamed, doc_id, text_hash))",
        size="count(*)",
    )
    fingerprints, metrics = materialize_with_metrics(
        rows.groupBy("fingerprint").agg(*agg_cols), "fingerprints", count="count(*)"
    )

    edges = materialize_to_parquet(
        link_fingerprints(fingerprints, metrics["count"], max_distance), "links"
    )
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    components = connected_components(nodes, edges).selectExpr(
        "node AS fingerprint", "component"
    )
    members = fingerprints.join(components, "fingerprint", "left").where(
        "size > 1 OR component IS NOT NULL"
    )
    members = materialize_to_parquet(
        members.withColumns(expr_map(component="coalesce(component, fingerprint)")),
        "members",
    )
    groups = members.groupBy("component").agg(
        *aggregate_each("min", "leader"), *aggregate_each("sum", "size")
    )
    groups = groups.selectExpr(
        "component",
        "leader.doc_id AS leader_id",
        "leader.text_hash AS leader_hash",
        "size",
    )
    group_lookup = members.select("fingerprint", "component").join(
        broadcast_if_small(groups), "component"
    )
    return rows.join(broadcast_if_small(group_lookup), "fingerprint", "left")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each input row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, including texts
    without words. ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    """
    output_cols = aliased_exprs(
        component_id="coalesce(leader_id, doc_id)", component_size="coalesce(size, 1)"
    )
    return _with_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", *output_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per component: the one with the smallest id, then the smallest text hash."""
    duplicates = _with_groups(docs, shingle_words, max_distance).where("size > 1")
    is_canonical = aliased_exprs(
        leads="doc_id <=> leader_id AND text_hash = leader_hash"
    )
    members = checkpoint_with_stats(
        duplicates.select(*DOCUMENT_KEY, *is_canonical).distinct()
    )
    unique_docs = join_documents(docs, members.join_side, "left_anti")
    canonical_docs = join_documents(
        docs, members.where("leads").join_side, "left_semi"
    ).dropDuplicates(list(DOCUMENT_KEY))
    return unpack_rows(unique_docs.unionByName(canonical_docs), [])
