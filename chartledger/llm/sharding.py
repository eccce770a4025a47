"""Balance shards by bytes, tokens and rows simultaneously, using vector bin packing.

Identical texts form a group, which is assigned to the shard whose residual capacity has the highest dot product
with the group's load (Panigrahy et al., "Heuristics for vector bin packing", 2011). This heuristic is
sequential, so it runs in two phases: the few heavy groups are assigned on the driver, then the light groups are
hash-partitioned, and each partition is packed into its share of the remaining capacity in a task.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_count,
    xxhash64,
)

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.llm.frames import (
    WORD_PATTERN,
    pack_rows,
    materialize_with_metrics,
    unpack_rows,
)
from chartledger.operators.joins import look_up
from chartledger.operators.ranking import number_rows
from chartledger.operators.sizing import checkpoint_with_stats

# Per-row storage overhead in a shard, excluding the text.
ROW_OVERHEAD_BYTES = 16

# A group is heavy if this many groups of its size would fill a shard in any dimension.
# This bounds the number of heavy groups.
_HEAVY_PER_SHARD = 32

_PARTITION_GROUPS_PER_SHARD = 256
_SWEEP_GROUPS_PER_SHARD = 3
_LOAD_COLUMNS = ("size", "n_tokens", "n_rows")


def _order_for_packing(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the packing order: large loads descending, interleaved with small ones to keep the mean size stable.

    If all short texts came last, no shard would have enough bytes left to balance its row count. Small loads are
    therefore spread over several descending sweeps, with only one sweep reserved to fill the final gaps.
    """
    by_size = np.argsort(-sizes, kind="stable")
    deviations = sizes - sizes.sum() / max(len(sizes), 1)
    large, small = by_size[deviations[by_size] > 0], by_size[deviations[by_size] <= 0]
    n_sweeps = max(len(small) // (_SWEEP_GROUPS_PER_SHARD * n_shards), 2)
    *sweeps, final_sweep = (small[sweep::n_sweeps] for sweep in range(n_sweeps))
    small = np.concatenate(sweeps)
    sort_keys = [
        np.cumsum(deviations[large]) - deviations[large],
        np.cumsum(-deviations[small]) * n_sweeps / len(sweeps),
    ]
    return np.append(
        np.concatenate([large, small])[
            np.argsort(np.concatenate(sort_keys), kind="stable")
        ],
        final_sweep,
    )


def bin_pack_groups(
    loads: np.ndarray, capacities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard assigned to each load vector and the residual capacities. Bytes are the first dimension.

    Each load is assigned to a shard with enough byte capacity left, falling back to the shard
    with the most free bytes. Ties go to the earlier load and the lower shard index.
    """
    residual = capacities.astype(np.float64)
    shards = np.zeros(len(loads), np.int32)
    for index in _order_for_packing(loads[:, 0], len(capacities)):
        load = loads[index]
        fits = residual[:, 0] >= load[0]
        shards[index] = np.argmax(
            np.where(fits, residual @ load, -np.inf) if fits.any() else residual[:, 0]
        )
        residual[shards[index]] -= load
    return shards, residual


def _load_vectors(groups: pa.Table, capacity: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([groups[name].to_numpy() for name in _LOAD_COLUMNS]) / capacity
    )


def _split_oversized_groups(rows: DataFrame, shard_bytes: float) -> Column:
    """Return each row's group key, salted to split the few groups larger than a shard into roughly half-shard pieces."""
    oversized_groups = (
        rows.groupBy("text_group")
        .agg(*aggregate_each("sum", "size"))
        .where(col("size") > shard_bytes)
    )
    n_pieces = lit(1)
    if group_sizes := oversized_groups.collect():
        map_entries = ", ".join(
            f"{group}L, {ceil(2 * size / shard_bytes)}" for group, size in group_sizes
        )
        n_pieces = coalesce(
            expr(f"try_element_at(map({map_entries}), text_group)"), n_pieces
        )
    return xxhash64("text_group", pmod(xxhash64("doc_id"), n_pieces))


def _assign_pieces_to_shards(
    groups: DataFrame, group_count: int, capacity: np.ndarray, n_shards: int
) -> DataFrame:
    """Assign a ``shard`` to each ``piece``."""
    thresholds = zip(_LOAD_COLUMNS, (capacity / _HEAVY_PER_SHARD).tolist(), strict=True)
    is_heavy = greatest(*(col(name) >= threshold for name, threshold in thresholds))
    heavy_groups = groups.where(is_heavy).toArrow().sort_by("piece")
    heavy_shards, residual = bin_pack_groups(
        _load_vectors(heavy_groups, capacity), np.ones((n_shards, len(_LOAD_COLUMNS)))
    )
    free_capacity = np.maximum(residual, 1e-12)
    capacity_shares = free_capacity / free_capacity.sum(axis=0)

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("piece")
        loads = _load_vectors(partition, capacity)
        shards, _ = bin_pack_groups(loads, capacity_shares * loads.sum(axis=0))
        return partition.select(["piece", "n_rows"]).append_column(
            "shard", pa.array(shards)
        )

    schema = "piece bigint, n_rows bigint, shard int"
    n_partitions = max(1, group_count // (_PARTITION_GROUPS_PER_SHARD * n_shards))
    light_groups = groups.where(~is_heavy).withColumn(
        "lane", pmod("piece", lit(n_partitions))
    )
    heavy_groups = heavy_groups.select(["piece", "n_rows"]).append_column(
        "shard", pa.array(heavy_shards)
    )
    light_assignments = light_groups.groupBy("lane").applyInArrow(
        pack_partition, schema
    )
    return light_assignments.union(
        groups.sparkSession.createDataFrame(heavy_groups, schema)
    )


def add_document_weights(docs: DataFrame) -> DataFrame:
    """Add the inputs to ``assign_shards``: ``size`` (UTF-8 bytes plus overhead), ``n_tokens`` (words), ``text_group``.

    Null text counts as zero text bytes and zero tokens, and all null texts form one group.
    """
    text = coalesce("text", lit(""))
    return docs.withColumns(
        {
            "size": octet_length(text).cast("bigint") + ROW_OVERHEAD_BYTES,
            "n_tokens": regexp_count(text, lit(WORD_PATTERN)).cast("bigint"),
            "text_group": xxhash64("text"),
        }
    )


def assign_shards(weighted_docs: DataFrame, n_shards: int) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot`` within it (consecutive from 0, in deterministic hash order).

    A group stays in one shard unless its bytes exceed the mean shard size, in which case it is split by ``doc_id``.
    No shard exceeds that size by more than one group or piece. Duplicate rows each get a slot. The result
    is independent of input order and partitioning. The input is materialized, so drop unneeded columns first.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    rows = pack_rows(weighted_docs, "doc_id", "text_group", "size", "n_tokens")
    load_aggs = {"size": "sum(size)", "n_tokens": "sum(n_tokens)", "n_rows": "count(*)"}
    rows, totals = materialize_with_metrics(rows, "weighed", **load_aggs)
    capacity = np.array([totals[name] or 1 for name in _LOAD_COLUMNS]) / n_shards

    rows = rows.withColumn("piece", _split_oversized_groups(rows, float(capacity[0])))
    groups, metrics = materialize_with_metrics(
        rows.groupBy("piece").agg(*aliased_exprs(**load_aggs)),
        "groups",
        groups="count(*)",
    )
    assignments = checkpoint_with_stats(
        _assign_pieces_to_shards(groups, metrics["groups"], capacity, n_shards)
    )
    sharded = look_up(rows, assignments, ["piece"], weight="n_rows").select(
        "row", "shard", "doc_id", "piece"
    )
    sort_keys = [xxhash64("doc_id", "piece"), "doc_id", "piece"]
    numbered = number_rows(
        sharded, ["shard"], sort_keys, "slot", largest_group=totals["n_rows"]
    )
    return unpack_rows(
        numbered.withColumns(expr_map(slot="slot - 1")), ["shard", "slot"]
    )


def write_shards(sharded_docs: DataFrame, output_path: str) -> None:
    """Write one Parquet partition ``shard=N`` per shard. Reading its files in name order yields rows in slot order."""
    sharded_docs.orderBy("shard", "slot").write.partitionBy("shard").parquet(
        output_path
    )
