"""Broadcast and partitioning decisions based on a table's size at runtime."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import AtomicType, BinaryType, StringType

from chartledger.sources.scratch import measured

BROADCAST_BYTES = 64 * 1024 * 1024

# Target row count for a task that sorts or aggregates a shuffle partition.
TASK_ROWS = 250_000

_WORD_BYTES = 8


@dataclass(frozen=True)
class Sized:
    """A checkpointed DataFrame with its size statistics and any additional aggregates in ``totals``."""

    rows: DataFrame
    row_count: int
    byte_count: int
    totals: dict[str, Any]

    @property
    def is_small(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.byte_count <= BROADCAST_BYTES

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame, with a broadcast hint if it is small enough."""
        return broadcast(self.rows) if self.is_small else self.rows

    def where(self, condition: Column | str) -> "Sized":
        """Filter the rows. Statistics are recomputed only if the unfiltered DataFrame is too large to broadcast."""
        filtered = self.rows.where(condition)
        return (
            replace(self, rows=filtered)
            if self.is_small
            else checkpoint_with_stats(filtered)
        )


def checkpoint_with_stats(rows: DataFrame, /, **aggregates: str) -> Sized:
    """Checkpoint a DataFrame with a flat schema, computing its size and the given aggregates in the same pass."""
    fields = rows.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError(
            f"Only flat columns can be measured: {rows.schema.simpleString()}"
        )
    variable_length_columns = [
        field.name
        for field in fields
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    length_exprs = [
        f"coalesce(octet_length(`{name}`), 0)" for name in variable_length_columns
    ]
    row_bytes_sql = " + ".join(
        [
            f"{_WORD_BYTES * (1 + len(fields) + len(variable_length_columns))}L",
            *length_exprs,
        ]
    )
    checkpointed, stats = measured(
        rows,
        row_count="count(*)",
        byte_count=f"coalesce(sum({row_bytes_sql}), 0)",
        **aggregates,
    )
    return Sized(
        checkpointed,
        stats["row_count"],
        stats["byte_count"],
        {name: stats[name] for name in aggregates},
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and add a broadcast hint if its measured size allows.

    Adaptive query execution (AQE) would make the same choice, but only after shuffling the other side.
    Larger tables fall back to a shuffle join, where Spark splits skewed partitions.
    """
    return checkpoint_with_stats(rows).join_side


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def task_count_for_rows(spark: SparkSession, row_count: int) -> int | None:
    """Return the task count for shuffling ``row_count`` rows, or None if there are few enough to let Spark decide.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition count. Chart rows
    compress so well that a task would receive millions of them and hold them all uncompressed.
    """
    if row_count <= TASK_ROWS:
        return None
    return max(math.ceil(row_count / TASK_ROWS), spark.sparkContext.defaultParallelism)


def repartition_by_key(
    rows: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``key``, scaling the partition count with the estimated ``row_count`` to limit rows per task."""
    num_partitions = task_count_for_rows(rows.sparkSession, row_count)
    return (
        rows.repartition(num_partitions, *key)
        if num_partitions
        else rows.repartition(*key)
    )


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition a scan ahead of expensive processing if it has fewer partitions than the default parallelism."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )
