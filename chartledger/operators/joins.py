"""Joins for nullable and skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, pmod, struct, xxhash64

from chartledger.operators.sizing import (
    Sized,
    shuffle_partitions,
    checkpoint_with_stats,
    task_count,
)

LANE_ROWS = 256

# Maximum hash table size per task for a shuffled hash join, which avoids sorting both sides.
_HASH_TABLE_BYTES = 32 * 1024 * 1024


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Run an inner, left, semi or anti join on same-named key columns, treating nulls as equal."""
    aliases = {name: f"_right_{name}" for name in key}
    key_condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined.drop(*aliases.values())


def _hash_join(
    rows: DataFrame, table: DataFrame, key: Sequence[str], num_partitions: int
) -> DataFrame:
    """Run a null-safe inner shuffled hash join, in which each task holds only its own partition of ``table``."""
    if num_partitions == shuffle_partitions(rows.sparkSession):
        return null_safe_join(rows, table.hint("shuffle_hash"), key)
    # Struct equality also matches nulls, and avoids the extra shuffle Spark would add for a null-safe comparison.
    left, right = (
        side.withColumn("_key", struct(*key)).repartition(num_partitions, "_key")
        for side in (rows, table)
    )
    return left.join(right.drop(*key).hint("shuffle_hash"), "_key").drop("_key")


def look_up(
    rows: DataFrame, table: Sized, key: Sequence[str], weight: str
) -> DataFrame:
    """Inner join to a lookup table with one row per key, whose ``weight`` column holds the key's count in ``rows``.

    If the table is too large to broadcast, only its hot keys are broadcast: those that fill half a partition, so
    at most two per partition. Spark's own skew handling is based on bytes and misses rows that compress well.
    """
    if table.is_small:
        return null_safe_join(rows, table.join_side, key)
    num_partitions = max(
        shuffle_partitions(rows.sparkSession),
        math.ceil(table.byte_count / _HASH_TABLE_BYTES),
    )
    total_weight = table.rows.agg(F.sum(weight)).first()[0] or 0
    hot_keys = checkpoint_with_stats(
        table.rows.where(col(weight) >= total_weight / (2 * num_partitions))
    )
    if not hot_keys.row_count:
        return _hash_join(rows, table.rows, key, num_partitions)
    non_skewed_rows = null_safe_join(rows, hot_keys.join_side, key, "left_anti")
    return null_safe_join(rows, hot_keys.join_side, key).union(
        _hash_join(non_skewed_rows, table.rows, key, num_partitions)
    )


def with_group_size(rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
    """Add the row count for each key. Unlike a window, this does not move a hot key's rows to one partition."""
    return look_up(
        rows,
        checkpoint_with_stats(rows.groupBy(*key).agg(count("*").alias(name))),
        key,
        name,
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    size_column: str,
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-many join with salted hot keys. Both sides must have the key's group size in ``size_column``.

    Spark splits a skewed key based on input size, which can be small even when the output is huge. Here a
    large key's left rows are hashed into salt buckets, and its right rows are replicated to every bucket.
    """
    salt_count_sql = f"ceil({size_column} / {LANE_ROWS})"
    salted_key = [*key, size_column, "_lane"]
    num_partitions = task_count(left.sparkSession)
    salted = left.withColumn(
        "_lane", pmod(xxhash64(*left.columns), expr(salt_count_sql))
    )
    replicated = right.withColumn(
        "_lane", expr(f"explode(sequence(0, {salt_count_sql} - 1))")
    )
    return (
        salted.repartition(num_partitions, *salted_key)
        .join(replicated.repartition(num_partitions, *salted_key), salted_key, how)
        .drop("_lane")
    )
