"""Row numbering for groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.operators.joins import null_safe_join
from chartledger.operators.sizing import broadcast_if_small, task_count_for_rows
from chartledger.sources.scratch import materialize_to_parquet

# A group of up to this many rows is sorted by a single task.
ONE_TASK_ROWS = 200_000

SortOrder = Sequence[Column | str]


def top_k(
    rows: DataFrame, group_key: Sequence[str], order_by: SortOrder, k: int, name: str
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in column ``name``.

    Spark recognises this pattern and keeps only ``k`` rows per group in each partition before the shuffle.
    """
    numbered = rows.withColumn(
        name, row_number().over(Window.partitionBy(*group_key).orderBy(*order_by))
    )
    return numbered.where(f"{name} <= {k}").withColumn(name, expr(f"bigint({name})"))


def number_rows(
    rows: DataFrame,
    group_key: Sequence[str],
    order_by: SortOrder,
    name: str,
    largest_group: int,
    row_count: int = 0,
) -> DataFrame:
    """Add a ``row_number`` within each group. ``largest_group`` is an upper bound on the group size.

    If a group may be too large for one task, or is the whole table, it is range-partitioned and sorted. A row's
    number is then its position in its partition plus the group's row count in earlier partitions. The sorted rows
    are materialized because range boundaries vary between evaluations. ``row_count``, if known, sizes the partitions.
    """
    num_partitions = task_count_for_rows(rows.sparkSession, row_count)
    if group_key and largest_group <= ONE_TASK_ROWS:
        rows = rows.repartition(num_partitions, *group_key) if num_partitions else rows
        return rows.withColumn(
            name,
            row_number()
            .over(Window.partitionBy(*group_key).orderBy(*order_by))
            .cast("bigint"),
        )

    position_columns = expr_map(
        _slice="spark_partition_id()", _place="monotonically_increasing_id()"
    )
    sort_key = [*group_key, *order_by]
    ordered = (
        rows.repartitionByRange(num_partitions, *sort_key).sortWithinPartitions(
            *sort_key
        )
        if num_partitions
        else rows.orderBy(*sort_key)
    )
    indexed = materialize_to_parquet(ordered.withColumns(position_columns), "sorted")
    join_key = [*group_key, "_slice"]
    partition_stats = indexed.groupBy(*join_key).agg(
        *aliased_exprs(_first="min(_place)", _size="count(*)")
    )
    preceding_count = F.sum("_size").over(
        Window.partitionBy(*group_key).orderBy("_slice")
    ) - col("_size")
    offsets = partition_stats.select(
        *join_key, (preceding_count - col("_first") + 1).alias("_shift")
    )
    with_offsets = null_safe_join(indexed, broadcast_if_small(offsets), join_key)
    return with_offsets.selectExpr(*rows.columns, f"_place + _shift AS {name}")
