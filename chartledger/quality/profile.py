"""Column statistics that show what staging has to clean."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import get, lit

from chartledger.functions.columns import aliased_exprs
from chartledger.functions.text import trimmed


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its null, blank, padded and distinct counts and maximum length.

    Each column is scanned separately, cast to string and aggregated to value counts, so only distinct values
    are profiled.
    """
    column_names = df.columns
    column_dfs = [
        df.selectExpr(f"{index} AS place", f"string(`{name}`) AS value")
        for index, name in enumerate(column_names)
    ]
    value_counts = (
        reduce(DataFrame.union, column_dfs)
        .groupBy("place", "value")
        .agg(*aliased_exprs(copies="count(*)"))
    )
    # Add a zero-count null row per column so that every column is reported even if the table is empty.
    placeholders = df.sparkSession.range(0, len(column_dfs), 1, 1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    stats = (
        value_counts.union(placeholders)
        .withColumn("core", trimmed("value"))
        .groupBy("place")
        .agg(
            *aliased_exprs(
                row_count="sum(copies)",
                null_count="sum(IF(value IS NULL, copies, 0))",
                blank_count="sum(IF(core = '', copies, 0))",
                padded_count="sum(IF(core != value, copies, 0))",
                distinct_count="count(value)",
                max_length="bigint(max(length(value)))",
            )
        )
    )
    return stats.select(
        get(lit(column_names), "place").alias("column_name"), *stats.columns[1:]
    )
