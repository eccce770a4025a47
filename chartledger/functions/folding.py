"""Weighted aggregates over deduplicated rows, where ``copies`` is the number of identical rows each one represents."""

from pyspark.sql import DataFrame

COPIES = "copies"


def ensure_copies_column(df: DataFrame) -> DataFrame:
    """Add a ``copies`` column with a value of 1 if it is missing."""
    return df if COPIES in df.columns else df.selectExpr("*", f"1L AS {COPIES}")


def select_with_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Select the given columns, plus ``copies`` if present."""
    return df.select(*columns, *[name for name in df.columns if name == COPIES])


def weighted_count_sql(condition: str = "true") -> str:
    """Return SQL for the weighted count of rows that match a condition."""
    return f"sum(IF({condition}, {COPIES}, 0))"


def weighted_sum_sql(expression: str) -> str:
    """Return SQL for the weighted sum of an expression, as a double."""
    return f"sum(double({expression}) * {COPIES})"


def weighted_mean_sql(expression: str) -> str:
    """Return SQL for the weighted mean of an expression, ignoring nulls."""
    return f"try_divide({weighted_sum_sql(expression)}, {weighted_count_sql(f'{expression} IS NOT NULL')})"
