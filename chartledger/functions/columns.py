"""Helpers for building named columns from SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def aliased_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``agg(*aliased_exprs(best_rank="min(chart_rank)"))``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def expr_map(**expressions: str) -> dict[str, Column]:
    """Build a column mapping for ``withColumns``, e.g. ``withColumns(expr_map(is_top_10="chart_rank <= 10"))``."""
    return {name: expr(expression) for name, expression in expressions.items()}


def aggregate_each(agg_func: str, *columns: str) -> list[Column]:
    """Apply an aggregate function to each column, preserving the column names."""
    return aliased_exprs(**{name: f"{agg_func}(`{name}`)" for name in columns})


def all_not_null(*columns: str) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
