"""Filter raw rows on the ingestion timestamp string so that scans can skip unrelated loads.

Predicates on that string are pushed down to Parquet statistics. When the rows have a ``stamp_day`` column,
as in a raw table partitioned by day, the filters also prune partitions.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, isnull, lit

from chartledger.functions.columns import aliased_exprs

INGESTION_DAY_COLUMN = "stamp_day"

_UNDATED = "undated"


def stamp_day(column: str) -> str:
    """Return SQL that extracts the date prefix of an ingestion timestamp string, ignoring its UTC offset."""
    return (
        rf"IF({column} RLIKE r'^\d{{4}}-\d\d-\d\d', left({column}, 10), '{_UNDATED}')"
    )


def _ingestion_range_predicate(
    raw: DataFrame, day_bounds: tuple, timestamp_bounds: tuple
) -> Column:
    in_range = col("ingested_at").between(*timestamp_bounds)
    return (
        in_range & col(INGESTION_DAY_COLUMN).between(*day_bounds)
        if INGESTION_DAY_COLUMN in raw.columns
        else in_range
    )


def filter_by_ingestion_date(
    raw: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Return the raw rows whose ``ingested_at`` date prefix is in the given inclusive range."""
    start = start_date.cast("string")
    end = end_date.cast("string")
    return raw.where(
        _ingestion_range_predicate(raw, (start, end), (start, concat(end, lit("~"))))
    )


def filter_by_ingestion_bounds(
    raw: DataFrame, reference: DataFrame, column: str
) -> DataFrame:
    """Return the raw rows whose ``ingested_at`` is null or within the string bounds of ``column`` in ``reference``."""
    day_sql = stamp_day(column)
    bound_aggs = aliased_exprs(
        days=f"struct(min({day_sql}), max({day_sql}))",
        stamps=f"struct(min({column}), max({column}))",
    )
    bounds = (
        reference.groupBy(expr(f"{day_sql} = '{_UNDATED}'")).agg(*bound_aggs).collect()
    )
    return raw.where(
        reduce(
            or_,
            (_ingestion_range_predicate(raw, row.days, row.stamps) for row in bounds),
            isnull("ingested_at"),
        )
    )
