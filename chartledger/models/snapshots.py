"""Order and number each chart's snapshots.

These windows run over snapshots rather than entries, so a chart's partition size grows with
the length of its history, not with the number of entries per snapshot.
"""

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.keys import SNAPSHOT_KEY
from chartledger.sources.schemas import Schema

SNAPSHOT_SCHEMA: Schema = {
    "country": "string",
    "chart_type": "string",
    "feed_updated_at": "timestamp_ntz",
    "ingested_at": "timestamp_ntz",
    "chart_size": "bigint",
    "snapshot_number": "bigint",
    "previous_feed_updated_at": "timestamp_ntz",
}

# Columns added by number_snapshots, and the SQL predicate for rows in a chart's latest snapshot.
POSITION_COLUMNS = (
    "snapshot_number",
    "previous_feed_updated_at",
    "next_feed_updated_at",
    "latest_snapshot_number",
)
IS_LATEST = "snapshot_number = latest_snapshot_number"

# SQL window specs over a chart's snapshots: unordered, and ordered by feed time.
CHART_WINDOW = "PARTITION BY country, chart_type"
FEED_TIME_WINDOW = f"{CHART_WINDOW} ORDER BY feed_updated_at NULLS FIRST"


def adjacent_snapshot_max_sql(column: str, direction: str) -> str:
    """Return SQL for the maximum of ``column`` in the chart's ``PRECEDING`` or ``FOLLOWING`` numbered snapshot."""
    return f"max({column}) OVER ({CHART_WINDOW} ORDER BY snapshot_number RANGE BETWEEN 1 {direction} AND 1 {direction})"


def number_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add each snapshot's position in its chart's history, ordered by feed time with nulls first.

    A snapshot may have several rows, one for each raw text variant of its header.
    """
    snapshot_number_sql = f"bigint(dense_rank() OVER ({FEED_TIME_WINDOW}))"
    return snapshots.withColumns(
        expr_map(snapshot_number=snapshot_number_sql)
    ).withColumns(
        expr_map(
            previous_feed_updated_at=adjacent_snapshot_max_sql(
                "feed_updated_at", "PRECEDING"
            ),
            next_feed_updated_at=adjacent_snapshot_max_sql(
                "feed_updated_at", "FOLLOWING"
            ),
            latest_snapshot_number=f"max(snapshot_number) OVER ({CHART_WINDOW})",
        )
    )


def build_snapshots(load_headers: DataFrame) -> DataFrame:
    """Build the snapshot model from load headers with ``ingested_at`` and ``header_rows`` columns.

    A null country or feed time forms its own group, and a feed loaded twice doubles ``chart_size``, so
    that the data quality checks can detect both problems.
    """
    snapshot_sizes = load_headers.groupBy(*SNAPSHOT_KEY).agg(
        *aliased_exprs(ingested_at="max(ingested_at)", chart_size="sum(header_rows)")
    )
    return number_snapshots(snapshot_sizes).select(*SNAPSHOT_SCHEMA)
