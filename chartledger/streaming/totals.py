"""Streaming aggregate tables, updated incrementally by each batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc, window

from chartledger.functions.columns import (
    all_not_null,
    expr_map,
    aggregate_each,
    aliased_exprs,
)
from chartledger.functions.text import trimmed
from chartledger.functions.times import ingestion_date
from chartledger.maintenance.merging import MergedTable
from chartledger.models.staging import with_feed_time
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.joins import look_up
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.quality.quarantine import (
    QUARANTINE_SCHEMA,
    REQUIRED_COLUMNS,
    with_quarantine_reasons,
)
from chartledger.sources.schemas import Schema
from chartledger.sources.tables import (
    AppendTable,
    DatePartitionedTable,
    OverwriteTable,
    distinct_weeks_sql,
)

ACTIVITY_WINDOW_DAYS = 7

ARTIST_ACTIVITY_SCHEMA: Schema = {
    "window_start": "timestamp_ntz",
    "window_end": "timestamp_ntz",
    "artist_id": "string",
    "entry_count": "bigint",
    "top_10_count": "bigint",
    "best_rank": "bigint",
}

_LOAD_COUNT_COLUMNS = (
    "row_count",
    "missing_value_count",
    "bad_feed_time_count",
    "faulty_count",
)
LOAD_QUALITY_SCHEMA: Schema = {
    "ingestion_date": "date",
    "chart_type": "string",
    **dict.fromkeys(_LOAD_COUNT_COLUMNS, "bigint"),
}


class ArtistActivity(MergedTable):
    """Entry statistics per artist across all charts, over seven-day sliding windows starting at each UTC midnight."""

    source_columns = ("feed_updated", "artist_id", "rank")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        week = trunc("window_start", "week")
        self.table = DatePartitionedTable(
            self.journal, "artist_activity", ARTIST_ACTIVITY_SCHEMA, "week", week
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, raw_df: DataFrame, version: str) -> None:
        valid_df = raw_df.where(all_not_null("feed_updated", "artist_id"))
        feed_times_df = with_feed_time(valid_df.groupBy("feed_updated").count()).where(
            "NOT is_unreadable"
        )
        day_lookup = checkpoint_with_stats(
            feed_times_df.selectExpr(
                "feed_updated",
                "count",
                "CAST(date(feed_updated_at) AS timestamp_ntz) AS day",
            ),
            last_weeks=distinct_weeks_sql("day"),
            first_weeks=distinct_weeks_sql(
                f"day - INTERVAL {ACTIVITY_WINDOW_DAYS - 1} DAYS"
            ),
        )
        # Pre-aggregate by day so that only the daily totals, not the entries, are expanded into seven windows.
        daily_aggs = aliased_exprs(
            entry_count="count(*)",
            top_10_count="count_if(rank <= 10)",
            best_rank="min(rank)",
        )
        windowed_df = (
            look_up(valid_df, day_lookup, ["feed_updated"], "count")
            .groupBy("day", "artist_id")
            .agg(*daily_aggs)
            .withColumn(
                "window", window("day", f"{ACTIVITY_WINDOW_DAYS} days", "1 day")
            )
            .withColumns(expr_map(window_start="window.start", window_end="window.end"))
        )
        existing_df = self.table.read(
            day_lookup.totals["first_weeks"] + day_lookup.totals["last_weeks"]
        )
        merged_df = (
            existing_df.union(windowed_df.select(*ARTIST_ACTIVITY_SCHEMA))
            .groupBy("window_start", "window_end", "artist_id")
            .agg(
                *aggregate_each("sum", "entry_count", "top_10_count"),
                *aggregate_each("min", "best_rank"),
            )
        )
        self.table.write(merged_df, version)


def _row_count_for_reasons_sql(*reasons: str) -> str:
    return f"IF(arrays_overlap(split(reasons, ','), array{reasons}), row_count, 0)"


class LoadQuality(MergedTable):
    """Invalid row counts per ingestion date and chart type. The invalid rows are written to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = OverwriteTable(self.journal, "load_quality", LOAD_QUALITY_SCHEMA)
        self.quarantine = AppendTable(
            self.journal, "quarantined_entries", QUARANTINE_SCHEMA
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, raw_df: DataFrame, version: str) -> None:
        flagged_df = with_quarantine_reasons(raw_df)
        load_counts_df = flagged_df.groupBy("ingested_at", "chart_type", "reasons").agg(
            *aliased_exprs(row_count="count(*)")
        )
        error_count_columns = expr_map(
            missing_value_count=_row_count_for_reasons_sql(
                *[f"no_{name}" for name in REQUIRED_COLUMNS]
            ),
            bad_feed_time_count=_row_count_for_reasons_sql(
                "no_feed_updated", "bad_feed_updated"
            ),
            faulty_count="IF(reasons != '', row_count, 0)",
        )
        group_keys = {
            "ingestion_date": ingestion_date("ingested_at"),
            "chart_type": trimmed("chart_type"),
        }
        batch_counts_df = load_counts_df.withColumns(
            {**group_keys, **error_count_columns}
        ).select(*LOAD_QUALITY_SCHEMA)
        totals_df = (
            self.read()
            .union(batch_counts_df)
            .groupBy(*group_keys)
            .agg(*aggregate_each("sum", *_LOAD_COUNT_COLUMNS))
        )
        run_concurrently(
            raw_df.sparkSession,
            lambda: self.table.write(totals_df, version),
            lambda: self.quarantine.write(flagged_df.where("reasons != ''"), version),
        )
