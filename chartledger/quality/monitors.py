"""Ingestion monitors for reloads, malformed or truncated snapshots, collection gaps and stale charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date

from chartledger.functions.columns import (
    all_not_null,
    expr_map,
    aggregate_each,
    aliased_exprs,
)
from chartledger.functions.times import local_date
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.models.snapshots import FEED_TIME_WINDOW, CHART_WINDOW
from chartledger.models.staging import (
    HEADER_TEXT_COLUMNS,
    stage_entries_for_headers,
    get_valid_load_headers,
)
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.scratch import reliable_checkpoint, measured

STALE_AFTER_DAYS = 2


def find_reloaded_snapshots(raw: DataFrame) -> DataFrame:
    """Return the snapshots with more than one ingestion timestamp. Only their rows are shuffled."""
    loads = reliable_checkpoint(
        get_valid_load_headers(raw.where(all_not_null("country", "feed_updated")))
    )
    reloaded = (
        loads.groupBy(*SNAPSHOT_KEY)
        .agg(
            *aliased_exprs(
                load_count="count(DISTINCT ingested_at)",
                first_ingested_at="min(ingested_at)",
                last_ingested_at="max(ingested_at)",
                row_count="sum(header_rows)",
            )
        )
        .where("load_count > 1")
    )
    headers = loads.groupBy(*HEADER_TEXT_COLUMNS.values(), *SNAPSHOT_KEY).agg(
        *aggregate_each("sum", "header_rows")
    )
    entries = stage_entries_for_headers(
        raw, checkpoint_with_stats(headers.join(reloaded, list(SNAPSHOT_KEY)))
    )
    return entries.groupBy(*reloaded.columns).agg(
        *aliased_exprs(track_count="count(DISTINCT track_id)")
    )


def find_rank_integrity_violations(entries: DataFrame) -> DataFrame:
    """Return the snapshots whose staged entries have missing ranks, duplicate ranks or duplicate tracks."""
    occurrence_counts = (
        entries.where(all_not_null(*SNAPSHOT_KEY))
        .selectExpr(
            *SNAPSHOT_KEY,
            "stack(2, chart_rank, NULL, NULL, track_id) AS (chart_rank, track_id)",
        )
        .groupBy(*SNAPSHOT_KEY, "chart_rank", "track_id")
        .agg(*aliased_exprs(uses="count(*)"))
    )
    metrics = aliased_exprs(
        row_count="sum(uses) DIV 2",
        max_rank="max(chart_rank)",
        missing_ranks="greatest(max(chart_rank), 0) - count_if(chart_rank >= 1)",
        repeated_ranks="count_if(uses > 1 AND chart_rank IS NOT NULL)",
        repeated_tracks="count_if(uses > 1 AND track_id IS NOT NULL)",
    )
    return (
        occurrence_counts.groupBy(*SNAPSHOT_KEY)
        .agg(*metrics)
        .where("greatest(missing_ranks, repeated_ranks, repeated_tracks) > 0")
    )


def find_truncated_snapshots(
    headers: DataFrame, min_depth_ratio: float = 0.8, lookback_snapshots: int = 7
) -> DataFrame:
    """Return the snapshots whose maximum rank is well below the trailing median, given ``get_feed_headers`` output.

    A truncated snapshot passes every check, but makes all tracks below the cutoff appear to drop out and re-enter.
    """
    trailing_window = f"{FEED_TIME_WINDOW} ROWS BETWEEN {lookback_snapshots} PRECEDING AND 1 PRECEDING"
    return (
        headers.where(all_not_null(*SNAPSHOT_KEY))
        .groupBy(*SNAPSHOT_KEY)
        .agg(*aliased_exprs(depth="max(deepest_rank)"))
        .withColumns(
            expr_map(usual_depth=f"percentile(depth, 0.5) OVER ({trailing_window})")
        )
        .where(f"depth < {min_depth_ratio}D * usual_depth")
    )


def find_collection_gaps(loads: DataFrame) -> DataFrame:
    """Return the ranges of reporting days with no load, between each chart's first and last load."""
    valid_loads = loads.where(all_not_null("country", "ingested_at"))
    load_days = valid_loads.select(
        *CHART_KEY, local_date("ingested_at").alias("day")
    ).distinct()
    with_previous_day = load_days.withColumns(
        expr_map(day_before=f"lag(day) OVER ({CHART_WINDOW} ORDER BY day)")
    )
    gap_exprs = aliased_exprs(
        gap_start="day_before + 1",
        gap_end="day - 1",
        missing_days="datediff(day, day_before) - 1L",
    )
    return with_previous_day.select(*CHART_KEY, *gap_exprs).where("missing_days > 0")


def freshness(loads: DataFrame, stale_after_days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Compute how many days each chart's latest feed update and load lag behind the latest load of any chart."""
    charts = (
        loads.where(all_not_null("country", "feed_updated_at", "ingested_at"))
        .groupBy(*CHART_KEY)
        .agg(
            *aliased_exprs(
                latest_feed_updated_at="max(feed_updated_at)",
                latest_ingested_at="max(ingested_at)",
            )
        )
    )
    date_columns = {
        "update_day": local_date("latest_feed_updated_at"),
        "load_day": local_date("latest_ingested_at"),
    }
    charts, metrics = measured(
        charts.withColumns(date_columns), newest_day="max(unix_date(load_day))"
    )
    latest_load_day = lit(metrics["newest_day"]).cast("bigint")
    lag_columns = {
        "days_since_update": latest_load_day - unix_date("update_day"),
        "days_since_load": latest_load_day - unix_date("load_day"),
    }
    return (
        charts.withColumns(lag_columns)
        .withColumn("is_stale", col("days_since_update") > stale_after_days)
        .drop(*date_columns)
    )
