"""Weekly rankings, cross-storefront rankings and number-one streaks derived from the daily charts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.functions.movement import SCORING_RANKS, rank_points
from chartledger.functions.times import local_date
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY, SNAPSHOT_KEY
from chartledger.models.placements import (
    join_entries_to_calendar,
    filter_placement_candidates,
    placement_calendar,
    placements_of,
)
from chartledger.models.snapshots import FEED_TIME_WINDOW, CHART_WINDOW
from chartledger.models.staging import (
    HEADER_TEXT_COLUMNS,
    parse_headers,
    filter_valid_headers,
)
from chartledger.models.timeline import (
    TRACK_WINDOW,
    partition_by_timeline,
    aggregate_by_timeline,
)
from chartledger.operators.ranking import number_rows, top_k
from chartledger.sources.scratch import measured, materialize_to_parquet


def build_weekly_ranking(raw: DataFrame) -> DataFrame:
    """Rank tracks per chart and week by most appearances, then by lowest rank sum."""
    week_rows = expr_map(week_rows=f"sum(header_rows) OVER ({CHART_WINDOW}, week)")
    calendar, stats = measured(
        placement_calendar(raw).withColumns(week_rows),
        largest="coalesce(max(week_rows), 0)",
    )
    track_weeks = aggregate_by_timeline(
        placements_of(raw, calendar),
        "week",
        appearances="count(*)",
        rank_sum="sum(chart_rank)",
    )
    totals = materialize_to_parquet(
        track_weeks.select(*CHART_KEY, "week", "track_id", "appearances", "rank_sum"),
        "weekly-totals",
    )
    row_count = totals.count()
    order_by = [desc("appearances"), "rank_sum", "track_id"]
    ranked = number_rows(
        totals,
        [*CHART_KEY, "week"],
        order_by,
        "weekly_rank",
        stats["largest"],
        row_count,
    )
    week_window = f"{TRACK_WINDOW} ORDER BY week"
    previous_rank = f"IF(lag(week) OVER ({week_window}) = week - 7, lag(weekly_rank) OVER ({week_window}), NULL)"
    return partition_by_timeline(ranked, row_count).select(
        *ranked.columns, *aliased_exprs(previous_weekly_rank=previous_rank)
    )


def get_last_daily_snapshots(calendar: DataFrame) -> DataFrame:
    """Filter a ``placement_calendar`` to the last snapshot per chart and date."""
    return calendar.where(
        ~local_date("next_feed_updated_at").eqNullSafe(col("snapshot_date"))
    )


def build_combined_daily_ranking(raw: DataFrame, top_n: int = 50) -> DataFrame:
    """Rank tracks per chart type and day by total points across each storefront's last snapshot of the day."""
    scoring_entries = join_entries_to_calendar(
        raw.where(f"rank <= {SCORING_RANKS}"),
        get_last_daily_snapshots(placement_calendar(raw)),
    )
    storefront_ranks = scoring_entries.groupBy(*CHART_TRACK_KEY, "snapshot_date").agg(
        *aggregate_each("min", "chart_rank")
    )
    totals = (
        storefront_ranks.withColumn("points", rank_points("chart_rank"))
        .groupBy("chart_type", "snapshot_date", "track_id")
        .agg(*aliased_exprs(points="sum(points)", storefront_count="count(*)"))
    )
    order_by = [desc("points"), desc("storefront_count"), "track_id"]
    top_tracks = top_k(
        totals, ["snapshot_date", "chart_type"], order_by, top_n, "global_rank"
    )
    return top_tracks.select(
        "chart_type",
        "snapshot_date",
        "global_rank",
        "track_id",
        "points",
        "storefront_count",
    )


def find_number_one_streaks(raw: DataFrame) -> DataFrame:
    """Find streaks of consecutive snapshots with the same number-one track. Only rank-1 track IDs are shuffled."""
    candidates = (
        filter_placement_candidates(raw)
        .select(
            *HEADER_TEXT_COLUMNS,
            *aliased_exprs(track_id="IF(rank = 1, track_id, NULL)"),
        )
        .distinct()
    )
    top_tracks = (
        filter_valid_headers(parse_headers(candidates))
        .groupBy(*SNAPSHOT_KEY)
        .agg(*aggregate_each("min", "track_id"))
    )
    boundary_cols = expr_map(
        takes_over=f"NOT track_id <=> lag(track_id) OVER ({FEED_TIME_WINDOW})",
        successor=f"lead(track_id) OVER ({FEED_TIME_WINDOW})",
        is_last=f"lead(feed_updated_at) OVER ({FEED_TIME_WINDOW}) IS NULL",
    )
    streak_aggs = aliased_exprs(
        started_at="min(feed_updated_at)",
        last_led_at="max(feed_updated_at)",
        track_id="min(track_id)",
        snapshot_count="count(*)",
        successor_track_id="max_by(successor, feed_updated_at)",
        is_current="bool_or(is_last)",
    )
    return (
        top_tracks.withColumns(boundary_cols)
        .withColumns(expr_map(reign=f"count_if(takes_over) OVER ({FEED_TIME_WINDOW})"))
        .where("track_id IS NOT NULL")
        .groupBy(*CHART_KEY, "reign")
        .agg(*streak_aggs)
        .drop("reign")
    )
