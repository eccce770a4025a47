"""Queries for the dashboard pages. Most accept either a freshly computed or a published model."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from chartledger.functions.columns import aggregate_each, aliased_exprs
from chartledger.functions.folding import (
    ensure_copies_column,
    weighted_count_sql,
    weighted_sum_sql,
)
from chartledger.functions.movement import STATUS_COUNT_COLUMNS, status_counts
from chartledger.functions.times import local_date
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.models.placements import select_top_placements
from chartledger.operators.ranking import top_k


def get_current_top_tracks(momentum: DataFrame, max_rank: int = 50) -> DataFrame:
    """Return the top tracks in each chart's latest snapshot, ordered by rank."""
    return (
        momentum.where(col("current_rank") <= max_rank)
        .select(
            *CHART_KEY,
            "snapshot_date",
            "current_rank",
            "track_id",
            "track_name",
            "artist_name",
            "movement_label",
            "previous_chart_rank",
            "rank_change",
            "best_rank_to_date",
            "chart_appearances_to_date",
        )
        # A global sort reads its input twice, first to sample range bounds. Shuffle to avoid recomputing it.
        .hint("rebalance")
        .orderBy(*CHART_KEY, "current_rank", "track_id")
    )


def explore_snapshot(fact: DataFrame, selector: str) -> DataFrame:
    """Return all events in the snapshots matching ``selector``: ``Latest`` or a date like ``Mar 9, 2026``."""
    return fact.where(col("snapshot_selector") == selector).select(
        *SNAPSHOT_KEY,
        "snapshot_number",
        "track_id",
        "track_name",
        "artist_name",
        "primary_genre",
        "chart_rank",
        "previous_chart_rank",
        "rank_change",
        "movement_label",
        "best_rank_to_date",
    )


def list_selector_choices(fact: DataFrame) -> DataFrame:
    """List the selectors for ``explore_snapshot``, newest first, with chart, snapshot and event counts."""
    by_snapshot = ensure_copies_column(fact).groupBy(
        "snapshot_selector", "is_latest_snapshot", "snapshot_date", *SNAPSHOT_KEY
    )
    snapshots = by_snapshot.agg(*aliased_exprs(events=weighted_count_sql()))
    selector_aggs = aliased_exprs(
        newest_date="max(snapshot_date)",
        chart_count="count(DISTINCT country, chart_type)",
        snapshot_count="count(*)",
        event_count="sum(events)",
    )
    choices = snapshots.groupBy("snapshot_selector", "is_latest_snapshot").agg(
        *selector_aggs
    )
    return choices.orderBy(desc("is_latest_snapshot"), desc("newest_date")).drop(
        "is_latest_snapshot"
    )


def compute_daily_trends(fact: DataFrame) -> DataFrame:
    """Aggregate rank movement by chart type and day across all storefronts, ordered by date."""
    snapshots = (
        ensure_copies_column(fact)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *status_counts(),
            *aliased_exprs(
                charting_track_count=weighted_count_sql("is_charting_in_snapshot"),
                distance=weighted_sum_sql("abs(rank_change)"),
                moves=weighted_count_sql("rank_change IS NOT NULL"),
            ),
        )
    )
    return (
        snapshots.withColumn("snapshot_date", local_date("feed_updated_at"))
        .groupBy("chart_type", "snapshot_date")
        .agg(
            *aliased_exprs(
                storefront_count="count(DISTINCT country)", snapshot_count="count(*)"
            ),
            *aggregate_each("sum", "charting_track_count", *STATUS_COUNT_COLUMNS),
            *aliased_exprs(
                average_absolute_rank_change="try_divide(sum(distance), sum(moves))"
            ),
        )
        .orderBy("snapshot_date", "chart_type")
    )


def get_snapshot_top_tracks(raw: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` tracks by rank for each snapshot in the raw data, breaking ties by lowest track id."""
    order_by = ["chart_rank", "track_id"]
    top_tracks = select_top_placements(
        raw,
        top_n,
        lambda placements: top_k(placements, SNAPSHOT_KEY, order_by, top_n, "position"),
    )
    return top_tracks.select(
        *SNAPSHOT_KEY,
        "position",
        "chart_rank",
        "track_id",
        "track_name",
        "artist_name",
        "primary_genre",
    )
