"""Chart composition by artist, genre and release age.

Placements are pre-aggregated per chart and track, which needs no shuffle because they are partitioned by timeline.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, get, grouping_id, lit

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.functions.movement import rank_points
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.models.marts import CATALOG_DAYS, NEW_RELEASE_DAYS
from chartledger.models.placements import placement_calendar, placements_of
from chartledger.models.snapshots import CHART_WINDOW
from chartledger.models.staging import EXPLICIT_RATING
from chartledger.models.timeline import aggregate_by_timeline
from chartledger.operators.sizing import repartition_by_key
from chartledger.sources.scratch import measured

# One task counts a snapshot's artists, so larger snapshots are salted by artist into buckets of about this size.
PLACEMENTS_PER_SALT = 20_000


def _aggregate_track_weeks(placements: DataFrame, dimension: str) -> DataFrame:
    aggs = {
        "placement_count": "count(*)",
        "best_rank": "min(chart_rank)",
        "points": "sum(points)",
    }
    return aggregate_by_timeline(
        placements.withColumn("points", rank_points("chart_rank")),
        "week",
        dimension,
        **aggs,
    )


def compute_weekly_artist_stats(placements: DataFrame) -> DataFrame:
    """Compute artist statistics per chart type and week, including the week-over-week change in points."""
    artist_weeks = (
        _aggregate_track_weeks(placements.where("artist_id IS NOT NULL"), "artist_id")
        .groupBy("chart_type", "artist_id", "week")
        .agg(
            *aliased_exprs(
                placement_count="sum(placement_count)",
                track_count="count(DISTINCT track_id)",
                storefront_count="count(DISTINCT country)",
                best_rank="min(best_rank)",
                points="sum(points)",
            )
        )
    )
    week_window = "PARTITION BY artist_id, chart_type ORDER BY week"
    previous_points = f"IF(lag(week) OVER ({week_window}) = week - 7, lag(points) OVER ({week_window}), 0)"
    return artist_weeks.withColumns(
        expr_map(points_change=f"points - {previous_points}")
    )


def compute_artist_dominance(raw: DataFrame) -> DataFrame:
    """Compute each snapshot's top artist by placement count and Herfindahl index (sum of squared artist shares)."""
    salt_count = expr_map(
        lanes=f"sum(header_rows) OVER ({CHART_WINDOW}, snapshot_number) DIV {PLACEMENTS_PER_SALT} + 1"
    )
    calendar, stats = measured(
        placement_calendar(raw).withColumns(salt_count),
        rows="coalesce(sum(header_rows), 0)",
    )
    artist_placements = placements_of(raw, calendar).where("artist_id IS NOT NULL")
    salted_key = [*SNAPSHOT_KEY, "lane"]
    salted = repartition_by_key(
        artist_placements.withColumns(expr_map(lane="pmod(hash(artist_id), lanes)")),
        salted_key,
        stats["rows"],
    )
    artist_counts = salted.groupBy(*salted_key, "artist_id").agg(
        *aliased_exprs(held="count(*)")
    )
    partial_aggs = aliased_exprs(
        artists="count(*)",
        leader="min(struct(-held, artist_id))",
        most="max(held)",
        total="sum(held)",
        squares="sum(double(held) * held)",
    )
    final_aggs = aliased_exprs(
        artist_count="sum(artists)",
        top_artist_id="min(leader).artist_id",
        top_artist_share="max(most) / sum(total)",
        concentration="sum(squares) / (double(sum(total)) * sum(total))",
    )
    return (
        artist_counts.groupBy(*salted_key)
        .agg(*partial_aggs)
        .groupBy(*SNAPSHOT_KEY)
        .agg(*final_aggs)
    )


def compute_weekly_genre_share(placements: DataFrame) -> DataFrame:
    """Compute each genre's share of placements per chart and week."""
    genre_weeks = (
        _aggregate_track_weeks(placements, "primary_genre")
        .groupBy(*CHART_KEY, "week", "primary_genre")
        .agg(
            *aliased_exprs(
                placement_count="sum(placement_count)",
                track_count="count(*)",
                best_rank="min(best_rank)",
            )
        )
    )
    return genre_weeks.withColumns(
        expr_map(
            share=f"placement_count / sum(placement_count) OVER ({CHART_WINDOW}, week)"
        )
    )


def compute_release_mix(placements: DataFrame) -> DataFrame:
    """Count placements by release age and rating per chart and month, with subtotals and a grand total."""
    count_aggs = {
        "placement_count": "count(*)",
        "new_count": f"count_if(age BETWEEN 0 AND {NEW_RELEASE_DAYS})",
        "middle_count": f"count_if(age > {NEW_RELEASE_DAYS} AND age < {CATALOG_DAYS})",
        "catalog_count": f"count_if(age >= {CATALOG_DAYS})",
        "unknown_age_count": "count_if(age IS NULL OR age < 0)",
        "explicit_count": f"count_if(content_advisory_rating = '{EXPLICIT_RATING}')",
    }
    date_cols = expr_map(
        month="trunc(snapshot_date, 'month')",
        age="datediff(snapshot_date, release_date)",
    )
    track_months = aggregate_by_timeline(
        placements.withColumns(date_cols), "month", **count_aggs
    )

    rollup_cols = ("chart_type", "country", "month")
    level = get(
        lit(["month", "chart", "chart_type", "total"]), bit_count(grouping_id())
    )
    totals = track_months.rollup(*rollup_cols).agg(
        level.alias("level"),
        *aggregate_each("sum", *count_aggs),
        *aliased_exprs(track_count="count(DISTINCT track_id)"),
    )
    return totals.where("placement_count > 0").select(
        "level", *rollup_cols, *count_aggs, "track_count"
    )
