"""Track spread across storefronts."""

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.functions.times import local_date
from chartledger.keys import CHART_TRACK_KEY


def compute_track_spread(entries: DataFrame) -> DataFrame:
    """Compute each track's first storefront and the days taken to reach its fifth and last, per chart type.

    First appearances are pre-aggregated by day, so even a popular track's window partition has at most one row per day.
    """
    first_appearances = entries.groupBy(*CHART_TRACK_KEY).agg(
        *aggregate_each("min", "feed_updated_at")
    )
    daily_counts = (
        first_appearances.withColumn("day", local_date("feed_updated_at"))
        .groupBy("track_id", "chart_type", "day")
        .agg(
            *aliased_exprs(
                arrivals="count(*)", earliest="min(struct(feed_updated_at, country))"
            )
        )
        .withColumns(
            expr_map(
                reached="sum(arrivals) OVER (PARTITION BY track_id, chart_type ORDER BY day)"
            )
        )
    )
    spread_aggs = {
        "storefront_count": "max(reached)",
        "origin_country": "min(earliest).country",
        "first_date": "min(day)",
        "days_to_fifth": "bigint(datediff(min(IF(reached >= 5, day, NULL)), min(day)))",
        "days_to_last": "bigint(datediff(max(day), min(day)))",
    }
    return (
        daily_counts.groupBy("track_id", "chart_type")
        .agg(*aliased_exprs(**spread_aggs))
        .select("chart_type", "track_id", *spread_aggs)
    )
