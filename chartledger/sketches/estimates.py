"""Distinct counts, quantiles and heavy hitters. Each task builds its own sketches, and only those are shuffled."""

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.functions.times import local_week
from chartledger.models.placements import PREVIOUS_RANK

# 2 ** 14 registers give a standard error of 0.8 percent.
REACH_PRECISION = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 1_000

# With this many counters, an artist's count is off by at most 0.2 percent of all rows.
ARTIST_COUNTERS = 1_500


def weekly_reach_sketches(entries: DataFrame) -> DataFrame:
    """Aggregate staged entries to a row count and track and artist HyperLogLog sketches per chart type and week."""

    def build_sketch_sql(column: str) -> str:
        # Hash the values first, because the sketch ignores empty strings.
        return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {REACH_PRECISION})"

    entries_with_week = entries.where("feed_updated_at IS NOT NULL").withColumn(
        "week", local_week("feed_updated_at")
    )
    agg_exprs = aliased_exprs(
        row_count="count(*)",
        tracks=build_sketch_sql("track_id"),
        artists=build_sketch_sql("artist_id"),
    )
    return entries_with_week.groupBy("chart_type", "week").agg(*agg_exprs)


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge any number of ``weekly_reach_sketches`` batches into weekly and overall (null week) distinct estimates."""
    agg_exprs = aliased_exprs(
        row_count="sum(row_count)",
        track_count="hll_sketch_estimate(hll_union_agg(tracks))",
        artist_count="hll_sketch_estimate(hll_union_agg(artists))",
    )
    with_rollup_rows = sketches.withColumns(expr_map(week="explode(array(week, NULL))"))
    return with_rollup_rows.groupBy("chart_type", "week").agg(*agg_exprs)


def estimate_move_quantiles(placements: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of absolute rank change per chart type and week."""
    rank_changes = placements.withColumns(
        expr_map(move=f"abs({PREVIOUS_RANK} - chart_rank)")
    ).where("move IS NOT NULL")
    quantiles = f"percentile_approx(move, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    agg_exprs = aliased_exprs(
        move_count="count(*)",
        p50=f"{quantiles}[0]",
        p90=f"{quantiles}[1]",
        p99=f"{quantiles}[2]",
    )
    return rank_changes.groupBy("chart_type", "week").agg(*agg_exprs)


def find_frequent_artists(entries: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return the artists estimated to account for at least ``min_share`` of a chart type's staged entries.

    The default threshold includes every artist above 1 percent and none below 0.5 percent.
    """
    top_k_sql = f"approx_top_k(artist_id, {min(round(2 / min_share), ARTIST_COUNTERS)}, {ARTIST_COUNTERS})"
    return (
        entries.where("artist_id IS NOT NULL")
        .groupBy("chart_type")
        .agg(*aliased_exprs(leaders=top_k_sql, total_count="count(*)"))
        .selectExpr(
            "chart_type",
            "inline(leaders) AS (artist_id, estimated_count)",
            "total_count",
        )
        .where(f"estimated_count >= {min_share} * total_count")
    )
