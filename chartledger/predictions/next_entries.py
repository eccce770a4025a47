"""Predict which tracks are likely to enter a chart next.

Tracks spread between similar charts within days. Charts are grouped by MinHash LSH over many bands,
so more similar charts share more groups and no pairwise comparison is needed. A track is scored by
how recently it entered each group's charts, and keeps its highest group score. All other candidates
rank below these, ordered by how recently they entered any chart.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, desc, desc_nulls_last, exp, expr, lit

from chartledger.functions.columns import aggregate_each, aliased_exprs
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.joins import with_group_size
from chartledger.operators.ranking import number_rows, top_k
from chartledger.operators.repeats import repeat_rows
from chartledger.operators.set_similarity import minhash_buckets
from chartledger.operators.sizing import (
    Sized,
    broadcast_if_small,
    checkpoint_with_stats,
)
from chartledger.sources.scratch import reliable_checkpoint, materialize_to_parquet

TASTE_GROUPINGS, HASHES_PER_GROUP = 32, 3

# An entry's freshness decays exponentially, reaching 1/e after this many days.
DECAY_DAYS = 5

# Pseudo-count added to a group's size when averaging freshness, which shrinks the scores of small groups.
PRIOR_CHARTS = 2


def group_similar_charts(known_entries: DataFrame) -> DataFrame:
    """Return one row per chart and MinHash ``bucket`` it shares with other charts. ``charts`` is the bucket size."""
    buckets = reliable_checkpoint(
        minhash_buckets(
            known_entries, CHART_KEY, "track_id", TASTE_GROUPINGS, HASHES_PER_GROUP
        )
    )
    return broadcast_if_small(
        with_group_size(buckets, ["bucket"], "charts").where("charts > 1")
    )


def _expand_candidate_positions(candidate_limits: DataFrame) -> DataFrame:
    """Explode each row into one row per ``place``, up to ``needed``.

    Spark's size estimate ignores the added rows, so without the merge hint it would broadcast the result.
    """
    return repeat_rows(candidate_limits, "needed", "place").hint("merge")


def _trending_tracks_by_group(
    known_entries: DataFrame, candidate_limits: DataFrame, track_count: int
) -> DataFrame:
    """Return the top tracks by ``trend`` for each chart and group, up to the chart's candidate limit.

    The limit loses no results: any lower-ranked track already has enough candidates ahead of it in that group.
    """
    groups = group_similar_charts(known_entries)
    trend_aggs = aliased_exprs(
        trend=f"round(sum(freshness) / (max(charts) + {PRIOR_CHARTS}), 9)"
    )
    trends = (
        known_entries.hint("merge")
        .join(groups, list(CHART_KEY))
        .groupBy("bucket", "track_id")
        .agg(*trend_aggs)
    )
    ranked = number_rows(
        trends, ["bucket"], [desc("trend"), "track_id"], "place", track_count
    )
    candidate_positions = _expand_candidate_positions(
        candidate_limits.join(groups, list(CHART_KEY))
    )
    return candidate_positions.join(ranked, ["bucket", "place"]).select(
        *CHART_TRACK_KEY, "trend"
    )


def _global_top_tracks(tracks: Sized, candidate_limits: DataFrame) -> DataFrame:
    """Return the top tracks by global freshness for each chart, up to the chart's candidate limit."""
    ranked = number_rows(
        tracks.rows, [], [desc("freshness"), "track_id"], "place", tracks.row_count
    )
    return _expand_candidate_positions(candidate_limits).join(
        broadcast_if_small(ranked.drop("freshness")), "place"
    )


def next_entries(entries: DataFrame, cutoff: date, top_n: int = 10) -> DataFrame:
    """Predict each chart's most likely new tracks as of the cutoff from numbered entries, and flag those that entered."""
    first_entries = materialize_to_parquet(
        entries.groupBy(*CHART_TRACK_KEY).agg(
            *aliased_exprs(first_date="min(snapshot_date)")
        ),
        "first-dates",
    )
    is_known = col("first_date") < cutoff
    known_entries = first_entries.where(is_known).withColumn(
        "freshness", exp(datediff("first_date", lit(cutoff)) / DECAY_DAYS)
    )

    # Over-fetch so that enough candidates remain after excluding tracks the chart has already listed.
    candidate_limits = known_entries.groupBy(*CHART_KEY).agg(
        *aliased_exprs(needed=f"count(*) + {top_n}")
    )
    tracks = checkpoint_with_stats(
        known_entries.groupBy("track_id").agg(
            *aliased_exprs(freshness="round(sum(freshness), 9)")
        )
    )
    group_candidates, global_candidates = run_concurrently(
        entries.sparkSession,
        lambda: _trending_tracks_by_group(
            known_entries, candidate_limits, tracks.row_count
        ),
        lambda: _global_top_tracks(tracks, candidate_limits),
    )
    ranking_signals = (
        first_entries.select(*CHART_TRACK_KEY, is_known.alias("is_known"))
        .unionByName(group_candidates, allowMissingColumns=True)
        .unionByName(global_candidates, allowMissingColumns=True)
        .groupBy(*CHART_TRACK_KEY)
        .agg(*aggregate_each("max", "is_known", "place", "trend"))
    )
    candidates = ranking_signals.where(
        "is_known IS NOT TRUE AND coalesce(trend, place) IS NOT NULL"
    )
    sort_order = [
        desc_nulls_last("trend"),
        expr("IF(trend IS NULL, place, 0)"),
        "track_id",
    ]
    top_candidates = top_k(candidates, CHART_KEY, sort_order, top_n, "position")
    return top_candidates.select(
        *CHART_KEY,
        "position",
        "track_id",
        *aliased_exprs(entered="is_known IS NOT NULL"),
    )
