"""Analytics queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.analytics import rankings, retention, shares, tracks, turnover
from chartledger.analytics.as_of import charts_as_of
from chartledger.analytics.spread import compute_track_spread
from chartledger.models.placements import (
    stage_placement_entries,
    placement_calendar,
    placements_of,
)
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.inputs import read_lookups, read_raw_entries


def _read_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    return placements_of(read_raw_entries(spark, data_dir))


def chart_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested chart's state as of the lookup date, even if that date has no snapshot."""
    return charts_as_of(
        read_lookups(spark, data_dir), read_raw_entries(spark, data_dir)
    )


def biggest_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five largest rank gains and losses in each snapshot."""
    raw = read_raw_entries(spark, data_dir)
    calendar = checkpoint_with_stats(placement_calendar(raw))
    return turnover.find_top_movers(
        placements_of(raw, calendar.rows), snapshot_count=calendar.row_count
    )


def chart_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each continuous run of a track in a chart, from entry to exit."""
    return tracks.summarize_runs(_read_placements(spark, data_dir))


def re_entry_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that re-entered a chart, with the length of each gap."""
    return tracks.find_re_entries(_read_placements(spark, data_dir))


def track_chart_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's first observation, peak, time on chart and current status per chart."""
    return tracks.summarize_track_history(_read_placements(spark, data_dir))


def track_metadata_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version of a track's title, artist, genre and rating, with its validity period."""
    return tracks.build_metadata_versions(_read_placements(spark, data_dir))


def number_one_reigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart's number-one streaks, with their length and successor track."""
    return rankings.find_number_one_streaks(read_raw_entries(spark, data_dir))


def rolling_track_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each placement's average rank, best rank and rank gain over the trailing week."""
    return tracks.compute_trailing_momentum(_read_placements(spark, data_dir))


def climbing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracks that rose in three or more consecutive snapshots."""
    return tracks.find_rising_streaks(_read_placements(spark, data_dir))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retention of each weekly debut cohort after 1, 3, 7, 14 and 28 snapshots."""
    return retention.compute_debut_retention(_read_placements(spark, data_dir))


def chart_run_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survival curves of chart runs by genre, treating ongoing runs as right-censored."""
    return retention.compute_run_survival(_read_placements(spark, data_dir))


def rank_band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return track transitions between rank bands: top 10, top 25, rest of the chart and off the chart."""
    return turnover.compute_band_transitions(_read_placements(spark, data_dir))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's turnover relative to the previous snapshot."""
    return turnover.compute_snapshot_turnover(_read_placements(spark, data_dir))


def unusual_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots with unusually high churn for their chart."""
    return turnover.find_churn_outliers(chart_turnover(spark, data_dir))


def artist_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's weekly chart statistics across all storefronts."""
    return shares.compute_weekly_artist_stats(_read_placements(spark, data_dir))


def artist_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist concentration metrics for each snapshot."""
    return shares.compute_artist_dominance(read_raw_entries(spark, data_dir))


def genre_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of placements per chart and week."""
    return shares.compute_weekly_genre_share(_read_placements(spark, data_dir))


def chart_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new-release, catalog and explicit placement counts per chart and month, with subtotals."""
    return shares.compute_release_mix(_read_placements(spark, data_dir))


def weekly_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each chart's daily snapshots into one ranking per week."""
    return rankings.build_weekly_ranking(read_raw_entries(spark, data_dir))


def global_daily_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all storefronts into one top 50 per chart type and day."""
    return rankings.build_combined_daily_ranking(read_raw_entries(spark, data_dir))


def track_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each track first charted and how quickly it reached other storefronts."""
    return compute_track_spread(
        stage_placement_entries(read_raw_entries(spark, data_dir))
    )
