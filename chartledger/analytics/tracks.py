"""Per-track chart history analytics.

All functions expect placements partitioned by timeline and require no additional shuffle.
"""

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.functions.times import epoch_micros
from chartledger.keys import CHART_TRACK_KEY, PLACEMENT_KEY
from chartledger.models.placements import APPEARANCE_NUMBER, PREVIOUS_RANK
from chartledger.models.snapshots import IS_LATEST
from chartledger.models.timeline import (
    TIMELINE_WINDOW,
    TRACK_WINDOW,
    aggregate_by_timeline,
)

VERSIONED_COLUMNS = (
    "track_name",
    "artist_name",
    "primary_genre",
    "content_advisory_rating",
)

_IS_RUN_START = (
    f"NOT lag(snapshot_number) OVER ({TIMELINE_WINDOW}) <=> snapshot_number - 1"
)
_PREVIOUS_BEST_RANK = f"min(chart_rank) OVER ({TIMELINE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_IS_NEW_PEAK = f"coalesce(chart_rank < {_PREVIOUS_BEST_RANK}, true)"
_MICROS_PER_HOUR = 3_600_000_000


def find_run_starts(placements: DataFrame) -> DataFrame:
    """Return the first placement of each continuous run, with the run's ``run_length`` and ``has_ended`` flag."""
    boundary_flags = expr_map(
        opens=_IS_RUN_START,
        closes=f"NOT lead(snapshot_number) OVER ({TIMELINE_WINDOW}) <=> snapshot_number + 1",
    )
    last_number = (
        f"IF(closes, snapshot_number, lead(snapshot_number) OVER ({TIMELINE_WINDOW}))"
    )
    run_cols = expr_map(
        run_length="last_number - snapshot_number + 1",
        has_ended="last_number < latest_snapshot_number",
    )
    boundaries = placements.withColumns(boundary_flags).where("opens OR closes")
    return (
        boundaries.withColumns(expr_map(last_number=last_number))
        .where("opens")
        .withColumns(run_cols)
    )


def summarize_runs(placements: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a track appears in a chart."""
    flagged = placements.withColumns(expr_map(opens=_IS_RUN_START))
    return aggregate_by_timeline(
        flagged.withColumns(
            expr_map(run_number=f"count_if(opens) OVER ({TIMELINE_WINDOW})")
        ),
        "run_number",
        started_at="min(feed_updated_at)",
        last_seen_at="max(feed_updated_at)",
        dropped_at="max_by(next_feed_updated_at, snapshot_number)",
        snapshot_count="count(*)",
        entry_rank="min_by(chart_rank, snapshot_number)",
        best_rank="min(chart_rank)",
        last_rank="max_by(chart_rank, snapshot_number)",
    )


def find_re_entries(placements: DataFrame) -> DataFrame:
    """Return one row for each time a track re-enters a chart."""
    re_entry_cols = aliased_exprs(
        returned_at="feed_updated_at",
        return_rank="chart_rank",
        last_seen_at=f"lag(feed_updated_at) OVER ({TIMELINE_WINDOW})",
        last_rank=f"lag(chart_rank) OVER ({TIMELINE_WINDOW})",
        snapshots_away=f"snapshot_number - lag(snapshot_number) OVER ({TIMELINE_WINDOW}) - 1",
        days_away=f"bigint(datediff(snapshot_date, lag(snapshot_date) OVER ({TIMELINE_WINDOW})))",
        is_new_peak=_IS_NEW_PEAK,
    )
    return placements.select(*CHART_TRACK_KEY, *re_entry_cols).where(
        "snapshots_away > 0"
    )


def summarize_track_history(placements: DataFrame) -> DataFrame:
    """Summarize the full placement history into one row per chart and track."""
    return aggregate_by_timeline(
        placements.withColumns(expr_map(opens=_IS_RUN_START, is_new_peak=_IS_NEW_PEAK)),
        first_observed_at="min(feed_updated_at)",
        last_observed_at="max(feed_updated_at)",
        first_rank="min_by(chart_rank, snapshot_number)",
        best_rank="min(chart_rank)",
        peaked_at="max(IF(is_new_peak, feed_updated_at, NULL))",
        appearances="count(*)",
        top_10_appearances="count_if(chart_rank <= 10)",
        median_rank="median(chart_rank)",
        re_entry_count="count_if(opens) - 1",
        is_currently_charting=f"bool_or({IS_LATEST})",
    )


def compute_trailing_momentum(
    placements: DataFrame, window_hours: int = 168
) -> DataFrame:
    """Compute the track's rolling rank statistics over the ``window_hours`` ending at each placement."""
    trailing_window = f"{TRACK_WINDOW} ORDER BY micros RANGE BETWEEN {window_hours * _MICROS_PER_HOUR - 1} PRECEDING AND CURRENT ROW"
    rolling_cols = aliased_exprs(
        week_appearances=f"count(*) OVER ({trailing_window})",
        week_average_rank=f"avg(chart_rank) OVER ({trailing_window})",
        week_best_rank=f"min(chart_rank) OVER ({trailing_window})",
        week_gain=f"first(chart_rank) OVER ({trailing_window}) - chart_rank",
    )
    return placements.withColumn("micros", epoch_micros("feed_updated_at")).select(
        *PLACEMENT_KEY, "chart_rank", *rolling_cols
    )


def find_rising_streaks(placements: DataFrame, min_rises: int = 3) -> DataFrame:
    """Find streaks of at least ``min_rises`` consecutive snapshots in which a track's rank improved."""
    rises = placements.withColumns(expr_map(previous_rank=PREVIOUS_RANK)).where(
        "chart_rank < previous_rank"
    )
    # Gaps and islands: the snapshot number minus the rise's row number is constant within a streak.
    streaks = aggregate_by_timeline(
        rises.withColumns(expr_map(stretch=f"snapshot_number - {APPEARANCE_NUMBER}")),
        "stretch",
        first_rise_at="min(feed_updated_at)",
        last_rise_at="max(feed_updated_at)",
        rise_count="count(*)",
        from_rank="max(previous_rank)",
        to_rank="min(chart_rank)",
        is_ongoing=f"bool_or({IS_LATEST})",
    )
    return streaks.where(f"rise_count >= {min_rises}").drop("stretch")


def build_metadata_versions(placements: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of title, artist, genre and rating per chart and track."""
    is_unchanged = " AND ".join(
        f"{name} <=> lag({name}) OVER ({TIMELINE_WINDOW})" for name in VERSIONED_COLUMNS
    )
    unbounded_window = (
        f"{TIMELINE_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    versioning_cols = expr_map(
        unchanged=is_unchanged,
        place=APPEARANCE_NUMBER,
        after_last=f"count(*) OVER ({unbounded_window}) + 1",
    )
    version_starts = placements.withColumns(versioning_cols).where(
        "place = 1 OR NOT unchanged"
    )
    return version_starts.select(
        *CHART_TRACK_KEY,
        *aliased_exprs(version_number=f"bigint({APPEARANCE_NUMBER})"),
        *VERSIONED_COLUMNS,
        *aliased_exprs(
            valid_from="feed_updated_at",
            valid_to=f"lead(feed_updated_at) OVER ({TIMELINE_WINDOW})",
            placement_count=f"coalesce(lead(place) OVER ({TIMELINE_WINDOW}), after_last) - place",
        ),
    )
