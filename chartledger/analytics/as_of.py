"""Point-in-time chart lookups."""

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.models.placements import (
    add_reporting_dates,
    deduplicate_entries,
    join_entries_to_calendar,
    filter_placement_candidates,
)
from chartledger.models.snapshots import CHART_WINDOW
from chartledger.models.staging import get_feed_headers, staged_chart_columns
from chartledger.sources.scratch import reliable_checkpoint

_LOOKUP_KEY = [*CHART_KEY, "snapshot_date"]


def _join_snapshots_as_of(lookups: DataFrame, calendar: DataFrame) -> DataFrame:
    """As-of join lookups to snapshots by unioning their dates per chart and forward-filling the latest snapshot."""
    flagged_lookups = lookups.withColumns(expr_map(is_asked="true"))
    dates = (
        calendar.select(*_LOOKUP_KEY, "feed_updated_at")
        .unionByName(flagged_lookups, allowMissingColumns=True)
        .groupBy(*_LOOKUP_KEY)
        .agg(*aggregate_each("max", "feed_updated_at", "is_asked"))
    )
    running_window = f"{CHART_WINDOW} ORDER BY snapshot_date"
    last_snapshot_date = (
        f"max(nvl2(feed_updated_at, snapshot_date, NULL)) OVER ({running_window})"
    )
    forward_fill_cols = expr_map(
        feed_updated_at=f"max(feed_updated_at) OVER ({running_window})",
        age_days=f"bigint(datediff(snapshot_date, {last_snapshot_date}))",
    )
    return (
        dates.withColumns(forward_fill_cols)
        .where("is_asked AND feed_updated_at IS NOT NULL")
        .drop("is_asked")
    )


def charts_as_of(lookups: DataFrame, raw: DataFrame) -> DataFrame:
    """Return the chart's latest snapshot on or before each lookup date, with its age, track count and top track.

    Only entries from snapshots that match a lookup are shuffled.
    """
    lookups = lookups.withColumns(staged_chart_columns())
    calendar = reliable_checkpoint(
        add_reporting_dates(get_feed_headers(filter_placement_candidates(raw)))
    )
    matches = reliable_checkpoint(
        _join_snapshots_as_of(lookups.select(*_LOOKUP_KEY).dropna(), calendar)
    )
    entries = join_entries_to_calendar(
        raw, calendar.join(matches, list(SNAPSHOT_KEY), "left_semi")
    )
    snapshot_stats = (
        deduplicate_entries(entries)
        .groupBy(*reversed(SNAPSHOT_KEY))
        .agg(
            *aliased_exprs(
                track_count="count(*)",
                top_track_id="min(struct(chart_rank, track_id)).track_id",
            )
        )
    )
    enriched_lookups = lookups.join(
        matches.join(snapshot_stats, list(SNAPSHOT_KEY)), _LOOKUP_KEY, "left"
    )
    return enriched_lookups.select(
        "lookup_id", "feed_updated_at", "age_days", "track_count", "top_track_id"
    )
