"""Derive track events by comparing each snapshot with the previous one.

An entry produces one event per entry of the same track in the previous snapshot, or a single event
if there was none, so duplicate loads fan out and fail the uniqueness checks. An entry whose
track is missing from the next snapshot also produces a drop event in that snapshot.

A single window per track and chart computes previous ranks, drops, the first observation and
cumulative stats. Skewed tracks, with too many rows or duplicates for one task, are pre-aggregated separately.
Callers that only count events can pass ``folded=True`` to get a ``copies`` count and avoid the fan-out.
"""

from pyspark.sql import Column, DataFrame

from chartledger.functions.columns import all_not_null, expr_map, aliased_exprs
from chartledger.functions.folding import (
    COPIES,
    ensure_copies_column,
    select_with_copies,
)
from chartledger.functions.movement import (
    movement_label,
    movement_status,
    override_when_dropped,
)
from chartledger.functions.text import composite_key
from chartledger.functions.times import local_date
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY, PLACEMENT_KEY, SNAPSHOT_KEY
from chartledger.models.snapshots import (
    IS_LATEST,
    POSITION_COLUMNS,
    CHART_WINDOW,
    adjacent_snapshot_max_sql,
    number_snapshots,
)
from chartledger.models.staging import (
    stage_entries_for_headers,
    get_valid_load_headers,
    stage_rows,
)
from chartledger.models.timeline import (
    TIMELINE_WINDOW,
    stage_sharded_entries,
    partition_by_timeline,
    plan_shards,
    estimate_duplicates,
    snapshot_offset_window,
    split_skewed_tracks,
    add_shards_for_duplicates,
)
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.joins import salted_join
from chartledger.operators.repeats import repeat_rows
from chartledger.operators.sizing import broadcast_if_small
from chartledger.sources.schemas import Schema
from chartledger.sources.scratch import reliable_checkpoint

RANK_HISTORY_COLUMNS = (
    "chart_history_key",
    "track_id",
    "artist_id",
    "track_name",
    "artist_name",
    "country",
    "chart_type",
    "primary_genre",
    "release_date",
    "snapshot_number",
    "feed_updated_at",
    "ingested_at",
    "first_observed_at",
    "chart_rank",
    "previous_feed_updated_at",
    "previous_chart_rank",
    "rank_change",
    "movement_status",
    "is_charting_in_snapshot",
)

FACT_SCHEMA: Schema = {
    "chart_history_key": "string",
    "track_id": "string",
    "artist_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "primary_genre": "string",
    "country": "string",
    "chart_type": "string",
    "snapshot_number": "bigint",
    "snapshot_date": "date",
    "snapshot_selector": "string",
    "feed_updated_at": "timestamp_ntz",
    "previous_feed_updated_at": "timestamp_ntz",
    "ingested_at": "timestamp_ntz",
    "release_date": "date",
    "days_since_release": "bigint",
    "first_observed_at": "timestamp_ntz",
    "first_observed_date": "date",
    "chart_rank": "bigint",
    "previous_chart_rank": "bigint",
    "rank_change": "bigint",
    "movement_status": "string",
    "movement_label": "string",
    "is_charting_in_snapshot": "boolean",
    "best_rank_to_date": "bigint",
    "chart_appearances_to_date": "bigint",
    "is_latest_snapshot": "boolean",
    "is_currently_charting": "boolean",
}

# Dashboard snapshot labels: a fixed label for the latest snapshot and a formatted date for the others.
LATEST_SELECTOR = "Latest"
SELECTOR_DATE_FORMAT = "MMM d, yyyy"

# Tracks with more rows than this in one chart bypass the window, where their duplicates would fan out in one task.
WINDOW_TRACK_ROWS = 5_000

_TRACK_SNAPSHOT_KEY = [*CHART_TRACK_KEY, "snapshot_number"]
_METADATA_COLUMNS = (
    "artist_id",
    "track_name",
    "artist_name",
    "primary_genre",
    "release_date",
    "ingested_at",
)
_ENTRY_COLUMNS = (
    *PLACEMENT_KEY,
    "chart_rank",
    *_METADATA_COLUMNS,
    *POSITION_COLUMNS,
    "next_ingested_at",
)


def build_history_calendar(load_headers: DataFrame) -> DataFrame:
    """Return the loads that can produce events, with their snapshot's position in the chart's history.

    Snapshots without a feed time or without track ids still count in the numbering. The latest snapshot is
    the last one with events: the last with entries, or the one after it, which holds their drop events.
    """
    has_entries = "entry_count > 0 AND feed_updated_at IS NOT NULL"
    last_with_entries = (
        f"max(IF({has_entries}, snapshot_number, NULL)) OVER ({CHART_WINDOW})"
    )
    calendar_columns = expr_map(
        next_ingested_at=adjacent_snapshot_max_sql("ingested_at", "FOLLOWING"),
        latest_snapshot_number=f"least(latest_snapshot_number, {last_with_entries} + 1)",
    )
    return (
        number_snapshots(load_headers.where(all_not_null(*CHART_KEY)))
        .withColumns(calendar_columns)
        .where(has_entries)
        .drop("entry_count")
    )


def _cumulative_track_stats() -> dict[str, Column]:
    """Return window expressions for a track's stats to date in a chart. Duplicates in a snapshot get equal values."""
    return expr_map(
        first_observed_at=f"min(feed_updated_at) OVER ({TIMELINE_WINDOW})",
        best_rank_to_date=f"min(chart_rank) OVER ({TIMELINE_WINDOW})",
        chart_appearances_to_date=f"bigint(dense_rank() OVER ({TIMELINE_WINDOW}))",
        drops_next=f"count(*) OVER ({snapshot_offset_window(1)}) = 0 AND next_feed_updated_at IS NOT NULL",
    )


def _compare_in_window(entries: DataFrame, folded: bool) -> DataFrame:
    """Collect each entry's previous entries and explode them into events. A drop comes last, with the entry's own rank.

    If ``folded``, identical previous entries collapse into a ``copies`` count, and the input may carry one too.
    """
    previous_entries = expr_map(
        previous=f"collect_list(struct(chart_rank, {COPIES})) OVER ({snapshot_offset_window(-1)})"
    )
    singleton_template = f"array(struct({{}} AS chart_rank, 1L AS {COPIES}))"
    previous_sql = "array_distinct(previous)" if folded else "previous"
    events_sql = f"IF(drops_next, concat(appearances, {singleton_template.format('chart_rank')}), appearances)"
    duplicate_count_sql = "IF(size(previous) > 1 AND is_charting_in_snapshot, size(previous) - size(array_remove(previous, met)), 1)"
    events = (
        ensure_copies_column(partition_by_timeline(entries))
        .withColumns({**_cumulative_track_stats(), **previous_entries})
        .withColumns(
            expr_map(
                appearances=f"IF(size(previous) = 0, {singleton_template.format('bigint(NULL)')}, {previous_sql})"
            )
        )
        .selectExpr(
            "*",
            "size(appearances) AS appearance_count",
            f"posexplode({events_sql}) AS (event, met)",
        )
        .withColumns(
            expr_map(
                previous_chart_rank="met.chart_rank",
                is_charting_in_snapshot="event < appearance_count",
            )
        )
        .withColumns(expr_map(copies=f"copies * met.copies * {duplicate_count_sql}"))
        .drop(
            "sort_key",
            "shard",
            "previous",
            "appearances",
            "appearance_count",
            "event",
            "met",
        )
    )
    return events if folded else events.drop(COPIES)


def _compare_by_counting(entries: DataFrame) -> DataFrame:
    """Pre-aggregate identical rows before comparing snapshots, returning events with a ``copies`` count."""
    entry_counts = reliable_checkpoint(
        entries.groupBy(*entries.columns).agg(*aliased_exprs(copies="count(*)"))
    )
    stat_columns = _cumulative_track_stats()
    track_stats = entry_counts.groupBy(
        *_TRACK_SNAPSHOT_KEY, "feed_updated_at", "next_feed_updated_at"
    ).agg(*aliased_exprs(chart_rank="min(chart_rank)", variants="count(*)"))
    track_stats = broadcast_if_small(
        partition_by_timeline(track_stats)
        .withColumns(stat_columns)
        .select(*_TRACK_SNAPSHOT_KEY, "variants", *stat_columns)
    )
    previous_ranks = (
        entry_counts.withColumns(
            expr_map(
                snapshot_number="snapshot_number + 1", previous_chart_rank="chart_rank"
            )
        )
        .join(track_stats, _TRACK_SNAPSHOT_KEY)
        .groupBy(*_TRACK_SNAPSHOT_KEY, "variants", "previous_chart_rank")
        .agg(*aliased_exprs(previous_copies="sum(copies)"))
    )
    entries_with_stats = entry_counts.join(track_stats, _TRACK_SNAPSHOT_KEY)
    appearances = (
        salted_join(
            entries_with_stats, previous_ranks, _TRACK_SNAPSHOT_KEY, "variants", "left"
        )
        .withColumns(
            expr_map(
                copies="copies * coalesce(previous_copies, 1)",
                is_charting_in_snapshot="true",
            )
        )
        .drop("previous_copies")
    )
    drops = entries_with_stats.where("drops_next").withColumns(
        expr_map(previous_chart_rank="chart_rank", is_charting_in_snapshot="false")
    )
    return appearances.unionByName(drops).drop("variants")


def build_track_events(
    raw: DataFrame, calendar: DataFrame, folded: bool = False
) -> DataFrame:
    """Build unclassified events for the raw rows covered by ``calendar``, a subset of ``build_history_calendar`` output."""
    track_rows = raw.where("track_id IS NOT NULL")
    headers, duplicate_stats = run_concurrently(
        raw.sparkSession,
        lambda: plan_shards(calendar),
        lambda: estimate_duplicates(track_rows, WINDOW_TRACK_ROWS),
    )
    regular_rows, skewed_rows = (
        split_skewed_tracks(track_rows, duplicate_stats)
        if duplicate_stats.totals["crowded"]
        else (track_rows, None)
    )
    entries = stage_sharded_entries(
        regular_rows, add_shards_for_duplicates(headers, duplicate_stats)
    )
    events = _compare_in_window(entries.select(*_ENTRY_COLUMNS, "shard"), folded)
    if skewed_rows is not None:
        skewed_events = _compare_by_counting(
            stage_entries_for_headers(skewed_rows, headers).select(*_ENTRY_COLUMNS)
        )
        events = events.unionByName(
            skewed_events if folded else _expand_copies(skewed_events)
        )
    return _shift_drops_to_next_snapshot(events)


def _expand_copies(events: DataFrame) -> DataFrame:
    return repeat_rows(
        events, COPIES, "copy", [*PLACEMENT_KEY, "chart_rank", "previous_chart_rank"]
    ).drop("copy")


def _shift_drops_to_next_snapshot(events: DataFrame) -> DataFrame:
    """Assign each drop event to the snapshot the track is missing from, keeping its last known metadata."""
    drop_overrides = override_when_dropped(
        snapshot_number="snapshot_number + 1",
        feed_updated_at="next_feed_updated_at",
        previous_feed_updated_at="feed_updated_at",
        ingested_at="next_ingested_at",
        chart_rank="NULL",
    )
    return events.withColumns(drop_overrides).drop(
        "drops_next", "next_feed_updated_at", "next_ingested_at"
    )


def build_fact_rows(events: DataFrame) -> DataFrame:
    """Convert ``build_track_events`` output to fact rows, adding the key, movement, local dates, release age and flags."""
    base_columns = {
        "chart_history_key": composite_key(*PLACEMENT_KEY),
        "snapshot_date": local_date("feed_updated_at"),
        "first_observed_date": local_date("first_observed_at"),
        **expr_map(
            rank_change="previous_chart_rank - chart_rank",
            seen_before="chart_appearances_to_date > 1",
            is_latest_snapshot=IS_LATEST,
        ),
    }
    date_label = f"date_format(snapshot_date, '{SELECTOR_DATE_FORMAT}')"
    reporting_columns = expr_map(
        snapshot_selector=f"IF(is_latest_snapshot, '{LATEST_SELECTOR}', {date_label})",
        days_since_release="IF(release_date <= snapshot_date, bigint(datediff(snapshot_date, release_date)), NULL)",
        is_currently_charting="is_latest_snapshot AND is_charting_in_snapshot",
    )
    enriched = events.withColumns(base_columns).withColumns(
        {"movement_status": movement_status(), **reporting_columns}
    )
    return select_with_copies(
        enriched.withColumn("movement_label", movement_label("movement_status")),
        *FACT_SCHEMA,
    )


def track_history(
    raw: DataFrame, load_headers: DataFrame | None = None, folded: bool = False
) -> DataFrame:
    """Build the fact table of all track events in all charts. ``load_headers`` is derived from ``raw`` if omitted.

    If ``folded``, an extra ``copies`` column holds the number of identical events each row represents.
    """
    calendar = build_history_calendar(
        get_valid_load_headers(raw) if load_headers is None else load_headers
    )
    return build_fact_rows(build_track_events(raw, calendar, folded))


def build_rank_history(fact: DataFrame) -> DataFrame:
    """Select the rank history columns from the fact table, letting Spark prune the reporting columns."""
    return select_with_copies(fact, *RANK_HISTORY_COLUMNS)


def live_rank_history(raw: DataFrame) -> DataFrame:
    """Build the rank history as a single lazy plan, so that a view of it stays current with the raw table.

    Skewed tracks can't be detected up front, so all identical entries are pre-aggregated, at the cost of extra shuffles.
    """
    snapshots = (
        build_history_calendar(get_valid_load_headers(raw))
        .select(*SNAPSHOT_KEY, *POSITION_COLUMNS, "next_ingested_at")
        .distinct()
    )
    grouped_entries = stage_rows(raw.where("track_id IS NOT NULL")).groupBy(
        *PLACEMENT_KEY, "chart_rank", *_METADATA_COLUMNS
    )
    entry_counts = grouped_entries.agg(*aliased_exprs(copies="count(*)")).join(
        snapshots, list(SNAPSHOT_KEY)
    )
    return _expand_copies(
        build_rank_history(
            build_fact_rows(
                _shift_drops_to_next_snapshot(
                    _compare_in_window(entry_counts, folded=True)
                )
            )
        )
    )
