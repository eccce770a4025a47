"""Placements: the valid, deduplicated staged entries that all analyses start from.

A placement is one track in one snapshot. Rows without a chart, feed time, track id or positive rank
are filtered out, and duplicates are merged by taking the minimum non-null value of each column.
Columns that a query doesn't use are pruned, so they are never read or aggregated.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from chartledger.functions.columns import (
    all_not_null,
    expr_map,
    aggregate_each,
    aliased_exprs,
)
from chartledger.functions.movement import movement_status, override_when_dropped
from chartledger.functions.times import local_date, local_week
from chartledger.keys import PLACEMENT_KEY
from chartledger.models.snapshots import number_snapshots
from chartledger.models.staging import (
    STAGED_COLUMNS,
    stage_entries_for_headers,
    get_feed_headers,
    stage_rows,
)
from chartledger.models.timeline import (
    TIMELINE_WINDOW,
    stage_sharded_entries,
    has_skewed_tracks,
    partition_by_timeline,
    plan_shards,
    snapshot_offset_window,
)
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.schemas import Schema

_AGGREGATED_COLUMNS = (
    "chart_rank",
    "track_name",
    "artist_id",
    "artist_name",
    "primary_genre",
    "release_date",
    "content_advisory_rating",
    "ingested_at",
)
PLACEMENT_COLUMNS = (*PLACEMENT_KEY, *_AGGREGATED_COLUMNS, "row_count")

MOVEMENT_SCHEMA: Schema = {
    "country": "string",
    "chart_type": "string",
    "feed_updated_at": "timestamp_ntz",
    "track_id": "string",
    "chart_rank": "bigint",
    "previous_chart_rank": "bigint",
    "rank_change": "bigint",
    "movement_status": "string",
}

# SQL over numbered placements: the track's rank in the chart's previous and next snapshot, or null if absent.
_IN_PREVIOUS_SNAPSHOT = (
    f"lag(snapshot_number) OVER ({TIMELINE_WINDOW}) = snapshot_number - 1"
)
_IN_NEXT_SNAPSHOT = (
    f"lead(snapshot_number) OVER ({TIMELINE_WINDOW}) = snapshot_number + 1"
)
PREVIOUS_RANK = (
    f"IF({_IN_PREVIOUS_SNAPSHOT}, lag(chart_rank) OVER ({TIMELINE_WINDOW}), NULL)"
)
NEXT_RANK = f"IF({_IN_NEXT_SNAPSHOT}, lead(chart_rank) OVER ({TIMELINE_WINDOW}), NULL)"

# SQL over numbered placements: running count of the track's appearances in the chart, including the current one.
APPEARANCE_NUMBER = f"row_number() OVER ({TIMELINE_WINDOW})"

# SQL over numbered placements: the snapshot of the track's first placement. Snapshot 1 doesn't count as a debut.
DEBUT_SNAPSHOT_NUMBER = f"min(snapshot_number) OVER ({TIMELINE_WINDOW})"


def filter_placement_candidates(raw: DataFrame) -> DataFrame:
    """Keep the raw rows that become placements if their feed time parses. The filter is pushed down to the scan."""
    return raw.where(
        all_not_null("country", "chart_type", "feed_updated", "track_id")
    ).where("rank >= 1")


def stage_placement_entries(raw: DataFrame) -> DataFrame:
    """Stage the placement candidates without deduplicating, for queries that duplicates don't affect."""
    return stage_rows(filter_placement_candidates(raw))


def add_reporting_dates(headers: DataFrame) -> DataFrame:
    """Add each snapshot's ``snapshot_date`` and ``week`` in the reporting time zone."""
    return headers.withColumns(
        {
            "snapshot_date": local_date("feed_updated_at"),
            "week": local_week("feed_updated_at"),
        }
    )


def placement_calendar(raw: DataFrame) -> DataFrame:
    """Return the headers that have placements, with reporting dates. Only snapshots with placements are numbered."""
    return add_reporting_dates(
        number_snapshots(get_feed_headers(filter_placement_candidates(raw)))
    )


def join_entries_to_calendar(
    raw: DataFrame, calendar: DataFrame | None = None
) -> DataFrame:
    """Stage the placement candidates and join them to a ``placement_calendar``, which may be filtered or extended."""
    return stage_entries_for_headers(
        filter_placement_candidates(raw),
        checkpoint_with_stats(
            placement_calendar(raw) if calendar is None else calendar
        ),
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Return one row per placement, with its ``row_count``. Partial aggregation merges duplicates before the shuffle."""
    value_columns = [name for name in entries.columns if name not in PLACEMENT_KEY]
    return entries.groupBy(*PLACEMENT_KEY).agg(
        *aggregate_each("min", *value_columns), *aliased_exprs(row_count="count(*)")
    )


def deduplicate_by_timeline(
    entries: DataFrame, is_skewed: bool, row_count: int = 0
) -> DataFrame:
    """Deduplicate numbered entries like ``deduplicate_entries``, leaving them partitioned by timeline.

    Without skewed tracks, deduplication reuses the single shuffle and sort that the timeline windows already need.
    """
    if is_skewed:
        return partition_by_timeline(deduplicate_entries(entries), row_count)
    dedup_columns = expr_map(
        **{
            name: f"min({name}) OVER ({snapshot_offset_window(0)})"
            for name in _AGGREGATED_COLUMNS
            if name in entries.columns
        },
        row_count=f"count(*) OVER ({snapshot_offset_window(0)})",
        is_repeat=f"lag(snapshot_number) OVER ({TIMELINE_WINDOW}) <=> snapshot_number",
    )
    return (
        partition_by_timeline(entries, row_count)
        .withColumns(dedup_columns)
        .where("NOT is_repeat")
        .drop("is_repeat")
    )


def placements_of(raw: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Build placements partitioned by timeline, with the columns of a ``placement_calendar``.

    Pass a filtered calendar to process only its snapshots.
    """
    candidates = filter_placement_candidates(raw)
    headers = plan_shards(placement_calendar(raw) if calendar is None else calendar)
    is_skewed = headers.totals["may_be_crowded"] and has_skewed_tracks(candidates)
    entries = (
        stage_entries_for_headers(candidates, headers)
        if is_skewed
        else stage_sharded_entries(candidates, headers)
    )
    unused_columns = set(STAGED_COLUMNS) - set(PLACEMENT_COLUMNS)
    return deduplicate_by_timeline(
        entries.drop(*unused_columns), is_skewed, headers.totals["rows"]
    )


def select_top_placements(
    raw: DataFrame, rank_cutoff: int, select_top: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each snapshot's top placements as chosen by ``select_top``, which may use only the keys and ``chart_rank``.

    Selection first runs on those columns alone. Metadata is then aggregated only for rows within ``rank_cutoff``,
    a filter pushed down to the scan, and for the rare selected tracks that also have rows beyond the cutoff.
    """
    top_entries, tail_entries = (
        stage_placement_entries(raw.where(f"rank {op} {rank_cutoff}"))
        for op in ("<=", ">")
    )
    ranks = (
        stage_placement_entries(raw)
        .groupBy(*PLACEMENT_KEY)
        .agg(*aliased_exprs(chart_rank="min(chart_rank)", worst="max(chart_rank)"))
    )
    tail_keys = checkpoint_with_stats(
        select_top(ranks).where(f"worst > {rank_cutoff}").select(*PLACEMENT_KEY)
    )
    if tail_keys.row_count:
        top_entries = top_entries.unionByName(
            tail_entries.join(tail_keys.join_side, list(PLACEMENT_KEY), "left_semi")
        )
    return select_top(deduplicate_entries(top_entries))


def build_movement_events(placements: DataFrame, *extra_columns: str) -> DataFrame:
    """Build one event per snapshot for each track in that snapshot or the previous one, retaining ``extra_columns``."""
    comparison_columns = expr_map(
        previous_chart_rank=PREVIOUS_RANK,
        seen_before=f"{APPEARANCE_NUMBER} > 1",
        drops_next=f"{NEXT_RANK} IS NULL AND next_feed_updated_at IS NOT NULL",
    )
    drop_overrides = override_when_dropped(
        snapshot_number="snapshot_number + 1",
        feed_updated_at="next_feed_updated_at",
        chart_rank="NULL",
        previous_chart_rank="chart_rank",
    )
    return (
        placements.withColumns(comparison_columns)
        .selectExpr(
            "*",
            "explode(IF(drops_next, array(true, false), array(true))) AS is_charting_in_snapshot",
        )
        .withColumns(drop_overrides)
        .withColumns(expr_map(rank_change="previous_chart_rank - chart_rank"))
        .withColumn("movement_status", movement_status())
        .select(*MOVEMENT_SCHEMA, *extra_columns)
    )
