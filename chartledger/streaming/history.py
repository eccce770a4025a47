"""Streaming tables that recompute subsequent snapshots when a snapshot arrives late."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY, PLACEMENT_KEY, SNAPSHOT_KEY
from chartledger.maintenance.merging import RANK_COLUMNS, MergedTable
from chartledger.maintenance.tails import Tails, TailTable
from chartledger.models.placements import (
    MOVEMENT_SCHEMA,
    deduplicate_by_timeline,
    build_movement_events,
    filter_placement_candidates,
)
from chartledger.models.snapshots import (
    SNAPSHOT_SCHEMA,
    number_snapshots,
    build_snapshots,
)
from chartledger.models.staging import (
    HEADER_TEXT_COLUMNS,
    LOAD_TEXT_COLUMNS,
    stage_entries_for_headers,
    get_feed_headers,
    get_valid_load_headers,
)
from chartledger.models.timeline import has_skewed_tracks
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.scratch import reliable_checkpoint
from chartledger.sources.tables import AppendTable, distinct_weeks_sql

_HEADERS_SCHEMA = {
    **dict.fromkeys((*HEADER_TEXT_COLUMNS.values(), *CHART_KEY), "string"),
    "feed_updated_at": "timestamp_ntz",
    "header_rows": "bigint",
}


def _affected_tails(incoming_df: DataFrame) -> Tails:
    """Return each chart's tail, starting at its earliest incoming snapshot. A null feed time sorts first."""
    cutoff_sql = "IF(count(feed_updated_at) < count(*), NULL, min(feed_updated_at))"
    return Tails(incoming_df.groupBy(*CHART_KEY).agg(*aliased_exprs(cut_at=cutoff_sql)))


class SnapshotList(MergedTable):
    """The snapshot model, maintained incrementally. A snapshot's rows may span multiple batches."""

    source_columns = tuple(LOAD_TEXT_COLUMNS)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = TailTable(self.journal, "chart_snapshots", SNAPSHOT_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, raw_df: DataFrame, version: str) -> None:
        incoming_df = reliable_checkpoint(
            get_valid_load_headers(raw_df).select(
                *SNAPSHOT_KEY, "ingested_at", "header_rows"
            )
        )
        tails = _affected_tails(incoming_df)
        existing_df = tails.with_cut(self.read()).select(
            *SNAPSHOT_KEY, "ingested_at", *aliased_exprs(header_rows="chart_size")
        )
        self.table.replace_tails(
            tails,
            tails.within(build_snapshots(incoming_df.union(existing_df))),
            version,
        )


class RankMovements(MergedTable):
    """One movement per snapshot and track. Rows are updated or retracted as the rest of a snapshot arrives.

    The table doubles as its own state: rows with a non-null rank are the placements seen so far. Each chart is
    reclassified from its earliest incoming snapshot onward, relative to the preceding snapshot. For older
    history, a batch reads only the headers and each track's first-seen time.
    """

    source_columns = RANK_COLUMNS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = TailTable(self.journal, "rank_movements", MOVEMENT_SCHEMA)
        self._headers = AppendTable(self.journal, "headers", _HEADERS_SCHEMA)
        self._sightings = AppendTable(
            self.journal,
            "first_sightings",
            {name: MOVEMENT_SCHEMA[name] for name in PLACEMENT_KEY},
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, raw_df: DataFrame, version: str) -> None:
        candidates_df = filter_placement_candidates(raw_df)
        is_skewed, _ = run_concurrently(
            raw_df.sparkSession,
            lambda: has_skewed_tracks(candidates_df),
            lambda: self._headers.write(get_feed_headers(candidates_df), version),
        )
        incoming_df = self._headers.read_versions([version])
        tails = _affected_tails(incoming_df)

        # A stored snapshot has one row with null header text; an incoming one has a row per raw header variant.
        existing_df = self._headers.read().select(*SNAPSHOT_KEY).distinct()
        snapshots_df = number_snapshots(
            tails.with_cut(
                incoming_df.unionByName(existing_df, allowMissingColumns=True)
            )
        )
        required_df = snapshots_df.where(
            "coalesce(next_feed_updated_at, feed_updated_at) >= cut_at"
        )
        snapshot_lookup = checkpoint_with_stats(
            required_df, weeks=distinct_weeks_sql("feed_updated_at")
        )

        stored_placements_df = self.table.read(snapshot_lookup.totals["weeks"]).where(
            "chart_rank IS NOT NULL"
        )
        entry_dfs = (
            stage_entries_for_headers(
                candidates_df, snapshot_lookup.where("country_text IS NOT NULL")
            ),
            stored_placements_df.join(
                snapshot_lookup.join_side.where("country_text IS NULL"),
                list(SNAPSHOT_KEY),
            ),
            _prior_placement_markers(self._sightings.read(), tails),
        )
        columns = (
            *PLACEMENT_KEY,
            "chart_rank",
            "snapshot_number",
            "next_feed_updated_at",
            "cut_at",
        )
        entries_df = reduce(DataFrame.union, [df.select(*columns) for df in entry_dfs])
        events_df = build_movement_events(
            deduplicate_by_timeline(entries_df, is_skewed), "cut_at"
        )
        events_df = self.table.replace_tails(
            tails, events_df.where("feed_updated_at >= cut_at"), version
        )
        self._sightings.write(
            events_df.where("movement_status IN ('baseline', 'first_observed')"),
            version,
        )


def _prior_placement_markers(first_seen_df: DataFrame, tails: Tails) -> DataFrame:
    """Return a sentinel placement for each track seen before the cutoff, to distinguish re-entries from debuts."""
    tracks_df = (
        tails.with_cut(first_seen_df)
        .where("feed_updated_at < cut_at")
        .select(*CHART_TRACK_KEY, "cut_at")
        .distinct()
    )
    null_timestamp = "CAST(NULL AS timestamp_ntz)"
    return tracks_df.withColumns(
        expr_map(
            snapshot_number="-1L",
            chart_rank="1L",
            feed_updated_at=null_timestamp,
            next_feed_updated_at=null_timestamp,
        )
    )
