"""Streaming tables that deduplicate entries across batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc

from chartledger.functions.columns import (
    all_not_null,
    expr_map,
    aggregate_each,
    aliased_exprs,
)
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY, PLACEMENT_KEY
from chartledger.maintenance.merging import RANK_COLUMNS, MergedTable
from chartledger.maintenance.tails import Tails, TailTable
from chartledger.models.placements import (
    deduplicate_entries,
    filter_placement_candidates,
)
from chartledger.models.staging import (
    stage_entries_for_headers,
    get_feed_headers,
    get_valid_load_headers,
)
from chartledger.models.timeline import TRACK_WINDOW, partition_by_timeline
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.schemas import Schema
from chartledger.sources.tables import AppendTable, distinct_weeks_sql

SESSION_GAP_HOURS = 36

_RANKED_ENTRIES_SCHEMA: Schema = {
    "country": "string",
    "chart_type": "string",
    "feed_updated_at": "timestamp_ntz",
    "track_id": "string",
    "chart_rank": "bigint",
}

SESSIONS_SCHEMA: Schema = {
    **dict.fromkeys(CHART_TRACK_KEY, "string"),
    "started_at": "timestamp_ntz",
    "last_seen_at": "timestamp_ntz",
    "placement_count": "bigint",
    "best_rank": "bigint",
}


class _DeduplicationState(AppendTable):
    """Previously seen entries, partitioned by feed week so that a batch is compared only with the weeks it covers."""

    def __init__(self, owner: MergedTable, name: str, extra_columns: Schema):
        super().__init__(
            owner.journal,
            name,
            {**_RANKED_ENTRIES_SCHEMA, **extra_columns, "week": "date"},
            split_by="week",
        )

    def write(self, df: DataFrame, version: str) -> None:
        super().write(df.withColumn("week", trunc("feed_updated_at", "week")), version)

    def read_weeks(self, weeks: list[str]) -> DataFrame:
        """Read the entries for the given weeks, pruning all other partitions."""
        return self.read().where(col("week").cast("string").isin(weeks))


class DistinctEntries(MergedTable):
    """Entries deduplicated by snapshot, track and rank, no matter how late a duplicate arrives."""

    source_columns = (*RANK_COLUMNS, "ingested_at")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = _DeduplicationState(
            self, "distinct_entries", {"ingested_at": "timestamp_ntz"}
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("week")

    def _absorb(self, raw_df: DataFrame, version: str) -> None:
        valid_df = raw_df.where(all_not_null("country", "feed_updated", "track_id"))
        load_headers = checkpoint_with_stats(
            get_valid_load_headers(valid_df),
            weeks=distinct_weeks_sql("feed_updated_at"),
        )
        entries_df = (
            stage_entries_for_headers(valid_df, load_headers)
            .groupBy(*_RANKED_ENTRIES_SCHEMA)
            .agg(*aggregate_each("min", "ingested_at"))
        )
        seen_df = self.table.read_weeks(load_headers.totals["weeks"])
        self.table.write(
            entries_df.join(seen_df, list(_RANKED_ENTRIES_SCHEMA), "left_anti"), version
        )


def merge_sessions(
    sessions_df: DataFrame, gap_hours: int = SESSION_GAP_HOURS
) -> DataFrame:
    """Merge sessions of the same chart and track that overlap or are at most ``gap_hours`` apart."""
    window_spec = f"{TRACK_WINDOW} ORDER BY started_at"
    max_previous_end = f"max(last_seen_at) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        partition_by_timeline(sessions_df)
        .withColumns(
            expr_map(
                follows_gap=f"started_at > {max_previous_end} + INTERVAL {gap_hours} HOURS"
            )
        )
        .withColumns(expr_map(session=f"count_if(follows_gap) OVER ({window_spec})"))
        .groupBy(*CHART_TRACK_KEY, "session")
        .agg(
            *aggregate_each("min", "started_at", "best_rank"),
            *aggregate_each("max", "last_seen_at"),
            *aggregate_each("sum", "placement_count"),
        )
        .select(*SESSIONS_SCHEMA)
    )


class TrackSessions(MergedTable):
    """Sessions per chart and track, split by inactivity gap. A late placement may merge two sessions into one."""

    source_columns = RANK_COLUMNS

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = TailTable(
            self.journal, "track_sessions", SESSIONS_SCHEMA, "last_seen_at"
        )
        self._seen = _DeduplicationState(
            self, "seen_placements", {"is_first_copy": "boolean"}
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, raw_df: DataFrame, version: str) -> None:
        candidates_df = filter_placement_candidates(raw_df)
        headers = checkpoint_with_stats(
            get_feed_headers(candidates_df), weeks=distinct_weeks_sql("feed_updated_at")
        )
        placements_df = deduplicate_entries(
            stage_entries_for_headers(candidates_df, headers).select(
                *_RANKED_ENTRIES_SCHEMA
            )
        )
        seen_df = (
            self._seen.read_weeks(headers.totals["weeks"])
            .where("is_first_copy")
            .select(*PLACEMENT_KEY, "is_first_copy")
        )
        joined_df = placements_df.join(seen_df, list(PLACEMENT_KEY), "left")
        self._seen.write(
            joined_df.withColumns(expr_map(is_first_copy="is_first_copy IS NULL")),
            version,
        )

        # A duplicate placement can improve best_rank but doesn't add to placement_count.
        session_columns = expr_map(
            started_at="feed_updated_at",
            last_seen_at="feed_updated_at",
            placement_count="bigint(is_first_copy)",
            best_rank="chart_rank",
        )
        new_sessions_df = (
            self._seen.read_versions([version])
            .withColumns(session_columns)
            .select(*SESSIONS_SCHEMA)
        )
        cutoff_exprs = aliased_exprs(
            cut_at=f"min(feed_updated_at) - INTERVAL {SESSION_GAP_HOURS} HOURS"
        )
        tails = Tails(headers.rows.groupBy(*CHART_KEY).agg(*cutoff_exprs))
        sessions_df = merge_sessions(
            new_sessions_df.union(self.table.read_tails(tails))
        )
        self.table.replace_tails(tails, sessions_df, version)
