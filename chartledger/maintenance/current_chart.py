"""Maintain a materialized table of each chart's latest snapshot."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.columns import expr_map
from chartledger.keys import CHART_TRACK_KEY, SNAPSHOT_KEY
from chartledger.maintenance.merging import RANK_COLUMNS, MergedTable
from chartledger.models.placements import (
    deduplicate_entries,
    filter_placement_candidates,
)
from chartledger.models.snapshots import CHART_WINDOW
from chartledger.models.staging import stage_entries_for_headers, get_feed_headers
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.schemas import Schema
from chartledger.sources.tables import OverwriteTable

CURRENT_CHART_SCHEMA: Schema = {
    "country": "string",
    "chart_type": "string",
    "track_id": "string",
    "feed_updated_at": "timestamp_ntz",
    "chart_rank": "bigint",
    "track_name": "string",
    "artist_name": "string",
}


class CurrentChart(MergedTable):
    """The latest snapshot of each chart.

    A newer snapshot replaces the chart's rows, additional rows for the current snapshot are merged in, and older
    snapshots are ignored. The table holds only about one day of entries, so each batch overwrites it in full.
    """

    source_columns = (*RANK_COLUMNS, "track_name", "artist_name")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = OverwriteTable(self.journal, "current_chart", CURRENT_CHART_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read()

    def _absorb(self, raw: DataFrame, version: str) -> None:
        candidates = filter_placement_candidates(raw)
        existing_entries = self.read()
        snapshots = get_feed_headers(candidates).unionByName(
            existing_entries.select(*SNAPSHOT_KEY).distinct(), allowMissingColumns=True
        )
        latest_flag = expr_map(
            is_latest=f"feed_updated_at = max(feed_updated_at) OVER ({CHART_WINDOW})"
        )
        latest_snapshots = checkpoint_with_stats(
            snapshots.withColumns(latest_flag).where("is_latest")
        )
        incoming_entries = stage_entries_for_headers(
            candidates, latest_snapshots.where("header_rows > 0")
        ).select(*CURRENT_CHART_SCHEMA)
        retained_entries = existing_entries.join(
            latest_snapshots.join_side, list(SNAPSHOT_KEY), "left_semi"
        )
        self.table.write(
            deduplicate_entries(incoming_entries.unionByName(retained_entries)), version
        )


def compute_rank_changes(old_chart: DataFrame, new_chart: DataFrame) -> DataFrame:
    """Classify the merge action for each chart and track as ``insert``, ``update``, ``delete`` or ``keep``."""
    action_sql = """CASE
        WHEN old_rank IS NULL THEN 'insert'
        WHEN new_rank IS NULL THEN 'delete'
        WHEN old_rank != new_rank THEN 'update'
        ELSE 'keep'
    END"""
    old_ranks = old_chart.selectExpr(*CHART_TRACK_KEY, "chart_rank AS old_rank")
    new_ranks = new_chart.selectExpr(*CHART_TRACK_KEY, "chart_rank AS new_rank")
    return old_ranks.join(new_ranks, list(CHART_TRACK_KEY), "full").withColumns(
        expr_map(action=action_sql)
    )
