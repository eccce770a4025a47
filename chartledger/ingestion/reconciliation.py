"""Reconcile entry files against the raw table's rows for the same day.

The ingestion guard loads one file per chart and day and skips the rest without comparing their contents.
Reconciliation distinguishes a harmless rerun from a skipped file that contained different data.
"""

from pyspark.sql import DataFrame

from chartledger.functions.columns import (
    all_not_null,
    expr_map,
    aggregate_each,
    aliased_exprs,
)
from chartledger.functions.times import ingestion_date
from chartledger.ingestion.guard import CHART_DAY, DAY_SPAN, loaded_around
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.models.staging import with_feed_time
from chartledger.operators.parsing import with_column_evaluated_once
from chartledger.operators.sizing import checkpoint_with_stats


def reconcile_files(audit: DataFrame, lines: DataFrame, raw: DataFrame) -> DataFrame:
    """Compare the files' ``entry_lines`` with the raw table, returning one row per loaded or skipped file in ``audit``.

    Counts the tracks whose best rank matches the stored rows for that chart and day, whose rank differs,
    or that appear on one side only. ``snapshot_lost`` flags files whose feed time is missing from the table.
    """
    files = checkpoint_with_stats(
        with_feed_time(audit.where("status != 'rejected'")), **DAY_SPAN
    )
    is_ranked = all_not_null("track_id", "rank")
    candidate_rows = loaded_around(raw, **files.totals).where(is_ranked)
    stored_ranks = with_column_evaluated_once(
        candidate_rows, "snapshot_date", ingestion_date("ingested_at")
    )
    stored_ranks = stored_ranks.groupBy(*CHART_DAY, "track_id").agg(
        *aliased_exprs(stored_rank="min(rank)")
    )
    match_counts = (
        lines.where(is_ranked)
        .groupBy("file_name", "track_id")
        .agg(*aggregate_each("min", "rank"))
        .join(files.join_side, "file_name")
        .join(stored_ranks, [*CHART_DAY, "track_id"], "left")
        .groupBy("file_name")
        .agg(
            *aliased_exprs(
                same_count="count_if(rank = stored_rank)",
                shared="count(stored_rank)",
                in_file="count(*)",
            )
        )
    )
    stored_counts = stored_ranks.groupBy(*CHART_DAY).agg(
        *aliased_exprs(in_table="count(stored_rank)")
    )
    snapshots = (
        with_feed_time(raw.select(*CHART_KEY, "feed_updated").distinct())
        .groupBy(*SNAPSHOT_KEY)
        .count()
    )

    diff_cols = expr_map(
        moved_count="shared - same_count",
        file_only_count="in_file - shared",
        table_only_count="in_table - shared",
        snapshot_lost="feed_updated_at IS NOT NULL AND count IS NULL",
    )
    return (
        files.rows.join(match_counts, "file_name", "left")
        .join(stored_counts, CHART_DAY, "left")
        .join(snapshots, list(SNAPSHOT_KEY), "left")
        .fillna(0, ["same_count", "shared", "in_file", "in_table"])
        .withColumns(diff_cols)
        .select("file_name", "status", *CHART_DAY, "same_count", *diff_cols)
    )
