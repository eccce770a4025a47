"""Alerts for charts blocked by the quality gate: which load caused the failure, and what the dashboard has missed since.

The raw table is append-only, so a failure never clears. The first failing load is therefore the earliest
one that contains an invalid row or a duplicate track, and it can be found without replaying history.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from chartledger.functions.columns import all_not_null, expr_map, aliased_exprs
from chartledger.keys import CHART_KEY, PLACEMENT_KEY, SNAPSHOT_KEY
from chartledger.models.snapshots import CHART_WINDOW
from chartledger.models.staging import LOAD_TEXT_COLUMNS, parse_headers, stage_entries
from chartledger.operators.joins import null_safe_join
from chartledger.operators.sizing import broadcast_if_small, checkpoint_with_stats
from chartledger.quality.gate import repeated_entries
from chartledger.quality.suite import MODEL_CHECKS


def _first_duplicates(staged: DataFrame) -> DataFrame:
    """Return when each chart first ingested a duplicate track within a snapshot. Null ingestion times fail an earlier check."""
    entries = staged.where(all_not_null("ingested_at"))
    duplicate_keys = broadcast_if_small(
        repeated_entries(entries, first_at="min(ingested_at)")
    )
    counts_by_load = (
        entries.join(duplicate_keys, list(PLACEMENT_KEY))
        .groupBy(*PLACEMENT_KEY, "first_at", "ingested_at")
        .count()
    )
    duplicates = counts_by_load.where("ingested_at > first_at OR count > 1")
    return duplicates.groupBy(*CHART_KEY).agg(
        *aliased_exprs(repeated_at="min(ingested_at)")
    )


def build_failure_alerts(raw: DataFrame) -> DataFrame:
    """Return one alert per failing chart. Loads are ordered by ingestion time, with unparseable times first.

    ``failed_at``, ``source_file`` and ``first_failed_model`` describe the first load that failed the quality gate.
    ``last_good_feed_at`` is the latest snapshot ingested before that load, and ``withheld_snapshot_count`` counts
    the snapshots first ingested in that load or later.
    """
    is_incomplete = (
        "bool_or(track_id IS NULL OR track_name IS NULL OR artist_name IS NULL)"
    )
    load_aggs = aliased_exprs(
        header_rows="count(*)",
        least_file="min(source_file)",
        is_incomplete=is_incomplete,
    )
    loads = checkpoint_with_stats(
        parse_headers(raw.groupBy(*LOAD_TEXT_COLUMNS).agg(*load_aggs))
    )
    first_duplicates = _first_duplicates(
        stage_entries(raw, loads.where("NOT is_unreadable"))
    )

    failed_step_sql = """CASE
        WHEN is_incomplete OR is_unreadable OR country IS NULL OR ingested_at IS NULL THEN 0
        WHEN feed_updated_at IS NULL THEN 1
        WHEN ingested_at = repeated_at THEN 2
    END"""
    first_failure_sql = f"min(IF(step IS NULL, NULL, struct(ingested_at AS failed_at, step))) OVER ({CHART_WINDOW})"
    snapshots = (
        null_safe_join(loads.rows, first_duplicates, CHART_KEY, "left")
        .withColumns(expr_map(step=failed_step_sql))
        .withColumns(expr_map(breaking=first_failure_sql))
        .where("breaking IS NOT NULL")
        .groupBy(*SNAPSHOT_KEY, "breaking")
        .agg(
            *aliased_exprs(
                was_good="count_if(ingested_at < breaking.failed_at) > 0",
                file="min(IF(ingested_at <=> breaking.failed_at, least_file, NULL))",
            )
        )
    )
    failed_model = lit([checks.model for checks in MODEL_CHECKS])[col("breaking.step")]
    return (
        snapshots.groupBy(*CHART_KEY, "breaking")
        .agg(
            *aliased_exprs(failed_at="breaking.failed_at", source_file="min(file)"),
            failed_model.alias("first_failed_model"),
            *aliased_exprs(
                last_good_feed_at="max(IF(was_good, feed_updated_at, NULL))",
                withheld_snapshot_count="count(IF(was_good, NULL, feed_updated_at))",
            ),
        )
        .drop("breaking")
    )
