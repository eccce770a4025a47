"""Entry points for running the models and dashboard queries against a data directory.

Each table overwrites the table of the same name under ``root``. Without a root, it is written to a new subdirectory of the shared directory.
"""

from pyspark.sql import DataFrame, SparkSession

from chartledger.models import dashboard
from chartledger.models.graph import define_view
from chartledger.models.history import build_rank_history, track_history
from chartledger.models.placements import (
    PLACEMENT_COLUMNS,
    build_movement_events,
    filter_placement_candidates,
    placements_of,
)
from chartledger.models.snapshots import number_snapshots
from chartledger.models.staging import (
    get_valid_load_headers,
    stage_entries,
    unreadable_entries,
)
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.inputs import read_raw_entries
from chartledger.sources.tables import overwrite_and_register


def stage_chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned and typed entries, and register them as a view that also includes the build time.

    Rows with an unparseable feed time are quarantined in a separate table.
    """
    raw = read_raw_entries(spark, data_dir)
    overwrite_and_register("unreadable_entries", unreadable_entries(raw))
    return define_view("stage_chart_entries", raw).drop("built_at")


def chart_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return a view of each chart's snapshots, numbered and linked to their predecessors."""
    return define_view("chart_snapshots", read_raw_entries(spark, data_dir))


def rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's movement in every snapshot, including drops, and register the matching view."""
    raw = read_raw_entries(spark, data_dir)
    fact, _ = run_concurrently(
        spark, lambda: track_history(raw), lambda: define_view("rank_history", raw)
    )
    return build_rank_history(fact)


def track_chart_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the fact table and read it back."""
    return overwrite_and_register(
        "track_chart_history", track_history(read_raw_entries(spark, data_dir)), root
    )


def snapshot_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates available in the snapshot explorer."""
    return dashboard.list_selector_choices(
        track_history(read_raw_entries(spark, data_dir), folded=True)
    )


def trends_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rank movement metrics for each chart type."""
    return dashboard.compute_daily_trends(
        track_history(read_raw_entries(spark, data_dir), folded=True)
    )


def snapshot_top_five(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five tracks in each snapshot."""
    return dashboard.get_snapshot_top_tracks(read_raw_entries(spark, data_dir))


def chart_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per chart, snapshot and track."""
    raw = read_raw_entries(spark, data_dir)
    return placements_of(
        raw, number_snapshots(get_valid_load_headers(filter_placement_candidates(raw)))
    ).select(*PLACEMENT_COLUMNS)


def placement_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one movement per chart, snapshot and track, even if a feed was loaded more than once."""
    return build_movement_events(placements_of(read_raw_entries(spark, data_dir)))
