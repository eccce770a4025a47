"""Entry points for running maintenance jobs against a data directory.

The raw table is split by ingestion time into an initial load and subsequent batches.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from chartledger.maintenance.backfill import (
    compute_backfill_changes,
    find_late_arrivals,
)
from chartledger.maintenance.compaction import DailyRawEntries
from chartledger.maintenance.current_chart import CurrentChart, compute_rank_changes
from chartledger.maintenance.track_catalog import TrackCatalog
from chartledger.sources.inputs import read_raw_entries
from chartledger.sources.scratch import new_scratch_folder

# Default start times (UTC) of the batches that follow the initial load.
BATCH_STARTS = (datetime(2026, 3, 9), datetime(2026, 3, 13))


def late_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that arrived after a newer snapshot of the same chart and require a backfill."""
    return find_late_arrivals(read_raw_entries(spark, data_dir))


def backfill_movement_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements that change when late-arriving snapshots are backfilled."""
    return compute_backfill_changes(read_raw_entries(spark, data_dir))


def compact_raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table partitioned by reporting day and return the size of each written partition."""
    daily_table = DailyRawEntries(spark, new_scratch_folder(spark, "raw-by-day"))
    daily_table.write(read_raw_entries(spark, data_dir))
    return daily_table.day_sizes()
