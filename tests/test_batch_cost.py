"""Tests that the cost of a daily incremental load is roughly independent of history size."""

import uuid
from datetime import timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from chartledger.operators.concurrency import run_concurrently
from chartledger.sources.schemas import RAW_ENTRIES_SCHEMA
from chartledger.streaming.entries import TrackSessions
from chartledger.streaming.history import RankMovements
from tests.builders import make_arrow_table, march_time, make_snapshot

TRACKS = [str(track_id) for track_id in range(400)]


def _rows_read(spark, action) -> int:
    """Run the action and return the number of rows its Spark jobs read from storage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


def _rows_read_by_daily_refresh(spark, folder, kind, days: int) -> int:
    (raw_dir := folder / "raw").mkdir(parents=True)

    def write_snapshot(days_ago: int) -> str:
        snapshot = make_arrow_table(
            make_snapshot(march_time(12) - timedelta(days_ago), TRACKS),
            RAW_ENTRIES_SCHEMA,
        )
        pq.write_table(snapshot, path := f"{raw_dir}/{days_ago}.parquet")
        return path

    table = kind(spark, str(folder / "table"))
    history_df = spark.read.parquet(*map(write_snapshot, range(1, days + 1)))
    batch_df = spark.read.parquet(write_snapshot(0))
    if kind in (RankMovements, TrackSessions):
        table.merge(history_df)
        return _rows_read(spark, lambda: table.merge(batch_df))
    table.refresh(history_df)
    return _rows_read(
        spark, lambda: table.refresh(spark.read.parquet(str(raw_dir)), batch_df)
    )


@pytest.mark.parametrize("kind", [RankMovements, TrackSessions])
def test_daily_refresh_reads_similar_row_count_with_10x_history(spark, tmp_path, kind):
    trials = [
        partial(_rows_read_by_daily_refresh, spark, tmp_path / str(days), kind, days)
        for days in (8, 80)
    ]
    short_history_reads, long_history_reads = run_concurrently(spark, *trials)
    assert (
        len(TRACKS)
        < short_history_reads
        <= long_history_reads
        < 1.25 * short_history_reads
    )
