"""Test that a chart with many ranks is split into shards small enough for several to fit in one task."""

import pytest

from chartledger.models.history import build_history_calendar
from chartledger.models.placements import placement_calendar
from chartledger.models.staging import get_valid_load_headers
from chartledger.models.timeline import stage_sharded_entries, plan_shards
from chartledger.operators import sizing
from tests.builders import make_dataframe, march_time, make_snapshot


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, -1])
@pytest.mark.parametrize(
    "calendar_of",
    [
        placement_calendar,
        lambda raw_df: build_history_calendar(get_valid_load_headers(raw_df)),
    ],
    ids=["placements", "history"],
)
def test_large_chart_shards_stay_below_half_of_task_row_limit(
    spark, monkeypatch, calendar_of, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sizing, "TASK_ROWS", 200)
    entry_count = 3_200 * spark.sparkContext.defaultParallelism
    header_df = make_dataframe(spark, make_snapshot(march_time(1), "A")).drop(
        "rank", "track_id"
    )
    raw_df = header_df.crossJoin(
        spark.range(entry_count).selectExpr("id + 1 AS rank", "string(id) AS track_id")
    )
    shard_sizes_df = (
        stage_sharded_entries(raw_df, plan_shards(calendar_of(raw_df)))
        .groupBy("shard")
        .count()
    )
    shard_sizes = [row["count"] for row in shard_sizes_df.collect()]
    assert sum(shard_sizes) == entry_count and max(shard_sizes) < 100


def test_shard_count_is_capped_for_long_history(spark):
    long_history_df = spark.range(100_000).selectExpr(
        "'us' AS country", "'songs' AS chart_type", "10L AS header_rows"
    )
    large_chart_df = spark.range(10).selectExpr("'de'", "'songs'", "1000000000L")
    shard_counts = dict(
        plan_shards(long_history_df.union(large_chart_df))
        .rows.select("country", "shard_count")
        .distinct()
        .collect()
    )
    assert shard_counts["us"] <= 11
    assert 10**10 / shard_counts["de"] < sizing.TASK_ROWS / 4
