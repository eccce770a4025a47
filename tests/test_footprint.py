"""Tests that jobs keep disk usage, driver memory and per-task data volume bounded."""

import re
import time
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import expr
from chartledger.catalog import all_queries
from chartledger.models.history import live_rank_history, track_history
from chartledger.models.placements import placements_of
from chartledger.operators import sizing
from chartledger.predictions.debuts import debut_trajectories
from chartledger.quality.checks import Expectations, find_duplicate_keys
from chartledger.session import shuffles_released
from chartledger.sources.inputs import read_raw_entries
from chartledger.streaming.running import replay
from tests.builders import (
    largest_task_share,
    march_time,
    make_snapshot,
    values,
    write_data_folder,
)

QUERIES = all_queries()


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, -1])
def test_recommendation_slots_are_never_broadcast(
    spark, messy_dir, capsys, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    QUERIES["recommend_next_entries"](spark, messy_dir).explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[bucket#\w+, place#", plan)
    assert not re.search(r"BroadcastHashJoin .*place#.*BuildLeft", plan)


def test_rank_history_count_shuffles_track_names_only_for_deduplication(
    messy_raw, capsys
):
    live_rank_history(messy_raw).groupBy("country").count().explain("formatted")
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(Input.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert sum("track_name" in columns for columns in shuffle_inputs) == 1


def test_shuffle_cleanup_deletes_files_and_restores_config(spark, tmp_path):
    local_dirs = list(
        spark.sparkContext._jsc.sc().env().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    with shuffles_released(spark):
        spark.range(1_000).repartition(3).write.parquet(str(tmp_path / "inside"))
    deadline = time.monotonic() + 20
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files

    outside_context_df = spark.range(1_000).repartition(3)
    assert (
        len(outside_context_df.collect()) == 1_000
        and list_shuffle_files() - existing_files
    )


@pytest.mark.parametrize(
    "arrival, expected",
    [("id % 3", [[0, 3], [1, 4], [2, 5]]), ("0", [[0, 1, 2, 3, 4, 5]])],
)
def test_replay_delivers_all_rows_without_partitioned_write(
    spark, tmp_path, monkeypatch, arrival, expected
):
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("A partitioned write sorts its rows"),
    )
    batches = []

    def start_query(stream_df):
        writer = stream_df.writeStream.option(
            "checkpointLocation", str(tmp_path)
        ).trigger(availableNow=True)
        return writer.foreachBatch(
            lambda batch_df, _: batches.append(values(batch_df, "id"))
        ).start()

    replay(spark.range(6), expr(arrival), ["id"], start_query)
    assert batches == expected


@pytest.fixture
def many_tasks_dir(tmp_path, monkeypatch) -> str:
    """Create a data directory with 1,800 raw rows and lower ``TASK_ROWS`` so they require 30 tasks."""
    monkeypatch.setattr(sizing, "TASK_ROWS", 60)
    tracks_by_day = {1: "ABC", 2: "BCD", 10: "DAB"}
    snapshots = (
        make_snapshot(march_time(day), tracks_by_day[day], country=f"c{i}")
        for i in range(200)
        for day in tracks_by_day
    )
    return write_data_folder(
        tmp_path, [row for snapshot in snapshots for row in snapshot]
    )


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, -1])
@pytest.mark.parametrize("model", [placements_of, track_history])
def test_timeline_parallelism_scales_with_row_count(
    spark, many_tasks_dir, monkeypatch, model, broadcast_bytes
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    assert largest_task_share(model(read_raw_entries(spark, many_tasks_dir))) < 0.1


def _min_shuffle_partitions(df, capsys, column: str) -> int:
    """Return the minimum partition count among the plan's shuffles that include ``column``."""
    df.explain("formatted")
    shuffle_pattern = (
        rf"\) Exchange\nInput .*\b{column}#.*\nArguments: \w+\(.*, (\d+)\), [A-Z_]+"
    )
    return min(map(int, re.findall(shuffle_pattern, capsys.readouterr().out)))


def test_artist_concentration_parallelism_scales_with_row_count(
    spark, many_tasks_dir, capsys
):
    assert (
        _min_shuffle_partitions(
            QUERIES["artist_concentration"](spark, many_tasks_dir), capsys, "artist_id"
        )
        >= 30
    )


def test_duplicate_key_check_parallelism_scales_with_row_count(
    spark, many_tasks_dir, capsys
):
    models = {"placed": placements_of(read_raw_entries(spark, many_tasks_dir))}
    duplicates_df = find_duplicate_keys(
        models, [Expectations("placed", unique_in_chart=("track_id",))]
    )
    assert _min_shuffle_partitions(duplicates_df, capsys, "key_value") >= 30
    assert values(
        duplicates_df.where("country = 'c7'"), "key_value", "row_count"
    ) == list(zip("ABCD", (2, 3, 2, 2)))


def test_expected_chart_life_parallelism_scales_with_row_count(
    spark, many_tasks_dir, capsys
):
    assert (
        _min_shuffle_partitions(
            QUERIES["expected_chart_life"](spark, many_tasks_dir), capsys, "chart_rank"
        )
        >= 30
    )


def test_biggest_movers_parallelism_scales_with_snapshot_count(
    spark, many_tasks_dir, capsys
):
    assert (
        _min_shuffle_partitions(
            QUERIES["biggest_movers"](spark, many_tasks_dir), capsys, "direction"
        )
        >= 30
    )


TIMELINE_QUERIES = (
    "placement_movements",
    "re_entry_gaps",
    "track_chart_careers",
    "rolling_track_momentum",
    "rank_band_transitions",
    "approx_rank_change_quantiles",
    "debut_cohort_retention",
    "snapshot_selectors",
    "trends_over_time",
    "biggest_movers",
    "climbing_streaks",
    "chart_run_survival",
    "chart_runs",
)


@pytest.mark.parametrize("name", TIMELINE_QUERIES)
def test_timeline_query_sort_parallelism_scales_with_row_count(
    spark, many_tasks_dir, capsys, name
):
    assert (
        _min_shuffle_partitions(QUERIES[name](spark, many_tasks_dir), capsys, "shard")
        >= 30
    )


def test_debut_trajectory_write_parallelism_scales_with_row_count(
    spark, many_tasks_dir
):
    assert (
        len(
            debut_trajectories(
                placements_of(read_raw_entries(spark, many_tasks_dir))
            ).inputFiles()
        )
        > 20
    )
