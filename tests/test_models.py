"""Tests for the six models, using datasets small enough to verify by hand."""

from datetime import datetime
from random import Random

import pytest

from chartledger.models import dashboard
from chartledger.models.history import track_history
from chartledger.models.queries import stage_chart_entries
from chartledger.sources.scratch import materialize_to_parquet
from tests.builders import make_dataframe, march_time, make_snapshot, values

# The second snapshot falls on the day daylight saving time starts, and the third late on the same local date.
TRACKS_BY_SNAPSHOT = {
    datetime(2024, 3, 9, 12): "ABC",
    datetime(2024, 3, 10, 12): "BAD",
    datetime(2024, 3, 11, 3): "BCA",
    datetime(2024, 3, 12, 12): "CBE",
}
TRACKS = {
    "A": ("Ann", "Pop", "2024-03-01"),
    "B": ("Bo", "Country", "2020-01-01"),
    "C": ("Ann", "Pop", None),
    "D": ("Di", None, "2024-03-15"),
    "E": ("Bo", "Rap", "2023-03-13"),
}


@pytest.fixture(scope="module")
def fact(spark):
    rows = [
        row
        for snapshot_time, tracks in TRACKS_BY_SNAPSHOT.items()
        for row in make_snapshot(snapshot_time, tracks)
    ]
    metadata_columns = ("artist_name", "primary_genre", "release_date")
    raw_df = make_dataframe(
        spark,
        [row | dict(zip(metadata_columns, TRACKS[row["track_id"]])) for row in rows],
    )
    return materialize_to_parquet(track_history(raw_df), "fact")


def test_track_history_produces_expected_events(fact):
    movement_columns = (
        "chart_rank",
        "previous_chart_rank",
        "rank_change",
        "movement_status",
    )
    to_date_columns = (
        "days_since_release",
        "best_rank_to_date",
        "chart_appearances_to_date",
    )
    assert values(
        fact, "snapshot_number", "track_id", *movement_columns, *to_date_columns
    ) == [
        (1, "A", 1, None, None, "baseline", 8, 1, 1),
        (1, "B", 2, None, None, "baseline", 1529, 2, 1),
        (1, "C", 3, None, None, "baseline", None, 3, 1),
        (2, "A", 2, 1, -1, "moved_down", 9, 1, 2),
        (2, "B", 1, 2, 1, "moved_up", 1530, 1, 2),
        (2, "C", None, 3, None, "dropped", None, 3, 1),
        (2, "D", 3, None, None, "first_observed", None, 3, 1),
        (3, "A", 3, 2, -1, "moved_down", 9, 1, 3),
        (3, "B", 1, 1, 0, "unchanged", 1530, 1, 3),
        (3, "C", 2, None, None, "re_entry", None, 2, 2),
        (3, "D", None, 3, None, "dropped", None, 3, 1),
        (4, "A", None, 3, None, "dropped", 11, 1, 3),
        (4, "B", 2, 1, -1, "moved_down", 1532, 1, 4),
        (4, "C", 1, 2, 1, "moved_up", None, 1, 3),
        (4, "E", 3, None, None, "first_observed", 365, 3, 1),
    ]


@pytest.mark.parametrize(
    "selector, numbers",
    [("Mar 10, 2024", {2, 3}), ("Latest", {4}), ("Mar 12, 2024", set())],
)
def test_latest_snapshot_matches_only_latest_selector(fact, selector, numbers):
    assert (
        set(values(dashboard.explore_snapshot(fact, selector), "snapshot_number"))
        == numbers
    )


def test_duplicates_in_consecutive_snapshots_fan_out(spark):
    fact_df = track_history(
        make_dataframe(
            spark,
            make_snapshot(march_time(1), "AA")
            + make_snapshot(march_time(2), "AA")
            + make_snapshot(march_time(3), "B"),
        )
    )
    assert values(
        fact_df.where("snapshot_number > 1"),
        "track_id",
        "chart_rank",
        "previous_chart_rank",
    ) == [
        *[
            ("A", rank, previous_rank)
            for rank in (None, 1, 2)
            for previous_rank in (1, 2)
        ],
        ("B", 1, None),
    ]


def test_snapshot_numbering_counts_snapshots_with_null_timestamp_or_tracks(spark):
    rows = make_snapshot(march_time(9), "A", feed_updated=None) + make_snapshot(
        march_time(1), "A"
    )
    fact_df = track_history(
        make_dataframe(
            spark,
            rows
            + make_snapshot(march_time(2), [None])
            + make_snapshot(march_time(3), [None]),
        )
    )
    assert values(
        fact_df, "snapshot_number", "movement_status", "is_latest_snapshot"
    ) == [
        (2, "first_observed", False),
        (3, "dropped", True),
    ]


def test_staging_registers_view_and_separates_malformed_rows(
    spark, messy_raw, messy_dir
):
    staged_df = stage_chart_entries(spark, messy_dir)
    assert spark.table("stage_chart_entries").dtypes == [
        *staged_df.dtypes,
        ("built_at", "timestamp_ntz"),
    ]
    assert (
        0
        < spark.table("unreadable_entries").count()
        == messy_raw.count() - staged_df.count()
    )
