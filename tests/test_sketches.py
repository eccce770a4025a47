"""Test that error bounds hold when cardinality far exceeds sketch capacity."""

import pytest

from chartledger.functions.columns import aliased_exprs
from chartledger.sketches.estimates import (
    find_frequent_artists,
    estimate_reach,
    weekly_reach_sketches,
)
from tests.builders import values

ROWS = 200_000


@pytest.fixture
def entries(spark):
    """Build two weeks of entries where one artist has 1% of the rows, one has 0.4%, and the rest have one row each."""
    return spark.range(ROWS).select(
        *aliased_exprs(
            chart_type="'songs'",
            feed_updated_at="TIMESTAMP_NTZ'2026-03-03' + make_dt_interval(int(id % 2) * 7)",
            track_id="string(id % 50000)",
            artist_id="CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END",
        )
    )


def test_only_frequent_artist_is_reported(entries):
    ((artist, estimate, total),) = values(
        find_frequent_artists(entries), "artist_id", "estimated_count", "total_count"
    )
    assert (artist, total) == ("frequent", ROWS)
    assert estimate == pytest.approx(0.01 * ROWS, abs=0.002 * ROWS)


def test_sketches_of_overlapping_batches_merge_without_double_counting(entries):
    sketches_df = weekly_reach_sketches(entries).union(
        weekly_reach_sketches(entries.where("track_id LIKE '1%'"))
    )
    assert values(estimate_reach(sketches_df), "track_count") == pytest.approx(
        [25_000, 25_000, 50_000], rel=0.03
    )
