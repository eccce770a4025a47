"""Test that code paths for large or skewed data give the same results and that query plans have the expected shape."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from chartledger.catalog import all_queries
from chartledger.functions.columns import expr_map
from chartledger.models import history, timeline
from chartledger.models.placements import placement_calendar, placements_of
from chartledger.operators import joins, ranking, repeats, set_similarity, sizing
from chartledger.predictions import chart_life
from chartledger.session import clone_session
from chartledger.sources.schemas import RAW_ENTRIES_SCHEMA, empty_dataframe
from tests.builders import (
    make_dataframe,
    largest_task_share,
    march_time,
    make_snapshot,
    values,
)

QUERIES = all_queries()

# Thresholds low enough that some or all of the small test dataset exceeds them.
LOWERED_LIMITS = (
    (sizing, "BROADCAST_BYTES", -1),
    (history, "WINDOW_TRACK_ROWS", 12),
    (timeline, "CROWDED_TRACK_ROWS", 12),
    (timeline, "SHARD_ROWS", 50),
    (ranking, "ONE_TASK_ROWS", 5),
    (repeats, "CHUNK_ROWS", 2),
    (joins, "LANE_ROWS", 2),
    (set_similarity, "PIECE_ELEMENTS", 4),
    (chart_life, "ONE_TASK_CHART_ROWS", 200),
)


@pytest.fixture(scope="module")
def results_as_if_large(spark, messy_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        for limit in LOWERED_LIMITS:
            patch.setattr(*limit)
        futures = [
            pool.submit(
                lambda query_name: QUERIES[query_name](session, messy_dir).toArrow(),
                name,
            )
            for name in QUERIES
        ]
    return dict(zip(QUERIES, futures))


def _make_skewed_entries(spark, hot_row_count: int, day: str, track: str, place: str):
    """Build raw entries with a third of the rows in one chart, defined by SQL expressions over ``id``."""
    hot_chart_df = spark.range(hot_row_count).selectExpr(
        "'us'", day, f"string({track})", place
    )
    other_charts_df = spark.range(2 * hot_row_count).selectExpr(
        "string(id DIV 450)", "id % 9", "uuid()", "id DIV 9 % 50"
    )
    column_exprs = expr_map(
        chart_type="'songs'",
        feed_updated="concat('Mon, ', day + 1, ' Mar 2026 05:00:00 +0000')",
        rank="place + 1",
    )
    entries_df = (
        hot_chart_df.union(other_charts_df)
        .toDF("country", "day", "track_id", "place")
        .withColumns(column_exprs)
        .drop("day", "place")
    )
    return entries_df.unionByName(
        empty_dataframe(spark, RAW_ENTRIES_SCHEMA), allowMissingColumns=True
    )


@pytest.mark.parametrize(
    "shape",
    [("id % 9", "id DIV 9", "id DIV 9"), ("0", "0", "0")],
    ids=["deep list", "copies"],
)
def test_skewed_chart_is_distributed_across_tasks(spark, shape):
    raw_df = _make_skewed_entries(spark, 90_000, *shape)
    assert largest_task_share(history.track_history(raw_df)) < 0.25
    assert largest_task_share(placements_of(raw_df)) < 0.25


def test_events_for_track_at_every_rank_are_distributed_across_tasks(spark):
    raw_df = _make_skewed_entries(
        spark, 7_000, day="id % 28", track="0", place="id DIV 28"
    )
    assert (
        largest_task_share(history.track_history(raw_df).select("rank_change")) < 0.25
    )


def test_moderate_duplicates_are_aggregated_and_events_distributed_across_tasks(spark):
    unique_df = make_dataframe(
        spark, make_snapshot(march_time(1), "AB") + make_snapshot(march_time(2), "AB")
    )
    raw_df = unique_df.selectExpr(
        "*", "explode(sequence(1, IF(track_id = 'A', 1500, 10))) AS copy"
    ).drop("copy")
    aggregated_rows = history.track_history(raw_df, folded=True).collect()
    assert (
        len(aggregated_rows) <= 22
        and sum(row.copies for row in aggregated_rows) == 1500 + 1500**2 + 10 + 10**2
    )
    assert (
        largest_task_share(history.track_history(raw_df).select("rank_change")) < 0.25
    )


def test_shard_count_increases_when_every_track_is_duplicated(spark, monkeypatch):
    monkeypatch.setattr(timeline, "SHARD_ROWS", 50_000)
    raw_df = _make_skewed_entries(
        spark, 40_000, day="id % 2", track="id DIV 40", place="0"
    )
    base_plan = timeline.plan_shards(placement_calendar(raw_df))
    adjusted_plan = timeline.add_shards_for_duplicates(
        base_plan, timeline.estimate_duplicates(raw_df, history.WINDOW_TRACK_ROWS)
    )
    shards_before, shards_after = (
        plan.rows.where("country = 'us'").first().shard_count
        for plan in (base_plan, adjusted_plan)
    )
    assert 8 <= shards_after - shards_before <= 30


def _explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "name", ["rank_history", "placement_movements", "chart_runs", "track_chart_careers"]
)
def test_entries_are_shuffled_and_sorted_once(spark, messy_dir, capsys, name):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        _explain_plan(QUERIES[name](spark, messy_dir), capsys),
        re.MULTILINE,
    )
    assert (plan_nodes.count("Exchange"), plan_nodes.count("Sort")) == (1, 1)


@pytest.mark.parametrize("name", ["rank_history", "chart_runs"])
def test_entries_are_shuffled_once_when_headers_are_not_broadcast(
    spark, messy_dir, capsys, monkeypatch, name
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 10_000)
    session = clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        _explain_plan(QUERIES[name](session, messy_dir), capsys),
        re.MULTILINE,
    )
    assert (plan_nodes.count("Exchange"), plan_nodes.count("Union")) == (1, 1)


def test_query_uses_column_pruning_and_predicate_pushdown(spark, messy_dir, capsys):
    plan = _explain_plan(QUERIES["global_daily_chart"](spark, messy_dir), capsys)
    assert (
        "struct<feed_updated:string,country:string,chart_type:string,rank:bigint,track_id:string>"
        in plan
    )
    assert "LessThanOrEqual(rank,50)" in plan
