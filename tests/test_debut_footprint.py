"""Tests that parallelism scales with row count when building and clustering debut trajectories."""

import pytest
from pyspark.sql.functions import expr

from chartledger.models.placements import placements_of
from chartledger.operators import joins, kmeans, sizing
from chartledger.predictions.debuts import debut_trajectories
from chartledger.predictions.queries import cluster_debut_trajectories
from chartledger.session import clone_session
from tests.builders import make_dataframe, largest_task_share, march_time, make_snapshot


def test_debut_trajectory_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 60)
    tracks_by_day = {day: "BCDE" if day > 1 else "A" for day in range(1, 9)}
    snapshots = (
        make_snapshot(march_time(day), tracks_by_day[day], country=f"c{i}")
        for i in range(60)
        for day in tracks_by_day
    )
    trajectories_df = debut_trajectories(
        placements_of(
            make_dataframe(spark, [row for snapshot in snapshots for row in snapshot])
        )
    )
    assert largest_task_share(trajectories_df) < 0.1
    expected = [[rank / 4] * 7 for rank in range(1, 5) for _ in range(60)]
    assert sorted(row.trajectory for row in trajectories_df.collect()) == expected


@pytest.mark.parametrize("hot_rows", [0, 600])
def test_lookup_join_parallelism_scales_with_table_size(
    spark, monkeypatch, capsys, hot_rows
):
    session = clone_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 100)
    monkeypatch.setattr(joins, "_HASH_TABLE_BYTES", 640)
    lookup_df = session.range(600).selectExpr(
        "nullif(id, 0) AS key", "id AS value", f"IF(id = 599, {hot_rows}, 0) + 1 AS n"
    )
    input_df = session.range(600 + hot_rows, numPartitions=30).selectExpr(
        "id", "nullif(least(id, 599), 0) AS key"
    )
    joined_df = joins.look_up(
        input_df, sizing.checkpoint_with_stats(lookup_df), ["key"], "n"
    )
    assert joined_df.columns == ["id", "key", "value", "n"]
    assert sorted((row.id, row.value) for row in joined_df.collect()) == [
        (n, min(n, 599)) for n in range(600 + hot_rows)
    ]
    assert largest_task_share(joined_df) < 0.1
    joined_df.explain()
    assert "Sort" not in capsys.readouterr().out


def test_kmeans_point_aggregation_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_ROWS", 60)
    captured_dfs = []
    original_measured = kmeans.measured
    monkeypatch.setattr(
        kmeans,
        "measured",
        lambda df, **metrics: captured_dfs.append(df)
        or original_measured(df, **metrics),
    )
    points_df = spark.range(1_800).selectExpr(
        "id", "array(IF(id < 900, id / 900, 10D)) AS point"
    )
    cluster_col = kmeans.kmeans(points_df, "point", 1, 2, expr("int(point[0] > 5)"))
    assert points_df.where(cluster_col != expr("id DIV 900")).isEmpty()
    assert sorted(row.weight for row in captured_dfs[0].collect()) == [1] * 900 + [900]
    assert largest_task_share(captured_dfs[0]) < 0.1
