"""Cluster chart debuts by their first-week rank trajectory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from chartledger.functions.columns import aliased_exprs
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY
from chartledger.models.placements import DEBUT_SNAPSHOT_NUMBER
from chartledger.operators.joins import look_up
from chartledger.operators.kmeans import kmeans
from chartledger.operators.sizing import checkpoint_with_stats, repartition_by_key
from chartledger.sources.scratch import materialize_to_parquet

TRAJECTORY_LENGTH = 7

_SNAPSHOT_KEY = [*CHART_KEY, "snapshot_number"]


def debut_trajectories(placements: DataFrame) -> DataFrame:
    """Return the ranks of each debut with a full observation window, normalized by each snapshot's maximum rank.

    A track missing from a snapshot gets 1, the same as last place.
    """
    has_full_window = f"{DEBUT_SNAPSHOT_NUMBER} BETWEEN 2 AND latest_snapshot_number - {TRAJECTORY_LENGTH - 1}"
    step_exprs = aliased_exprs(
        step=f"IF({has_full_window}, snapshot_number - {DEBUT_SNAPSHOT_NUMBER}, NULL)"
    )
    ranks = materialize_to_parquet(
        placements.select(*_SNAPSHOT_KEY, "track_id", "chart_rank", *step_exprs),
        "debut-steps",
    )
    is_in_window = f"step < {TRAJECTORY_LENGTH}"
    snapshots = ranks.groupBy(*_SNAPSHOT_KEY).agg(
        *aliased_exprs(depth="max(chart_rank)", step_count=f"count_if({is_in_window})")
    )
    depths = checkpoint_with_stats(snapshots, steps="coalesce(sum(step_count), 0)")
    trajectory_points = look_up(
        ranks.where(is_in_window), depths, _SNAPSHOT_KEY, "step_count"
    )
    relative_rank_exprs = [
        f"coalesce(min(IF(step = {step}, chart_rank / depth, NULL)), 1)"
        for step in range(TRAJECTORY_LENGTH)
    ]
    return (
        repartition_by_key(trajectory_points, CHART_TRACK_KEY, depths.totals["steps"])
        .groupBy(*CHART_TRACK_KEY)
        .agg(*aliased_exprs(trajectory=f"array({', '.join(relative_rank_exprs)})"))
    )


def cluster_trajectories(trajectories: DataFrame, k: int = 5) -> DataFrame:
    """Add a k-means ``cluster_id``. Clusters start as equal-width bins of the trajectory mean and can only improve."""
    trajectories = materialize_to_parquet(trajectories, "trajectories")
    mean_sql = f"aggregate(trajectory, 0D, (total, share) -> total + share) / {TRAJECTORY_LENGTH}"
    initial_cluster = expr(f"least(floor({k} * {mean_sql}), {k - 1})")
    return trajectories.withColumn(
        "cluster_id",
        kmeans(trajectories, "trajectory", TRAJECTORY_LENGTH, k, initial_cluster),
    )
