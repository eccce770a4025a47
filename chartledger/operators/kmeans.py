"""k-means with a given initial cluster assignment, which Spark's built-in estimator does not support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, array_position, expr, lit, struct, xxhash64

from chartledger.functions.columns import aliased_exprs
from chartledger.operators.sizing import task_count_for_rows
from chartledger.sources.scratch import measured

Centroid = Sequence[float]


def _squared_distances(point_column: str, centroids: Sequence[Centroid]) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({point_column}[{axis}] - ({coord}D), 2)"
            for axis, coord in enumerate(centroid)
        )
        for centroid in centroids
    ]
    return expr(f"array({', '.join(distance_exprs)})")


def _nearest_centroid(point_column: str, centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(point_column, centroids)
    return array_position(distances, array_min(distances)) - 1


def _distinct_points(rows: DataFrame, point_column: str) -> DataFrame:
    """Deduplicate points, with their counts as ``weight``. Large inputs are salted first to avoid hot keys."""
    num_partitions = task_count_for_rows(rows.sparkSession, rows.count())
    if not num_partitions:
        return rows.groupBy(point_column).agg(*aliased_exprs(weight="count(*)"))
    # Spark normalises floats before grouping, so it would not reuse a partitioning on the point itself.
    salted = rows.select(
        point_column,
        xxhash64(point_column).alias("_key"),
        (xxhash64(*rows.columns) % num_partitions).alias("_lane"),
    )
    partial_counts = (
        salted.repartition(num_partitions, "_key", "_lane")
        .groupBy("_key", "_lane", point_column)
        .agg(*aliased_exprs(weight="count(*)"))
    )
    return (
        partial_counts.repartition(num_partitions, "_key")
        .groupBy("_key", point_column)
        .agg(*aliased_exprs(weight="sum(weight)"))
        .drop("_key")
    )


def kmeans(
    rows: DataFrame,
    point_column: str,
    dimensions: int,
    k: int,
    start: Column,
    tolerance: float = 0.005,
) -> Column:
    """Fit ``k`` non-empty clusters to an array column, at most one per distinct point, and return the cluster column.

    Lloyd's algorithm refines the initial assignment ``start``, whose cluster ids must be below ``k``, until at
    most a ``tolerance`` fraction of rows is closer to another centroid than to its own. Each iteration
    is one aggregation over the distinct points, and only the ``k`` centroids are collected to the driver.
    """
    points, metrics = measured(
        _distinct_points(rows, point_column), points="count(*)", weight="sum(weight)"
    )
    k = min(k, metrics["points"])
    centroid_sql = ", ".join(
        f"sum(weight * {point_column}[{axis}]) / sum(weight)"
        for axis in range(dimensions)
    )
    assignment = start.cast("bigint")
    previous_assignment = None
    while k:
        has_moved = (
            lit(True)
            if previous_assignment is None
            else assignment != previous_assignment
        )
        grouped = points.withColumns(
            {"cluster": assignment, "has_moved": has_moved}
        ).groupBy("cluster")
        clusters = sorted(
            grouped.agg(
                *aliased_exprs(
                    mean=f"array({centroid_sql})", moved="sum(IF(has_moved, weight, 0))"
                )
            ).collect()
        )
        if sum(cluster.moved for cluster in clusters) <= tolerance * metrics["weight"]:
            return previous_assignment
        centroids = [cluster.mean for cluster in clusters]
        previous_assignment = assignment if len(centroids) == k else None
        while len(centroids) < k:
            min_distances = points.select(
                struct(
                    array_min(_squared_distances(point_column, centroids)), point_column
                ).alias("gap")
            )
            centroids.append(min_distances.agg(F.max("gap")[point_column]).first()[0])
        assignment = _nearest_centroid(point_column, centroids)
    return assignment
