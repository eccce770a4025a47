"""Cohort retention and survival analysis for new chart entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, product

from chartledger.analytics.tracks import find_run_starts
from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.models.placements import DEBUT_SNAPSHOT_NUMBER
from chartledger.models.timeline import TIMELINE_WINDOW

RETENTION_HORIZONS = (1, 3, 7, 14, 28)


def compute_debut_retention(
    placements: DataFrame, horizons: Sequence[int] = RETENTION_HORIZONS
) -> DataFrame:
    """Compute weekly debut cohort retention at each horizon (in snapshots) that the debut's chart has reached."""
    debut_cols = expr_map(
        debut_number=DEBUT_SNAPSHOT_NUMBER,
        debut_week=f"min(week) OVER ({TIMELINE_WINDOW})",
    )
    cohort_placements = placements.withColumns(debut_cols).where("debut_number > 1")

    # A debut counts towards every horizon its chart has reached; a later placement only towards the matching horizon.
    horizon_condition = "IF(is_debut, debut_number + later <= latest_snapshot_number, debut_number + later = snapshot_number)"
    matching_horizons = expr(
        f"filter(array({', '.join(map(str, horizons))}), later -> {horizon_condition})"
    )
    return (
        cohort_placements.withColumns(
            expr_map(is_debut="snapshot_number = debut_number")
        )
        .where(expr("snapshot_number - debut_number").isin(0, *horizons))
        .withColumn("snapshots_later", explode(matching_horizons.cast("array<bigint>")))
        .groupBy("chart_type", "debut_week", "snapshots_later")
        .agg(
            *aliased_exprs(
                eligible_count="count_if(is_debut)",
                retained_count="count_if(NOT is_debut)",
            )
        )
        .withColumns(expr_map(retention="retained_count / eligible_count"))
    )


def compute_run_survival(placements: DataFrame) -> DataFrame:
    """Compute Kaplan-Meier curves of run length per chart type and genre.

    Runs present in a chart's first snapshot have an unknown length and are excluded. Ongoing runs are
    right-censored: they count as at risk only at lengths strictly below their observed length.
    """
    length_counts = (
        find_run_starts(placements)
        .where("snapshot_number > 1")
        .groupBy("chart_type", "primary_genre", "run_length")
        .agg(*aliased_exprs(ended_count="count_if(has_ended)", run_count="count(*)"))
    )
    genre_window = Window.partitionBy("chart_type", "primary_genre")
    longer_run_count = F.sum("run_count").over(
        genre_window.orderBy(desc("run_length"))
    ) - col("run_count")
    return (
        length_counts.withColumn("at_risk_count", longer_run_count + col("ended_count"))
        .where("ended_count > 0")
        .withColumn(
            "survival",
            product(expr("1 - ended_count / at_risk_count")).over(
                genre_window.orderBy("run_length")
            ),
        )
        .drop("run_count")
    )
