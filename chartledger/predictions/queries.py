"""Prediction queries over a data directory. Models trained on history also return the actual outcome for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chartledger.models.placements import join_entries_to_calendar, placements_of
from chartledger.predictions.chart_life import estimate_chart_lifetime
from chartledger.predictions.debuts import debut_trajectories, cluster_trajectories
from chartledger.predictions.genres import predict_genres
from chartledger.predictions.next_entries import next_entries
from chartledger.predictions.outlook import drop_risks, rank_forecasts
from chartledger.sources.inputs import read_raw_entries

# Default cutoff: the first reporting date excluded from training.
TRAINING_CUTOFF = date(2026, 3, 9)


def expected_chart_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per chart and rank, for how many of the next 14 snapshots a track stays on the chart."""
    return estimate_chart_lifetime(read_raw_entries(spark, data_dir))


def predict_chart_drop(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each charting track's probability of dropping out in the next snapshot."""
    return drop_risks(read_raw_entries(spark, data_dir), cutoff)


def forecast_track_rank(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each charting track's rank three snapshots ahead."""
    return rank_forecasts(read_raw_entries(spark, data_dir), cutoff)


def cluster_debut_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group debuts into five clusters by their first-week rank trajectory."""
    return cluster_trajectories(
        debut_trajectories(placements_of(read_raw_entries(spark, data_dir)))
    )


def recommend_next_entries(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend, for each chart, ten tracks from other charts that are likely to enter it next."""
    return next_entries(
        join_entries_to_calendar(read_raw_entries(spark, data_dir)), cutoff
    )


def infer_track_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for every track, so that genres missing from the feed can be imputed."""
    return predict_genres(placements_of(read_raw_entries(spark, data_dir)))
