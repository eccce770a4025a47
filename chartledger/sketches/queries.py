"""Queries that run the approximate aggregations on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.models.placements import placements_of
from chartledger.models.staging import stage_rows
from chartledger.sketches import estimates
from chartledger.sources.inputs import read_raw_entries
from chartledger.sources.tables import overwrite_and_register


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts per week and overall, using stored weekly sketches."""
    sketches = estimates.weekly_reach_sketches(
        stage_rows(read_raw_entries(spark, data_dir))
    )
    return estimates.estimate_reach(
        overwrite_and_register("weekly_reach_sketches", sketches)
    )


def approx_rank_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of absolute rank change per chart type and week."""
    return estimates.estimate_move_quantiles(
        placements_of(read_raw_entries(spark, data_dir))
    )


def approx_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artists estimated to have the most chart entries."""
    return estimates.find_frequent_artists(
        stage_rows(read_raw_entries(spark, data_dir))
    )
