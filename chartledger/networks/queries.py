"""Network queries that compute pairs, groups and rankings from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.models.placements import (
    join_entries_to_calendar,
    stage_placement_entries,
    placement_calendar,
)
from chartledger.models.snapshots import IS_LATEST
from chartledger.models.staging import stage_rows
from chartledger.networks import storefronts
from chartledger.networks.artists import count_artist_cooccurrences
from chartledger.networks.songs import group_tracks_by_song
from chartledger.sources.inputs import read_raw_entries


def _latest_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_raw_entries(spark, data_dir)
    return join_entries_to_calendar(raw, placement_calendar(raw).where(IS_LATEST))


def co_charting_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist pairs that appear in the same top 10, with their co-occurrence counts."""
    return count_artist_cooccurrences(read_raw_entries(spark, data_dir))


def similar_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of storefronts whose current charts share at least half of their tracks."""
    return storefronts.find_similar_chart_pairs(_latest_entries(spark, data_dir))


def approx_similar_chart_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use MinHash to find storefronts with similar track sets over their full history."""
    entries = stage_placement_entries(read_raw_entries(spark, data_dir))
    return storefronts.find_approx_similar_chart_pairs(entries).drop("shared_count")


def market_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group storefronts into markets connected by similar current charts."""
    return storefronts.assign_markets(_latest_entries(spark, data_dir))


def track_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the track ids that refer to the same song across renames and reissues."""
    return group_tracks_by_song(stage_rows(read_raw_entries(spark, data_dir)))


def storefront_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each storefront by how often other influential storefronts follow its debuts."""
    return storefronts.compute_storefront_influence(
        join_entries_to_calendar(read_raw_entries(spark, data_dir))
    )
