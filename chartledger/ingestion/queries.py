"""Ingestion jobs that run against a data directory. Each uses new tables in the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.ingestion.drift import profile_json_paths
from chartledger.ingestion.reconciliation import reconcile_files
from chartledger.sources.inputs import (
    read_entry_files,
    read_feed_files,
    read_lookups,
    read_raw_entries,
)
from chartledger.sources.scratch import new_scratch_folder, materialize_to_parquet


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON paths and types in feed documents to catch schema drift before it produces null columns."""
    return profile_json_paths(read_feed_files(spark, data_dir))
