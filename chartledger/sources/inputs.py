"""Readers for the four input tables in a data directory, each a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.sources.schemas import (
    FILES_SCHEMA,
    LOOKUPS_SCHEMA,
    RAW_ENTRIES_SCHEMA,
    to_ddl,
)

_ENTRY_FILES_SCHEMA = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "content": "string",
}


def read_raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only raw table, which has one row per rank per load."""
    return spark.read.schema(to_ddl(RAW_ENTRIES_SCHEMA)).parquet(
        f"{data_dir}/raw_chart_entries.parquet"
    )


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fetched feed documents, one row per file."""
    return spark.read.schema(to_ddl(FILES_SCHEMA)).parquet(
        f"{data_dir}/feed_files.parquet"
    )


def read_entry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the normalized JSON Lines files pending ingestion, one row per file."""
    files = spark.read.schema(to_ddl(_ENTRY_FILES_SCHEMA)).parquet(
        f"{data_dir}/entry_files.parquet"
    )
    return files.withColumnRenamed("content", "payload")


def read_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the snapshot lookup requests, each for one chart and date."""
    return spark.read.schema(to_ddl(LOOKUPS_SCHEMA)).parquet(
        f"{data_dir}/snapshot_lookups.parquet"
    )
