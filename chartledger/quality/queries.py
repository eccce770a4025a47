"""Queries that run the data quality checks and monitors on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.models.graph import build_models
from chartledger.models.staging import (
    get_feed_headers,
    get_valid_load_headers,
    stage_rows,
)
from chartledger.quality import monitors
from chartledger.quality.alerts import build_failure_alerts
from chartledger.quality.checks import (
    Models,
    build_check_report,
    find_failures,
    find_duplicate_keys,
)
from chartledger.quality.profile import profile_columns
from chartledger.quality.quarantine import ValidatedEntries
from chartledger.quality.suite import MODEL_CHECKS, UNCHECKED_FACT_COLUMNS
from chartledger.sources.inputs import read_raw_entries
from chartledger.sources.scratch import new_scratch_folder
from chartledger.sources.tables import overwrite_and_register


def _load_models(spark: SparkSession, data_dir: str) -> Models:
    return build_models(
        read_raw_entries(spark, data_dir), skipped=UNCHECKED_FACT_COLUMNS
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result of every declared check across all charts and return the stored table."""
    failures = find_failures(_load_models(spark, data_dir), MODEL_CHECKS)
    return overwrite_and_register(
        "quality_report", build_check_report(failures, MODEL_CHECKS)
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the key values that violate a uniqueness check and return the stored table."""
    return overwrite_and_register(
        "duplicate_key_report",
        find_duplicate_keys(_load_models(spark, data_dir), MODEL_CHECKS),
    )


def gate_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each chart blocked by the quality gate, return its first failing load and the snapshot count missed since."""
    return build_failure_alerts(read_raw_entries(spark, data_dir))


def quarantine_raw_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw rows into clean and quarantine tables, and return the quarantined rows with their reasons."""
    tables = ValidatedEntries(spark, new_scratch_folder(spark, "sorted-entries"))
    tables.sort(read_raw_entries(spark, data_dir))
    return tables.quarantine.read().select(
        "source_file",
        "rank",
        "country",
        "chart_type",
        "track_id",
        "feed_updated",
        "ingested_at",
        "reasons",
    )


def raw_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count and per-column statistics."""
    return profile_columns(read_raw_entries(spark, data_dir))


def stale_feed_reloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots re-ingested from an unchanged feed, which the daily load guard does not prevent."""
    return monitors.find_reloaded_snapshots(read_raw_entries(spark, data_dir))


def snapshot_rank_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the snapshots with missing ranks, duplicate ranks or duplicate tracks."""
    return monitors.find_rank_integrity_violations(
        stage_rows(read_raw_entries(spark, data_dir))
    )


def truncated_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return truncated snapshots, which produce false drop events without failing any check."""
    return monitors.find_truncated_snapshots(
        get_feed_headers(read_raw_entries(spark, data_dir))
    )


def missing_reporting_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a chart was not collected."""
    return monitors.find_collection_gaps(
        get_valid_load_headers(read_raw_entries(spark, data_dir))
    )


def chart_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how far each chart's data lags behind the latest load."""
    return monitors.freshness(get_valid_load_headers(read_raw_entries(spark, data_dir)))
