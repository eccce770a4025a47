"""Quarantine raw rows that would fail the staging or snapshot checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, isnull, when

from chartledger.functions.times import feed_time, ingestion_time
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.joins import null_safe_join
from chartledger.operators.parsing import with_column_evaluated_once
from chartledger.operators.sizing import checkpoint_with_stats
from chartledger.sources.schemas import RAW_ENTRIES_SCHEMA, Schema
from chartledger.sources.tables import CommitLog, OverwriteTable

REQUIRED_COLUMNS = ("track_id", "track_name", "artist_name", "country")

QUARANTINE_SCHEMA: Schema = {**RAW_ENTRIES_SCHEMA, "reasons": "string"}

_TIMESTAMP_COLUMNS = ("feed_updated", "ingested_at")


def _with_timestamp_errors(df: DataFrame) -> DataFrame:
    feed_error = when(isnull("feed_updated"), "no_feed_updated").when(
        isnull(feed_time("feed_updated")), "bad_feed_updated"
    )
    ingestion_error = when(isnull(ingestion_time("ingested_at")), "bad_ingested_at")
    return with_column_evaluated_once(
        df, "time_faults", concat_ws(",", feed_error, ingestion_error)
    )


def with_quarantine_reasons(raw: DataFrame) -> DataFrame:
    """Add a ``reasons`` column of comma-separated validation errors, which is empty for valid rows.

    Each distinct timestamp pair is parsed once, provided the invalid pairs are small enough to broadcast.
    """
    invalid_timestamps = checkpoint_with_stats(
        _with_timestamp_errors(raw.select(*_TIMESTAMP_COLUMNS).distinct()).where(
            "time_faults != ''"
        )
    )
    df = (
        null_safe_join(raw, invalid_timestamps.join_side, _TIMESTAMP_COLUMNS, "left")
        if invalid_timestamps.is_small
        else _with_timestamp_errors(raw)
    )
    null_checks_sql = ", ".join(
        f"IF({name} IS NULL, 'no_{name}', NULL)" for name in REQUIRED_COLUMNS
    )
    return df.withColumn(
        "reasons", expr(f"concat_ws(',', {null_checks_sql}, nullif(time_faults, ''))")
    ).drop("time_faults")


class ValidatedEntries:
    """Raw entries split into a ``clean`` table and a ``quarantine`` table."""

    def __init__(self, spark: SparkSession, path: str):
        self.journal = CommitLog(spark, path)
        self.clean = OverwriteTable(self.journal, "clean_entries", RAW_ENTRIES_SCHEMA)
        self.quarantine = OverwriteTable(
            self.journal, "quarantined_entries", QUARANTINE_SCHEMA
        )

    def sort(self, raw: DataFrame) -> None:
        """Validate ``raw`` and overwrite both tables, committing only if their total row count matches the input."""
        spark = self.journal.spark
        validated, expected_count = run_concurrently(
            spark, lambda: with_quarantine_reasons(raw), raw.count
        )
        with self.journal.commit() as version:
            run_concurrently(
                spark,
                lambda: self.clean.write(validated.where("reasons = ''"), version),
                lambda: self.quarantine.write(
                    validated.where("reasons != ''"), version
                ),
            )
            count_actions = [
                table.read_versions([version]).count
                for table in (self.clean, self.quarantine)
            ]
            if (
                written_count := sum(run_concurrently(spark, *count_actions))
            ) != expected_count:
                raise RuntimeError(
                    f"{expected_count} raw rows came in, but {written_count} were stored"
                )
