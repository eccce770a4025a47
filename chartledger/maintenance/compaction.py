"""Compact the raw table into one partition per reporting day."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession

from chartledger.functions.columns import aliased_exprs
from chartledger.functions.times import ingestion_date
from chartledger.ingestion.guard import loaded_around
from chartledger.operators.concurrency import run_concurrently
from chartledger.sources.schemas import RAW_ENTRIES_SCHEMA
from chartledger.sources.tables import NULL_PERIOD, CommitLog, DatePartitionedTable


def _compute_count_and_checksum(raw: DataFrame) -> Row:
    """Return the row count and an order-independent checksum of the rows."""
    hash_args_sql = ", ".join(f"{name}, {name} IS NULL" for name in RAW_ENTRIES_SCHEMA)
    return raw.agg(
        *aliased_exprs(
            row_count="count(*)",
            checksum=f"sum(CAST(xxhash64({hash_args_sql}) AS decimal(28, 0)))",
        )
    ).first()


def _period(day: date | None) -> str:
    return day.isoformat() if day else NULL_PERIOD


class DailyRawEntries:
    """Unmodified raw rows partitioned by ingestion date. Rows with unparseable timestamps go in the ``None`` partition."""

    def __init__(self, spark: SparkSession, path: str):
        self.journal = CommitLog(spark, path)
        partition_expr = ingestion_date("ingested_at")
        self.table = DatePartitionedTable(
            self.journal,
            "raw_chart_entries",
            RAW_ENTRIES_SCHEMA,
            "ingestion_date",
            partition_expr,
        )

    def write(self, raw: DataFrame) -> None:
        """Overwrite the partition for every ingestion date present in ``raw``."""
        self._write_checked(raw, ())

    def rewrite_day(self, raw: DataFrame, day: date | None) -> None:
        """Overwrite one day's partition with its rows from ``raw``, leaving other partitions unchanged."""
        candidates = loaded_around(raw, _period(day), _period(day)) if day else raw
        self._write_checked(
            candidates.where(ingestion_date("ingested_at").eqNullSafe(day)),
            [_period(day)],
        )

    def read_day(self, day: date | None) -> DataFrame:
        """Read one day's partition, which is all the ingestion guard needs."""
        return self.table.read([_period(day)])

    def day_sizes(self) -> DataFrame:
        """Return row, source file and storefront counts per ingestion date."""
        counts_by_file = (
            self.table.read_with_period()
            .groupBy("ingestion_date", "source_file", "country")
            .count()
        )
        agg_exprs = aliased_exprs(
            row_count="sum(count)",
            file_count="count(DISTINCT source_file)",
            storefront_count="count(DISTINCT country)",
        )
        return counts_by_file.groupBy("ingestion_date").agg(*agg_exprs)

    def _write_checked(self, raw: DataFrame, partitions: Iterable[str]) -> None:
        with self.journal.commit() as version:
            expected, _ = run_concurrently(
                raw.sparkSession,
                lambda: _compute_count_and_checksum(raw),
                lambda: self.table.write(raw, version, partitions),
            )
            if (
                actual := _compute_count_and_checksum(
                    self.table.read_versions([version])
                )
            ) != expected:
                raise RuntimeError(
                    f"Rows were lost or changed on the way: wrote {expected}, read back {actual}"
                )
