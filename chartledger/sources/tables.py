"""Versioned Parquet or JSON tables with atomic, retry-safe writes.

Spark's ``append`` and ``overwrite`` modes can leave partial output behind, and can't overwrite a table
that is also being read. Each write therefore goes to a new version directory and becomes visible only
once its commit marker exists. Tables that share a commit log are updated atomically. Existing data is
never overwritten or deleted.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from chartledger.sources.folders import Folder
from chartledger.sources.schemas import Schema, to_ddl, empty_dataframe
from chartledger.sources.scratch import new_folder_path

# A period is a date partition value as a string. This one represents a null date.
NULL_PERIOD = ""

_NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_-]+")


def _random_label() -> str:
    return uuid.uuid4().hex[:12]


def number_of(version: str) -> int:
    """Return the version's 1-based sequence number in the commit log."""
    return int(version.split(".")[0])


def label_of(version: str) -> str:
    """Return the version's commit label."""
    return version.split(".")[1]


class CommitLog:
    """Commit log for a group of tables. For idempotent retries, label each commit and check for the label first."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._markers = Folder(spark, f"{self.path}/_committed")
        self._claims = Folder(spark, f"{self.path}/_claimed")

    def versions(self) -> list[str]:
        """Return the committed versions, oldest first."""
        return self._markers.names()

    def labels(self) -> list[str]:
        """Return the labels of the committed versions, oldest first."""
        return [label_of(version) for version in self.versions()]

    @contextmanager
    def commit(self, label: str | None = None) -> Iterator[str]:
        """Yield a new version to write to; it becomes visible only if the block exits without an error."""
        label = label or _random_label()
        claimed = self._claims.names()
        committed = self.versions()
        if not _LABEL_PATTERN.fullmatch(label) or label in map(label_of, committed):
            raise ValueError(
                f"A label must be new and hold only letters, digits, '_' and '-': {label!r}"
            )
        sequence_number = (
            f"{max(map(number_of, claimed + committed), default=0) + 1:010d}"
        )
        version = f"{sequence_number}.{label}.{_random_label()}"
        yield version
        if not self._claims.claim(sequence_number) or self.versions() != committed:
            raise RuntimeError(
                f"Another job wrote to {self.path} meanwhile; run one writer at a time"
            )
        self._markers.touch(version)


class Table:
    """Base class for versioned tables. ``split_by`` is the optional partition column."""

    def __init__(
        self,
        commit_log: CommitLog,
        name: str,
        schema: Schema,
        *,
        split_by: str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.journal = commit_log
        self.name = name
        self.schema = schema
        self.path = f"{commit_log.path}/{name}"
        self._split_by = split_by
        self._format = file_format
        self._options = options or {}
        self._folder = Folder(commit_log.spark, self.path)

    def write(self, df: DataFrame, version: str) -> None:
        """Write the DataFrame to this table as part of an open commit."""
        writer = (
            df.selectExpr(*self.schema)
            .write.format(self._format)
            .options(**self._options)
        )
        writer.save(self.folder_of(version), partitionBy=self._split_by)

    def versions(self) -> list[str]:
        """Return the committed versions that wrote to this table, oldest first."""
        return self._written(self.journal.versions())

    def folder_of(self, version: str) -> str:
        """Return the path of a version's data directory."""
        return f"{self.path}/version={version}"

    def read_versions(self, versions: Iterable[str]) -> DataFrame:
        """Read the rows written by the given versions, including uncommitted ones."""
        return self._load(
            [self.folder_of(version) for version in self._written(versions)]
        )

    def _subfolders(self) -> list[tuple[str, str, str]]:
        """Return (version, partition value, path) for each committed partition directory, oldest first."""
        prefix = f"{self._split_by}="
        return [
            (version, name.removeprefix(prefix), f"{self.folder_of(version)}/{name}")
            for version in self.versions()
            for name in self._folder.names(f"version={version}")
            if name.startswith(prefix)
        ]

    def _written(self, versions: Iterable[str]) -> list[str]:
        existing_dirs = set(self._folder.names())
        return [
            version for version in versions if f"version={version}" in existing_dirs
        ]

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.journal.spark, self.schema)
        df = self.journal.spark.read.load(
            paths, self._format, to_ddl(self.schema), basePath=self.path
        )
        return df.selectExpr(*self.schema)


class AppendTable(Table):
    """An append-only table."""

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_versions(self.journal.versions())

    def read_label(self, label: str) -> DataFrame:
        """Read the rows appended by the commit with the given label."""
        return self.read_versions(
            version for version in self.journal.versions() if label_of(version) == label
        )

    def partitions(self) -> dict[tuple[str, str], str]:
        """Map each (version, partition value) of a partitioned table to its directory."""
        return {(version, value): path for version, value, path in self._subfolders()}


class OverwriteTable(Table):
    """A table whose contents are fully replaced by each write."""

    def read(self) -> DataFrame:
        """Read the latest committed version. Later writes don't affect the returned DataFrame."""
        return self.read_versions(self.versions()[-1:])

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to delete."""
        return [self.folder_of(version) for version in self.versions()[:-1]]


class DatePartitionedTable(Table):
    """A table partitioned by day or week, with dynamic partition overwrite semantics.

    ``partition_expr`` computes each row's date, which is stored in the additional column ``partition_column``.
    """

    def __init__(
        self,
        commit_log: CommitLog,
        name: str,
        schema: Schema,
        partition_column: str,
        partition_expr: Column,
    ):
        super().__init__(
            commit_log,
            name,
            {**schema, partition_column: "date"},
            split_by=partition_column,
        )
        self._period = partition_expr

    def write(self, df: DataFrame, version: str, periods: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``periods``."""
        # Rebalancing keeps the file count per partition low and lets Spark split partitions too large for one task.
        super().write(
            df.withColumn(self._split_by, self._period).hint(
                "rebalance", self._split_by
            ),
            version,
        )
        self._open_periods(periods, version)

    def write_except(
        self, df: DataFrame, version: str, flag_column: str, periods: Iterable[str] = ()
    ) -> DataFrame:
        """``write`` the rows where ``flag_column`` is false; stage the rest in the same pass and return them."""
        staging_dir = f"set_aside/{version}"
        partition_columns = (flag_column, self._split_by)
        partitioned_df = df.withColumn(self._split_by, self._period).hint(
            "rebalance", *partition_columns
        )
        partitioned_df.write.parquet(
            f"{self.path}/{staging_dir}", partitionBy=partition_columns
        )
        self._folder.make(f"{staging_dir}/{flag_column}=false")
        self._folder.move(f"{staging_dir}/{flag_column}=false", f"version={version}")
        self._open_periods(periods, version)
        return (
            self.journal.spark.read.schema(df.schema)
            .parquet(f"{self.path}/{staging_dir}")
            .drop(*partition_columns)
        )

    def add(self, df: DataFrame, version: str) -> None:
        """Append rows to the data already written in an open commit."""
        partitioned_df = (
            df.withColumn(self._split_by, self._period)
            .select(*self.schema)
            .hint("rebalance", self._split_by)
        )
        partitioned_df.write.parquet(
            self.folder_of(version), mode="append", partitionBy=self._split_by
        )

    def periods(self) -> dict[str, str]:
        """Map each period to its current partition directory."""
        return {
            value.replace(_NULL_PARTITION_FOLDER, NULL_PERIOD): path
            for _, value, path in self._subfolders()
        }

    def read(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or scan only the partitions in ``periods``."""
        return self.read_with_period(periods).drop(self._split_by)

    def read_with_period(self, periods: Iterable[str] | None = None) -> DataFrame:
        """Like ``read``, but include the partition column."""
        paths = self.periods()
        return self._load(
            [
                paths[period]
                for period in sorted(
                    paths if periods is None else paths.keys() & periods
                )
            ]
        )

    def superseded(self) -> list[str]:
        """Return the directories that new readers no longer need, for a retention policy to delete."""
        current_paths = set(self.periods().values())
        staged_versions = sorted(
            set(self._folder.names("set_aside")).intersection(self.versions())
        )
        stale_paths = [
            path for _, _, path in self._subfolders() if path not in current_paths
        ]
        return stale_paths + [
            f"{self.path}/set_aside/{version}" for version in staged_versions
        ]

    def _open_periods(self, periods: Iterable[str], version: str) -> None:
        for period in periods:
            self._folder.make(
                f"version={version}/{self._split_by}={period or _NULL_PARTITION_FOLDER}"
            )


def distinct_weeks_sql(timestamp_expr: str) -> str:
    """Return a SQL aggregate that collects the distinct UTC weeks of a timestamp expression as periods."""
    return f"collect_set(string(trunc({timestamp_expr}, 'week')))"


def earliest_week_sql(timestamp_expr: str) -> str:
    """Return a SQL aggregate for the earliest UTC week. Any null timestamp yields ``NULL_PERIOD``, which sorts first."""
    return f"min(coalesce(string(trunc({timestamp_expr}, 'week')), '{NULL_PERIOD}'))"


def overwrite_and_register(
    name: str, df: DataFrame, root: str | None = None
) -> DataFrame:
    """Overwrite a table with ``df``, register it as the temp view ``name`` and return the stored data.

    The table is stored under ``root``, which defaults to a new subdirectory of the shared directory.
    """
    commit_log = CommitLog(
        df.sparkSession, root or new_folder_path(df.sparkSession, name)
    )
    table = OverwriteTable(commit_log, name, dict(df.dtypes))
    with commit_log.commit() as version:
        table.write(df, version)
    stored_df = table.read()
    stored_df.createOrReplaceTempView(name)
    return stored_df
