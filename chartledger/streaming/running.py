"""Helpers for starting streaming queries and replaying a stored table as a stream."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chartledger.ingestion.landing import FeedIntake
from chartledger.maintenance.merging import MergedTable
from chartledger.operators.slices import slice_number
from chartledger.sources.folders import Folder
from chartledger.sources.schemas import RAW_ENTRIES_SCHEMA, to_ddl, empty_dataframe
from chartledger.sources.scratch import new_scratch_folder

REPLAY_BATCHES = 3


def read_raw_entries_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream raw entries from the Parquet files arriving in a directory."""
    return spark.readStream.schema(to_ddl(RAW_ENTRIES_SCHEMA)).parquet(path)


def _start_stream(
    source_df: DataFrame,
    root: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    # Keep the checkpoint next to the tables, because their commit labels are derived from its batch IDs.
    writer = source_df.writeStream.option("checkpointLocation", f"{root}/_progress")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    ).start()


def start_entries_stream(
    entries_df: DataFrame, table: MergedTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of raw entries into a table, resuming from the last checkpoint.

    With a trigger interval such as ``"1 minute"`` the query keeps running; otherwise it stops once it has caught up.
    """

    def merge_batch(batch_df: DataFrame, label: str) -> None:
        table.merge(
            batch_df.unionByName(
                empty_dataframe(batch_df.sparkSession, RAW_ENTRIES_SCHEMA),
                allowMissingColumns=True,
            ),
            label,
        )

    return _start_stream(
        entries_df.select(*table.source_columns),
        table.journal.path,
        merge_batch,
        trigger_interval,
    )


def start_feeds_stream(
    files_df: DataFrame, intake: FeedIntake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Land, normalize and load a stream of feed files. Triggers and resumes like ``start_entries_stream``."""
    return _start_stream(
        files_df, intake.archive.journal.path, intake.ingest, trigger_interval
    )


def replay(
    df: DataFrame,
    arrival_order: Column,
    columns: Sequence[str],
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = REPLAY_BATCHES,
    **write_options: str,
) -> None:
    """Backfill a new streaming table by replaying the given columns of a stored table in numeric ``arrival_order``.

    Each batch is moved into the stream's source directory. The query processes it and stops, then
    resumes from its checkpoint for the next batch.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_folder(spark, "replay"))
    batch_index_expr = slice_number(df, arrival_order, num_batches)
    schema = df.select(*columns).schema

    folder.make("watched")
    stream_reader = spark.readStream.schema(schema).option(
        "recursiveFileLookup", "true"
    )
    for batch_index in range(num_batches):
        # A single partitioned write would sort full rows by batch and spill many times their size.
        staging_dir = f"waiting/delivery={batch_index}"
        batch_df = df.where(batch_index_expr == batch_index).select(*columns)
        batch_df.write.options(**write_options).parquet(f"{folder.path}/{staging_dir}")
        if (
            not spark.read.schema(schema)
            .parquet(f"{folder.path}/{staging_dir}")
            .isEmpty()
        ):
            folder.move(staging_dir, f"watched/delivery={batch_index}")
            start_query(
                stream_reader.parquet(f"{folder.path}/watched")
            ).awaitTermination()
