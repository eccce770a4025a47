"""Builders for small test inputs. All names, IDs and links are synthetic."""

import json
import os
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod, spark_partition_id

from chartledger.sources.schemas import (
    FILES_SCHEMA,
    LOOKUPS_SCHEMA,
    RAW_ENTRIES_SCHEMA,
    Schema,
    to_ddl,
)

MOST_PLAYED = "most-played-songs"

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def march_time(day: int, hour: int = 12) -> datetime:
    """Return a naive UTC datetime in March 2026."""
    return datetime(2026, 3, day, hour)


def format_feed_time(time: datetime, offset_minutes: int = 0) -> str:
    """Format a UTC datetime as a feed timestamp with the given UTC offset."""
    hours, minutes = divmod(abs(offset_minutes), 60)
    sign = "-" if offset_minutes < 0 else "+"
    return f"{time + timedelta(minutes=offset_minutes):%a, %d %b %Y %H:%M:%S} {sign}{hours:02}{minutes:02}"


def make_snapshot(
    time: datetime, tracks: Iterable[str | None], **overrides
) -> list[dict]:
    """Build the raw rows for one load, ingested 30 minutes after its feed time, with ``tracks`` in rank order."""
    header = {
        "ingested_at": f"{(time + timedelta(minutes=30)).isoformat()}+00:00",
        "feed_updated": format_feed_time(time),
        "country": "us",
        "chart_type": MOST_PLAYED,
        "source_file": f"top_songs_us_{time:%Y%m%dT%H%M%SZ}.json",
    }
    return [
        dict.fromkeys(RAW_ENTRIES_SCHEMA)
        | header
        | {
            "rank": rank,
            "track_id": track,
            "track_name": f"Song {track}",
            "artist_name": "Band",
            "artist_id": "1",
        }
        | overrides
        for rank, track in enumerate(tracks, start=1)
    ]


def make_feed_payload(
    time: datetime, results: Iterable, country: str | None = "us"
) -> str:
    """Build a JSON feed payload. Each string in ``results`` is expanded to a track with that ID."""
    entries = [
        (
            {"id": item, "name": item, "artistName": "Band"}
            if isinstance(item, str)
            else item
        )
        for item in results
    ]
    feed = {
        "title": "List",
        "country": country,
        "updated": format_feed_time(time),
        "results": entries,
    }
    return json.dumps({"feed": feed}, indent=2)


def make_feed_file(storefront: str, time: datetime, payload: str) -> dict:
    """Build the record for a landed feed file."""
    return {
        "file_name": f"top_songs_{storefront}_{time:%Y%m%dT%H%M%SZ}.json",
        "modified_at": time,
        "payload": payload,
    }


def make_entry_file(
    storefront: str,
    time: datetime,
    lines: Iterable[dict | str],
    line_ending: str = "\n",
) -> dict:
    """Build the record for a JSON Lines file. Strings in ``lines`` are written verbatim."""
    payload = "".join(
        (line if isinstance(line, str) else json.dumps(line, ensure_ascii=False))
        + line_ending
        for line in lines
    )
    name = f"chart_entries_{storefront}_{time:%Y%m%dT%H%M%SZ}.jsonl"
    return {"file_name": name, "modified_at": time, "payload": payload}


def make_arrow_table(rows: Sequence[dict], schema: Schema) -> pa.Table:
    """Build an Arrow table with the given schema."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in schema.items()}),
    )


def make_dataframe(
    spark: SparkSession, rows: Sequence[dict], schema: Schema = RAW_ENTRIES_SCHEMA
) -> DataFrame:
    """Build a DataFrame, using the raw entries schema by default."""
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def split_into_batches(raw: DataFrame, num_batches: int = 3) -> list[DataFrame]:
    """Split the rows into batches by hash, ignoring load boundaries and time order."""
    return [
        raw.where(pmod(F.hash(*raw.columns), num_batches) == batch_index)
        for batch_index in range(num_batches)
    ]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_sizes = Counter(
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def write_files(folder: Path, files: Iterable[dict]) -> str:
    """Write the files to disk, set their modification times and return the directory path."""
    folder.mkdir(exist_ok=True)
    for file in files:
        path = folder / file["file_name"]
        mtime = file["modified_at"].replace(tzinfo=UTC).timestamp()
        path.write_bytes(file["payload"].encode())
        os.utime(path, (mtime, mtime))
    return str(folder)


def write_data_folder(
    folder: Path, raw=(), feeds=(), entry_files=(), lookups=()
) -> str:
    """Write the four input tables as Parquet and return the directory path."""
    tables = {
        "raw_chart_entries": make_arrow_table(raw, RAW_ENTRIES_SCHEMA),
        "feed_files": make_arrow_table(feeds, FILES_SCHEMA),
        "entry_files": make_arrow_table(entry_files, FILES_SCHEMA).rename_columns(
            {"payload": "content"}
        ),
        "snapshot_lookups": make_arrow_table(lookups, LOOKUPS_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
