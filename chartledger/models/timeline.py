"""Per-track, per-chart timelines, over which nearly all comparisons are computed.

Entries are partitioned by shard. A typical chart is a single shard, so later per-snapshot sums are
almost fully aggregated before their own shuffle. A large chart is split by track into a number of shards
based on its size, so neither a deep chart nor a track present in every chart is a hot key. The remaining
skew comes from tracks heavily duplicated in one chart, which are detected and merged before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, xxhash64

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY
from chartledger.models.snapshots import CHART_WINDOW
from chartledger.models.staging import stage_entries_for_headers, staged_chart_columns
from chartledger.operators.sizing import (
    Sized,
    broadcast_if_small,
    checkpoint_with_stats,
    repartition_by_key,
    task_count_for_rows,
)

# Approximate maximum rows per shard. Smaller inputs use smaller shards to balance the load across cores.
SHARD_ROWS = 500_000
_SHARDS_PER_CORE = 32

# Shards are hash-partitioned, so tasks are only balanced if each holds several shards.
_SHARDS_PER_TASK = 8

# A track with about this many rows in one chart is considered skewed.
CROWDED_TRACK_ROWS = 20_000

# Skew thresholds for a track's sampled rows: the expected count per chart, and the duplicate count per snapshot.
_PROBE_SAMPLE_HITS = 50
_PROBE_REPEATS = 3

TIMELINE_KEY = ("sort_key", "shard", *CHART_TRACK_KEY)

# SQL window specs over a timeline: unordered, and ordered by snapshot.
TRACK_WINDOW = f"PARTITION BY {', '.join(TIMELINE_KEY)}"
TIMELINE_WINDOW = f"{TRACK_WINDOW} ORDER BY snapshot_number"


def snapshot_offset_window(step: int) -> str:
    """Return the SQL window spec for a track's rows ``step`` snapshots later, or earlier if negative."""
    frame_bound = (
        f"{abs(step)} {'FOLLOWING' if step > 0 else 'PRECEDING'}"
        if step
        else "CURRENT ROW"
    )
    return f"{TIMELINE_WINDOW} RANGE BETWEEN {frame_bound} AND {frame_bound}"


def _shard_id(
    bucket_sql: str,
    country: Column | str = "country",
    chart_type: Column | str = "chart_type",
) -> Column:
    return xxhash64(country, chart_type, expr(bucket_sql))


def _repartition_by_shard(entries: DataFrame, row_count: int) -> DataFrame:
    bucket_sql = (
        "pmod(hash(track_id), shard_count)"
        if "shard_count" in entries.columns
        else "track_id"
    )
    return repartition_by_key(
        entries.withColumn("shard", _shard_id(bucket_sql)).drop("shard_count"),
        ["shard"],
        row_count,
    )


def partition_by_timeline(entries: DataFrame, row_count: int = 0) -> DataFrame:
    """Co-locate each timeline's rows, skipping the shuffle if a ``shard`` column is already present.

    Without a ``shard_count`` column, each timeline is its own shard. ``row_count``, if known, sizes the partitions.
    """
    if "shard" not in entries.columns:
        entries = _repartition_by_shard(entries, row_count)
    # Spark sorts fastest on a numeric prefix with few ties. This one also keeps each shard contiguous.
    return entries.withColumns(
        expr_map(sort_key="(shard << 32) | (xxhash64(track_id) >>> 32)")
    )


def _join_headers_by_shard(
    rows: DataFrame, headers: Sized, key: Sequence[str]
) -> DataFrame:
    """Join rows to their headers by sharding the rows and replicating each chart's headers to all its shards.

    The match uses a window, because a regular join would reshuffle both sides on the full join key.
    """
    raw_chart_key = ["country_text", "chart_type_text"]
    shard_counts = broadcast_if_small(
        headers.rows.where("shard_count > 1")
        .select(*raw_chart_key, "shard_count")
        .distinct()
    )
    entry_shard = _shard_id(
        "pmod(hash(track_id), coalesce(shard_count, 1))",
        **staged_chart_columns(*raw_chart_key),
    )
    entries = rows.join(shard_counts, raw_chart_key, "left").withColumns(
        {"shard": entry_shard, "is_entry": lit(True)}
    )
    replicated_headers = headers.rows.selectExpr(
        "*", "explode(sequence(0, shard_count - 1)) AS part"
    )
    combined = entries.unionByName(
        replicated_headers.withColumn("shard", _shard_id("part")),
        allowMissingColumns=True,
    )

    header_window = Window.partitionBy("shard", *key)
    header_columns = {
        name: F.max(name).over(header_window)
        for name in headers.rows.columns
        if name not in key
    }
    joined = repartition_by_key(
        combined, ["shard"], headers.totals["rows"]
    ).withColumns(header_columns)
    return joined.where("is_entry AND header_rows IS NOT NULL").drop(
        "is_entry", "part", "shard_count"
    )


def stage_sharded_entries(raw: DataFrame, headers: Sized) -> DataFrame:
    """Stage the entries for the headers from ``plan_shards``, co-locating each timeline in a single shuffle."""
    if headers.is_small:
        return _repartition_by_shard(
            stage_entries_for_headers(raw, headers), headers.totals["rows"]
        )
    return stage_entries_for_headers(raw, headers, _join_headers_by_shard)


def aggregate_by_timeline(rows: DataFrame, *keys: str, **aggregates: str) -> DataFrame:
    """Aggregate timeline-partitioned rows by chart, track and any extra keys, without a shuffle."""
    return (
        rows.groupBy(*TIMELINE_KEY, *keys)
        .agg(*aliased_exprs(**aggregates))
        .drop("sort_key", "shard")
    )


def estimate_duplicates(raw: DataFrame, rows: int) -> Sized:
    """Find each chart's duplicated tracks by sampling, and estimate the ``extra_events`` they may fan out into.

    A track is flagged ``is_crowded`` if it has about ``rows`` rows in its chart, or a few percent of that in one
    snapshot. Estimates suffice because they only select the execution strategy and never change the result.
    """
    fraction = min(1.0, _PROBE_SAMPLE_HITS / rows)
    sample = (
        raw.select(*CHART_TRACK_KEY, "feed_updated")
        .sample(fraction, seed=0)
        .dropna()
        .withColumns(staged_chart_columns())
    )
    estimates = aliased_exprs(
        is_crowded=f"sum(count) >= {fraction * rows} OR max(count) >= {_PROBE_REPEATS}",
        extra_events=f"bigint(sum(count * (count - 1D)) / {fraction**2}D)",
    )
    track_stats = (
        sample.groupBy(*sample.columns)
        .count()
        .groupBy(*CHART_TRACK_KEY)
        .agg(*estimates)
    )
    return checkpoint_with_stats(
        track_stats.where("is_crowded OR extra_events > 0"),
        crowded="count_if(is_crowded)",
        uncrowded_events="coalesce(sum(IF(is_crowded, 0, extra_events)), 0)",
    )


def has_skewed_tracks(raw: DataFrame) -> bool:
    """Return whether any track has enough rows in one chart that its duplicates should be merged before the shuffle."""
    return estimate_duplicates(raw, CROWDED_TRACK_ROWS).totals["crowded"] > 0


def split_skewed_tracks(
    raw: DataFrame, duplicates: Sized
) -> tuple[DataFrame, DataFrame]:
    """Split the raw rows into those of non-skewed tracks and those of skewed tracks."""
    chart_columns = {
        f"staged_{name}": value for name, value in staged_chart_columns().items()
    }
    skewed_keys = (
        duplicates.where("is_crowded")
        .join_side.select(*CHART_TRACK_KEY)
        .toDF(*chart_columns, "track_id")
    )
    splits = (
        raw.withColumns(chart_columns).join(skewed_keys, skewed_keys.columns, how)
        for how in ("left_anti", "left_semi")
    )
    return tuple(split.drop(*chart_columns) for split in splits)


def add_shards_for_duplicates(headers: Sized, duplicates: Sized) -> Sized:
    """Increase the shard counts from ``plan_shards`` to cover the events added by duplicates of non-skewed tracks."""
    if duplicates.totals["uncrowded_events"] < SHARD_ROWS:
        return headers
    extra_shards = (
        duplicates.rows.where("NOT is_crowded")
        .groupBy(*CHART_KEY)
        .agg(*aliased_exprs(more=f"sum(extra_events) DIV {SHARD_ROWS}"))
    )
    updated_headers = headers.rows.join(extra_shards, list(CHART_KEY), "left")
    updated_headers = updated_headers.withColumns(
        expr_map(shard_count="shard_count + coalesce(more, 0)")
    )
    return replace(headers, rows=updated_headers.drop("more"))


def _shard_size_sql(spark: SparkSession, row_count: int) -> str:
    """Return the SQL expression for a chart's target rows per shard.

    Headers may be replicated to every shard, so the task-based size has a lower bound of ``chart_headers`` rows.
    """
    core_based_size = row_count // (
        _SHARDS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    task_based_size = row_count // (
        _SHARDS_PER_TASK * (task_count_for_rows(spark, row_count) or 1)
    )
    return f"least({core_based_size + 1}, {SHARD_ROWS}, greatest({task_based_size + 1}, chart_headers))"


def plan_shards(calendar: DataFrame) -> Sized:
    """Materialize the calendar and add each chart's ``shard_count`` to its headers.

    The ``may_be_crowded`` total indicates whether any chart or list is large enough to contain a skewed track.
    """
    size_columns = expr_map(
        chart_rows=f"sum(header_rows) OVER ({CHART_WINDOW})",
        chart_headers=f"count(*) OVER ({CHART_WINDOW})",
    )
    headers = checkpoint_with_stats(
        calendar.withColumns(size_columns),
        rows="coalesce(sum(header_rows), 0)",
        may_be_crowded=f"count_if(chart_rows > {SHARD_ROWS} OR header_rows >= {CROWDED_TRACK_ROWS}) > 0",
    )
    shard_rows = _shard_size_sql(calendar.sparkSession, headers.totals["rows"])
    shard_count = expr_map(shard_count=f"chart_rows DIV {shard_rows} + 1")
    return replace(
        headers, rows=headers.rows.withColumns(shard_count).drop(*size_columns)
    )
