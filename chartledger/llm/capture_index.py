"""Build a global index of archived captures, ordered by URL key and time, with an external merge sort.

Each task sorts its input partition into a materialized run. The key space is then range-partitioned into
bounded sizes, and one task per range merges its segments of all runs with a loser tree. A range boundary can
fall within one URL's history, so a heavily captured URL is spread across tasks instead of causing skew.
"""

from collections.abc import Iterator
from itertools import count, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    trim,
    when,
)

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.llm.frames import pack_rows, materialize_with_metrics, unpack_rows
from chartledger.llm.loser_tree import merge_runs
from chartledger.operators.sizing import broadcast_if_small
from chartledger.sources.scratch import materialize_to_parquet

# Approximate maximum number of captures per merge task.
RANGE_CAPTURES = 100_000

_SORT_KEY = ("url_key", "micros", "path", "offset")
_URL_PATTERN = r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?([^/?#:]+)(?::(?:80|443)\b|(:\d+))?([^?#]*)\??([^#]*)"


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a SURT-style sort key, such as ``org,example)/page?a=1&b=2``.

    Ignores case, scheme, user info, ``www``, default ports, a trailing slash, the fragment and query parameter
    order. A value without a host is returned in lower case, and null maps to the empty string.
    """
    url = lower(trim(coalesce(url, lit(""))))
    host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in range(1, 5)
    )
    reversed_host = array_join(reverse(split(host, r"\.")), ",")
    sorted_query = regexp_replace(
        array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"
    )
    key = concat(
        reversed_host, port, lit(")/"), regexp_replace(path, "^/|/$", ""), sorted_query
    )
    return when(host != "", key).otherwise(url)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """K-way merge the sorted run segments in a partition. Each run's rows must be contiguous."""
    if not (batches := list(batches)):
        return
    captures = pa.Table.from_batches(batches)
    keys = list(zip(*(captures[name].to_pylist() for name in _SORT_KEY), count()))
    run_bounds = np.flatnonzero(
        np.diff(captures["run"].to_numpy(), prepend=-1, append=-1)
    )
    order = [
        key[-1]
        for key in merge_runs(
            [keys[start:stop] for start, stop in pairwise(run_bounds)]
        )
    ]
    merged = captures.select(["row", "url_key"]).take(order)
    yield from merged.append_column(
        "place", pa.array(np.arange(len(order)))
    ).to_batches()


def index_captures(records: DataFrame) -> DataFrame:
    """Add each record's ``url_key``, global ``index_position`` and position within its URL's history.

    Requires ``url``, ``captured_at``, ``path`` and ``offset``, which define the sort order with nulls first.
    ``index_position`` is a 0-based row number over all records. ``capture_number`` runs from 1 to
    ``capture_count`` within each key.
    """
    sort_cols = aliased_exprs(
        micros=f"coalesce(unix_micros(captured_at), {-(2**63)})",
        path="coalesce(path, '')",
        offset="coalesce(offset, -1)",
    )
    runs = pack_rows(
        records, url_key(col("url")).alias("url_key"), *sort_cols
    ).sortWithinPartitions(*_SORT_KEY)
    runs = runs.withColumns(
        expr_map(run="spark_partition_id()", place="monotonically_increasing_id()")
    )
    runs, metrics = materialize_with_metrics(runs, "capture-runs", captures="count(*)")

    num_partitions = max(
        ceil(metrics["captures"] / RANGE_CAPTURES),
        records.sparkSession.sparkContext.defaultParallelism,
    )
    run_segments = runs.repartitionByRange(
        num_partitions, *_SORT_KEY
    ).sortWithinPartitions("place")
    merged = run_segments.mapInArrow(
        _merge_range, runs.select("row", "url_key", "place").schema
    )
    merged = materialize_to_parquet(
        merged.withColumn("range", spark_partition_id()), "capture-index"
    )

    preceding_count = F.sum("count").over(Window.orderBy("range")) - col("count")
    range_offsets = (
        merged.groupBy("range").count().select("range", preceding_count.alias("start"))
    )
    indexed = merged.join(broadcast_if_small(range_offsets), "range").withColumns(
        expr_map(index_position="start + place")
    )
    url_stats = (
        indexed.groupBy("url_key")
        .agg(*aliased_exprs(first="min(index_position)", size="count(*)"))
        .where("size > 1")
    )
    capture_cols = expr_map(
        capture_number="coalesce(index_position - first, 0) + 1",
        capture_count="coalesce(size, 1)",
    )
    indexed = indexed.join(
        broadcast_if_small(url_stats), "url_key", "left"
    ).withColumns(capture_cols)
    return unpack_rows(indexed, ["url_key", "index_position", *capture_cols])
