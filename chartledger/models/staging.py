"""Cleaning and typing the raw entries.

All rows of a feed share their header: country, chart type, feed time and ingestion time. Reading
those texts is the costliest part of staging, so the batch jobs first reduce the raw table to its
distinct headers, read each once, and look the result up for every row. The lookup also carries
whatever else is known per snapshot, such as its number in the chart, at no further cost.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, expr, lower

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.functions.text import trimmed
from chartledger.functions.times import feed_time, full_date, ingestion_time, to_utc_ntz
from chartledger.operators.joins import look_up
from chartledger.operators.parsing import with_column_evaluated_once
from chartledger.operators.sizing import Sized, broadcast_if_small

STAGED_COLUMNS = (
    "chart_rank",
    "artist_name",
    "track_name",
    "track_id",
    "artist_id",
    "release_date",
    "primary_genre",
    "country",
    "chart_title",
    "chart_type",
    "media_kind",
    "artist_url",
    "track_url",
    "artwork_url",
    "content_advisory_rating",
    "ingested_at",
    "feed_updated_at",
    "source_file",
)

# The feed's misspelt advisory rating and what it stands for.
MISSPELT_RATING = "Explict"
EXPLICIT_RATING = "Explicit"

# The raw columns of a header, and the names under which header tables keep their text.
HEADER_TEXT_COLUMNS = {
    "country": "country_text",
    "chart_type": "chart_type_text",
    "feed_updated": "feed_updated_text",
}
LOAD_TEXT_COLUMNS = {**HEADER_TEXT_COLUMNS, "ingested_at": "ingested_at_text"}

# Joins rows to the one row per key of a table of headers.
HeaderJoin = Callable[[DataFrame, Sized, Sequence[str]], DataFrame]
_LOOKUP_JOIN: HeaderJoin = partial(look_up, weight="header_rows")


def staged_chart_columns(
    country: str = "country", chart_type: str = "chart_type"
) -> dict[str, Column]:
    """The chart that a raw row or a lookup names."""
    return {"country": lower(trimmed(country)), "chart_type": trimmed(chart_type)}


def with_feed_time(raw: DataFrame) -> DataFrame:
    """Add ``feed_updated_at``, and ``is_unreadable``, which says that a feed time is there but can't be read."""
    timed = with_column_evaluated_once(
        raw, "feed_updated_at", feed_time("feed_updated")
    )
    return timed.withColumns(
        expr_map(is_unreadable="feed_updated IS NOT NULL AND feed_updated_at IS NULL")
    )


def _staged_entry_columns() -> dict[str, Column]:
    rating = "content_advisory_rating"
    return {
        **{
            name: trimmed(name)
            for name in ("artist_name", "track_name", "primary_genre", "chart_title")
        },
        "media_kind": trimmed("kind"),
        "chart_rank": expr("bigint(rank)"),
        "release_date": full_date("release_date"),
        rating: expr(
            f"IF({rating} = '{MISSPELT_RATING}', '{EXPLICIT_RATING}', {rating})"
        ),
    }


def stage_rows(raw: DataFrame) -> DataFrame:
    """The staging model, row by row: it runs no job, so it also serves streams and views.

    Repeats are kept. Only rows with an unreadable feed time are left out; a null one stays null.
    """
    cleaned = {
        **staged_chart_columns(),
        **_staged_entry_columns(),
        "ingested_at": ingestion_time("ingested_at"),
    }
    return (
        with_feed_time(raw)
        .where("NOT is_unreadable")
        .withColumns(cleaned)
        .select(*STAGED_COLUMNS)
    )


def stage_entries(raw: DataFrame, loads: Sized) -> DataFrame:
    """The rows of ``stage_rows``, faster where their ``load_headers`` are at hand and fit a broadcast."""
    return (
        stage_entries_for_headers(raw, loads).select(*STAGED_COLUMNS)
        if loads.is_small
        else stage_rows(raw)
    )


def parse_headers(grouped: DataFrame) -> DataFrame:
    """Stage the header columns of grouped raw rows and keep their text; ``is_unreadable`` flags what staging drops."""
    texts = {
        kept: name
        for name, kept in LOAD_TEXT_COLUMNS.items()
        if name in grouped.columns
    }
    staged = {**expr_map(**texts), **staged_chart_columns()}
    if "ingested_at" in grouped.columns:
        staged["ingested_at"] = ingestion_time("ingested_at")
    return with_feed_time(grouped).withColumns(staged).drop("feed_updated")


def filter_valid_headers(headers: DataFrame) -> DataFrame:
    """Of ``read_headers``, those that staging accepts."""
    return headers.where("NOT is_unreadable").drop("is_unreadable")


def get_feed_headers(raw: DataFrame) -> DataFrame:
    """One row per distinct way in which a snapshot is named: the text, the snapshot and the size of its list."""
    sizes = aliased_exprs(header_rows="count(*)", deepest_rank="max(rank)")
    return filter_valid_headers(
        parse_headers(raw.groupBy(*HEADER_TEXT_COLUMNS).agg(*sizes))
    )


def get_all_load_headers(raw: DataFrame) -> DataFrame:
    """``read_headers`` for every load, with its ``header_rows`` and the ``entry_count`` of those with a track id."""
    return parse_headers(
        raw.groupBy(*LOAD_TEXT_COLUMNS).agg(
            *aliased_exprs(header_rows="count(*)", entry_count="count(track_id)")
        )
    )


def get_valid_load_headers(raw: DataFrame) -> DataFrame:
    """The loads that staging accepts: ``feed_headers`` split by ingestion time, with their sizes."""
    return filter_valid_headers(get_all_load_headers(raw))


def stage_entries_for_headers(
    raw: DataFrame, headers: Sized, join: HeaderJoin = _LOOKUP_JOIN
) -> DataFrame:
    """The staged rows whose header is in ``headers``, with any further columns that it has.

    ``headers`` are some or all of the rows' ``feed_headers`` or ``load_headers``.
    """
    texts = {
        name: kept
        for name, kept in LOAD_TEXT_COLUMNS.items()
        if kept in headers.rows.columns
    }
    cleaned = _staged_entry_columns()
    if "ingested_at" not in texts:
        cleaned["ingested_at"] = ingestion_time("ingested_at")
    rows = join(raw.withColumnsRenamed(texts), headers, list(texts.values()))
    further = [
        name
        for name in rows.columns
        if name not in (*raw.columns, *texts.values(), *STAGED_COLUMNS)
    ]
    return rows.withColumns(cleaned).select(*STAGED_COLUMNS, *further)


def unreadable_entries(raw: DataFrame) -> DataFrame:
    """The raw rows that staging leaves out."""
    texts = with_feed_time(raw.select("feed_updated").distinct()).where("is_unreadable")
    return raw.join(
        broadcast_if_small(texts.select("feed_updated")), "feed_updated", "left_semi"
    ).select(*raw.columns)


def with_build_time(rows: DataFrame) -> DataFrame:
    """Add ``built_at``, the UTC time at which the rows are computed."""
    return rows.withColumn("built_at", current_timestamp()).withColumn(
        "built_at", to_utc_ntz("built_at")
    )
