"""Input schemas, declared as mappings from column name to Spark type."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

Schema = Mapping[str, str]

RAW_ENTRIES_SCHEMA: Schema = {
    "ingested_at": "string",
    "feed_updated": "string",
    "country": "string",
    "chart_title": "string",
    "chart_type": "string",
    "rank": "bigint",
    "track_id": "string",
    "track_name": "string",
    "artist_name": "string",
    "artist_id": "string",
    "release_date": "string",
    "kind": "string",
    "primary_genre": "string",
    "artist_url": "string",
    "track_url": "string",
    "artwork_url": "string",
    "content_advisory_rating": "string",
    "source_file": "string",
}

# One row per file in a folder. Used for both feed documents and JSON Lines files.
FILES_SCHEMA: Schema = {
    "file_name": "string",
    "modified_at": "timestamp_ntz",
    "payload": "string",
}

LOOKUPS_SCHEMA: Schema = {
    "lookup_id": "bigint",
    "country": "string",
    "chart_type": "string",
    "snapshot_date": "date",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def to_struct_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL struct type for a nested column."""
    return f"struct<{to_ddl(schema)}>"


def empty_dataframe(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return (
        spark.range(1)
        .selectExpr(
            *[
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in schema.items()
            ]
        )
        .limit(0)
    )
