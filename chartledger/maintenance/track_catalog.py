"""Persisted track catalog with one row per track."""

from pyspark.sql import DataFrame, SparkSession

from chartledger.functions.columns import expr_map, aggregate_each, aliased_exprs
from chartledger.keys import CHART_KEY
from chartledger.maintenance.merging import RANK_COLUMNS, MergedTable
from chartledger.models.placements import stage_placement_entries
from chartledger.sources.schemas import Schema
from chartledger.sources.tables import OverwriteTable

_METADATA_SCHEMA: Schema = {
    "track_name": "string",
    "artist_id": "string",
    "artist_name": "string",
    "primary_genre": "string",
    "release_date": "date",
}

# Also store the metadata's source chart, to break ties when merging later batches.
_CATALOG_SCHEMA: Schema = {
    "track_id": "string",
    **_METADATA_SCHEMA,
    "first_seen_at": "timestamp_ntz",
    "last_seen_at": "timestamp_ntz",
    "best_rank": "bigint",
    **dict.fromkeys(CHART_KEY, "string"),
}


class TrackCatalog(MergedTable):
    """Per-track stats across all charts, with metadata from the latest placement (lowest chart key breaks ties)."""

    source_columns = (*RANK_COLUMNS, *_METADATA_SCHEMA)

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.table = OverwriteTable(self.journal, "track_catalog", _CATALOG_SCHEMA)

    def read(self) -> DataFrame:
        return self.table.read().drop(*CHART_KEY)

    def _absorb(self, raw: DataFrame, version: str) -> None:
        initial_stats = expr_map(
            first_seen_at="feed_updated_at",
            last_seen_at="feed_updated_at",
            best_rank="chart_rank",
        )
        combined = (
            stage_placement_entries(raw)
            .withColumns(initial_stats)
            .select(*_CATALOG_SCHEMA)
            .union(self.table.read())
        )

        # Each track has few metadata variants, so the first aggregation leaves little data to shuffle.
        stats_aggs = [
            *aggregate_each("min", "first_seen_at", "best_rank"),
            *aggregate_each("max", "last_seen_at"),
        ]
        recency_key = aliased_exprs(
            newest="min(struct(TIMESTAMP_NTZ'1970-01-01' - last_seen_at, country, chart_type))"
        )
        variants = combined.groupBy("track_id", *_METADATA_SCHEMA).agg(
            *stats_aggs, *recency_key
        )
        placements = variants.groupBy("track_id", "newest").agg(
            *stats_aggs, *aggregate_each("min", *_METADATA_SCHEMA)
        )
        latest_metadata = aliased_exprs(
            **{
                name: f"min_by({name}, newest)"
                for name in (*_METADATA_SCHEMA, *CHART_KEY)
            }
        )
        self.table.write(
            placements.select("*", "newest.*")
            .groupBy("track_id")
            .agg(*stats_aggs, *latest_metadata),
            version,
        )
