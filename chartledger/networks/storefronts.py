"""Storefront similarity and influence."""

from pyspark.sql import DataFrame

from chartledger.functions.columns import aggregate_each, aliased_exprs
from chartledger.keys import CHART_TRACK_KEY
from chartledger.operators.pagerank import pagerank
from chartledger.operators.set_similarity import SetFamily
from chartledger.operators.sizing import broadcast_if_small
from chartledger.sources.scratch import reliable_checkpoint, materialize_to_parquet

SIMILARITY_THRESHOLD = 0.5

# A pair collides in at least one LSH band with probability 99.4% at similarity 0.6, and under 0.1% at 0.1.
HISTORY_BANDS, HASHES_PER_BAND = 64, 5


def _track_sets(entries: DataFrame) -> SetFamily:
    return SetFamily(
        entries.select(
            *aliased_exprs(scope="chart_type", owner="country", element="track_id")
        ).distinct()
    )


def _to_chart_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed(
        {"scope": "chart_type", "owner_a": "country_a", "owner_b": "country_b"}
    )


def find_similar_chart_pairs(
    entries: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return all pairs of charts of the same type whose track sets have a similarity of at least ``threshold``."""
    track_sets = _track_sets(entries)
    return _to_chart_pairs(track_sets.with_copies(track_sets.similar_pairs(threshold)))


def find_approx_similar_chart_pairs(
    entries: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Approximate ``find_similar_chart_pairs`` for large track sets. May miss pairs, but those returned are exact."""
    track_sets = _track_sets(entries)
    return _to_chart_pairs(
        track_sets.with_copies(
            track_sets.likely_similar_pairs(threshold, HISTORY_BANDS, HASHES_PER_BAND)
        )
    )


def assign_markets(
    entries: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Assign each chart to a market: its connected component in the ``find_similar_chart_pairs`` graph."""
    components = _track_sets(entries).groups(threshold)
    market_columns = aliased_exprs(
        country="node",
        chart_type="scope",
        market_id="component",
        market_size="component_size",
    )
    return components.select(*market_columns)


def compute_storefront_influence(entries: DataFrame) -> DataFrame:
    """Compute each country's PageRank from numbered entries, with edges from a track's later debuts to its first."""
    min_exprs = aggregate_each("min", "feed_updated_at", "snapshot_number")
    first_appearances = materialize_to_parquet(
        entries.groupBy(*CHART_TRACK_KEY).agg(*min_exprs), "arrivals"
    )
    debuts = first_appearances.where("snapshot_number > 1")
    first_country = aliased_exprs(
        target="min(struct(feed_updated_at, country)).country"
    )
    origins = debuts.groupBy("track_id", "chart_type").agg(*first_country)
    edges = reliable_checkpoint(
        debuts.join(broadcast_if_small(origins), ["track_id", "chart_type"])
        .where("country != target")
        .groupBy(*aliased_exprs(source="country"), "target")
        .agg(*aliased_exprs(weight="count(*)"))
    )
    scores = pagerank(first_appearances.selectExpr("country AS node").distinct(), edges)
    follow_counts = edges.groupBy(*aliased_exprs(node="target")).agg(
        *aggregate_each("sum", "weight")
    )
    influence_columns = aliased_exprs(
        country="node", follow_count="coalesce(weight, 0)", influence="score"
    )
    return scores.join(follow_counts, "node", "left").select(*influence_columns)
