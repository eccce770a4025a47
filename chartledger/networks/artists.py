"""Artist co-occurrence in the top ranks of a chart."""

from pyspark.sql import DataFrame

from chartledger.functions.columns import aliased_exprs
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.models.placements import select_top_placements
from chartledger.operators.joins import salted_join, with_group_size
from chartledger.operators.sizing import broadcast_if_small
from chartledger.sources.scratch import materialize_to_parquet

_PAIR_KEY = ("artist_a", "artist_b")


def count_artist_cooccurrences(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Count the snapshots and charts in which each pair of artists appears together in the top ``top_n``.

    Each co-occurrence is generated once and aggregated immediately. A snapshot's top 10 yields at most
    45 pairs unless ranks are tied; snapshots with many ties are split across tasks.
    """
    top_placements = select_top_placements(
        raw, top_n, lambda placements: placements.where(f"chart_rank <= {top_n}")
    )
    top_artists = materialize_to_parquet(
        top_placements.select(*SNAPSHOT_KEY, "artist_id").dropna().distinct(),
        "top-artists",
    )
    artists_with_counts = with_group_size(top_artists, SNAPSHOT_KEY, "artists")
    left, right = (
        artists_with_counts.withColumnRenamed("artist_id", name) for name in _PAIR_KEY
    )
    pairs = (
        salted_join(left, right, SNAPSHOT_KEY[::-1], "artists")
        .where("artist_a < artist_b")
        .groupBy(*_PAIR_KEY)
        .agg(
            *aliased_exprs(
                snapshot_count="count(*)",
                chart_count=f"count(DISTINCT {', '.join(CHART_KEY)})",
            )
        )
    )
    artist_totals = broadcast_if_small(top_artists.groupBy("artist_id").count())
    affinity = aliased_exprs(
        affinity="snapshot_count / (total_a + total_b - snapshot_count)"
    )
    return (
        pairs.join(artist_totals.toDF("artist_a", "total_a"), "artist_a")
        .join(artist_totals.toDF("artist_b", "total_b"), "artist_b")
        .select(*pairs.columns, *affinity)
    )
