"""Entity resolution for track ids that refer to the same song."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower

from chartledger.functions.columns import aliased_exprs
from chartledger.operators.components import connected_components
from chartledger.operators.sizing import broadcast_if_small
from chartledger.sources.scratch import reliable_checkpoint

_SONG_KEY = ["artist_id", "title"]


def group_tracks_by_song(entries: DataFrame) -> DataFrame:
    """Group the track ids in staged entries that ever shared an artist and title, directly or transitively.

    Each id is linked only to the minimum id for its title, so the edge count is linear in the number of ids.
    """
    name_variants = (
        entries.where("track_id IS NOT NULL")
        .select("track_id", "artist_id", "track_name")
        .distinct()
    )
    titles = reliable_checkpoint(
        name_variants.select(
            "track_id", "artist_id", lower("track_name").alias("title")
        )
    )
    songs = (
        titles.where("title != ''")
        .groupBy(*_SONG_KEY)
        .agg(*aliased_exprs(b="min(track_id)", last="max(track_id)"))
    )
    edges = titles.withColumnRenamed("track_id", "a").join(
        broadcast_if_small(songs.where("b < last")), _SONG_KEY
    )
    components = connected_components(
        titles.selectExpr("track_id AS node").distinct(), edges
    )
    return components.toDF("track_id", "group_id", "group_size")
