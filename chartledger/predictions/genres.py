"""Predict a track's genre from its artists' other tracks and from the genre distribution of its charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, lit

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.ingestion.feeds import GENERIC_GENRE
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.ranking import top_k
from chartledger.operators.sizing import broadcast_if_small, checkpoint_with_stats
from chartledger.sources.scratch import materialize_to_parquet

# Tracks with these id suffixes are held out of training to measure prediction accuracy.
HOLDOUT_ID_SUFFIXES = ("0", "5")

# Additive smoothing, so a genre still scores when an artist or a chart has no track in it.
_BASE_VOTES, _BASE_TASTE = 0.1, 0.01


def _count_genre_votes(
    appearances: DataFrame, training: DataFrame, group_key: Sequence[str]
) -> DataFrame:
    """Return ``votes`` and ``share`` per genre for each track and each of its artists or charts."""
    track_groups = appearances.select("track_id", *group_key).distinct()
    votes = (
        track_groups.join(training, "track_id")
        .groupBy(*group_key, "genre")
        .agg(*aliased_exprs(votes="count(*)"))
    )
    shares = votes.withColumns(
        expr_map(share=f"votes / sum(votes) OVER (PARTITION BY {', '.join(group_key)})")
    )
    return track_groups.join(broadcast_if_small(shares), list(group_key))


def predict_genres(placements: DataFrame) -> DataFrame:
    """Return every track with its known genre, if any, and the genre predicted from the training set."""
    appearances = materialize_to_parquet(
        placements.select(*CHART_TRACK_KEY, "artist_id", "primary_genre").distinct(),
        "track-sightings",
    )
    known_genre = (
        f"min(IF(primary_genre IN ('', '{GENERIC_GENRE}'), NULL, primary_genre))"
    )
    is_held_out = (
        f"known_genre IS NOT NULL AND right(track_id, 1) IN {HOLDOUT_ID_SUFFIXES}"
    )
    track_aggs = aliased_exprs(
        known_genre=known_genre, charts="count(DISTINCT country, chart_type)"
    )
    tracks = checkpoint_with_stats(
        appearances.groupBy("track_id")
        .agg(*track_aggs)
        .withColumns(expr_map(is_held_out=is_held_out))
    )
    training = tracks.join_side.where("known_genre IS NOT NULL AND NOT is_held_out")
    training = training.selectExpr("track_id", "known_genre AS genre")

    artist_votes, chart_votes, most_common = run_concurrently(
        placements.sparkSession,
        lambda: _count_genre_votes(appearances, training, ["artist_id"]),
        lambda: _count_genre_votes(appearances, training, CHART_KEY),
        lambda: training.groupBy("genre")
        .count()
        .orderBy(desc("count"), "genre")
        .first(),
    )
    genre_scores = (
        artist_votes.selectExpr("track_id", "genre", "votes", "0D AS share")
        .union(chart_votes.selectExpr("track_id", "genre", "0L", "share"))
        .groupBy("track_id", "genre")
        .agg(*aliased_exprs(votes="sum(votes)", shares="round(sum(share), 9)"))
        .join(tracks.join_side, "track_id")
        .withColumns(
            expr_map(
                score=f"(votes + {_BASE_VOTES}D) * (shares / charts + {_BASE_TASTE}D)"
            )
        )
    )
    top_genres = top_k(
        genre_scores, ["track_id"], [desc("score"), "genre"], 1, "choice"
    ).select("track_id", "genre")
    predicted = coalesce(
        "genre", lit(most_common.genre if most_common else None)
    ).alias("predicted_genre")
    return tracks.rows.join(top_genres, "track_id", "left").select(
        "track_id", "known_genre", "is_held_out", predicted
    )
