"""Test that the prediction models use all permitted data without leaking future or held-out data."""

import math
from collections import Counter, defaultdict
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from chartledger.functions.times import feed_time, utc_literal
from chartledger.keys import CHART_KEY, CHART_TRACK_KEY, PLACEMENT_KEY
from chartledger.models.placements import join_entries_to_calendar, placements_of
from chartledger.predictions.genres import predict_genres
from chartledger.predictions.next_entries import (
    DECAY_DAYS,
    PRIOR_CHARTS,
    next_entries,
    group_similar_charts,
)
from chartledger.predictions.outlook import drop_risks, rank_forecasts
from chartledger.predictions.queries import TRAINING_CUTOFF
from tests.builders import make_dataframe, march_time, make_snapshot, values


def _filter_before_feed_time(raw_df, cutoff):
    return raw_df.where(feed_time("feed_updated") < utc_literal(cutoff))


def _assert_no_future_leakage(raw_df, model, column: str) -> None:
    truncated_df, full_df = (
        model(df, TRAINING_CUTOFF)
        for df in (_filter_before_feed_time(raw_df, march_time(11)), raw_df)
    )
    assert (
        set()
        < set(values(truncated_df, *PLACEMENT_KEY, column))
        < set(values(full_df, *PLACEMENT_KEY, column))
    )


def test_drop_risks_do_not_depend_on_future_snapshots(messy_raw):
    _assert_no_future_leakage(messy_raw, drop_risks, "drop_probability")


def test_rank_forecasts_do_not_depend_on_future_snapshots(messy_raw):
    _assert_no_future_leakage(messy_raw, rank_forecasts, "predicted_rank")


def test_recommendations_do_not_depend_on_future_entries(messy_raw):
    before_cutoff_df = _filter_before_feed_time(messy_raw, march_time(9, 5))
    truncated_df, full_df = (
        next_entries(join_entries_to_calendar(df), TRAINING_CUTOFF)
        for df in (before_cutoff_df, messy_raw)
    )
    assert (
        values(truncated_df, *CHART_TRACK_KEY, "position")
        == values(full_df, *CHART_TRACK_KEY, "position")
        != []
    )


def test_recommendations_match_brute_force_scoring(spark, messy_raw):
    entries_df = join_entries_to_calendar(messy_raw)
    training_df = entries_df.where(col("snapshot_date") < TRAINING_CUTOFF)
    recency_by_chart = defaultdict(Counter)
    charts_by_bucket = defaultdict(list)
    for *chart, track, first_seen in (
        training_df.groupBy(*CHART_TRACK_KEY).agg(F.min("snapshot_date")).collect()
    ):
        recency_by_chart[*chart][track] = math.exp(
            (first_seen - TRAINING_CUTOFF).days / DECAY_DAYS
        )
    for row in group_similar_charts(training_df).collect():
        charts_by_bucket[row.bucket].append((row.country, row.chart_type))
    groups = [
        (charts, sum(map(recency_by_chart.get, charts), Counter()))
        for charts in charts_by_bucket.values()
    ]
    global_scores = sum(recency_by_chart.values(), Counter())

    def sort_key(chart, track):
        matching_groups = [
            (charts, scores)
            for charts, scores in groups
            if chart in charts and track in scores
        ]
        trend_scores = [
            scores[track] / (len(charts) + PRIOR_CHARTS)
            for charts, scores in matching_groups
        ]
        return (
            not trend_scores,
            -round(max(trend_scores, default=global_scores[track]), 9),
            track,
        )

    expected = [
        (*chart, position, track)
        for chart, chart_scores in recency_by_chart.items()
        for position, track in enumerate(
            sorted(
                global_scores.keys() - chart_scores.keys(), key=partial(sort_key, chart)
            )[:3],
            start=1,
        )
    ]
    assert values(
        next_entries(entries_df, TRAINING_CUTOFF, 3), *CHART_KEY, "position", "track_id"
    ) == sorted(expected)


def test_rare_genre_contributes_to_prediction(spark):
    def make_tracks(track_ids, genre, artist, country):
        return make_snapshot(
            march_time(1),
            track_ids,
            primary_genre=genre,
            artist_id=artist,
            country=country,
        )

    rows = make_tracks(
        [f"pop{number}x" for number in range(99)], "Pop", "other", "us"
    ) + make_tracks(["a"], "Rock", "one", "us")
    rows += make_tracks([f"jazz{number}x" for number in range(20)], "Jazz", "own", "de")
    rows += make_tracks(["unknown"], None, "own", "us")
    rows += make_tracks([f"rock{number}x" for number in range(20)], "Rock", "own", "fr")
    predictions_df = predict_genres(placements_of(make_dataframe(spark, rows)))
    assert values(predictions_df.where("track_id = 'unknown'"), "predicted_genre") == [
        "Rock"
    ]


def test_genre_predictions_do_not_depend_on_held_out_labels(messy_raw):
    relabeled_df = messy_raw.withColumn(
        "primary_genre", expr("IF(track_id RLIKE '[05]$', 'Polka', primary_genre)")
    )
    expected_df, actual_df = (
        predict_genres(placements_of(df)) for df in (messy_raw, relabeled_df)
    )
    assert values(expected_df, "track_id", "predicted_genre") == values(
        actual_df, "track_id", "predicted_genre"
    )
