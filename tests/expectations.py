"""Assertions for results that no single SQL query determines: error bounds, accuracy and invariants."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pytest

from chartledger.predictions.queries import TRAINING_CUTOFF

CHART_KEY = ("country", "chart_type")
PLACEMENT_KEY = (*CHART_KEY, "feed_updated_at", "track_id")

Rows = list[dict]
ReferenceLoader = Callable[[str], Rows]


def index_by_key(rows: Rows, *key_columns: str) -> dict[tuple, dict]:
    """Index rows by the key columns, asserting that each key is unique."""
    indexed = {tuple(row[name] for name in key_columns): row for row in rows}
    assert len(indexed) == len(rows)
    return indexed


def pair_with_expected(
    rows: Rows, expected_rows: Rows, *key_columns: str
) -> list[tuple[dict, dict]]:
    """Pair actual and expected rows by key, asserting that both sides have the same keys."""
    actual = index_by_key(rows, *key_columns)
    expected = index_by_key(expected_rows, *key_columns)
    assert actual.keys() == expected.keys()
    return [(actual[key], expected[key]) for key in expected]


def exact_pagerank(
    nodes: list[str], weights: dict[tuple[str, str], float]
) -> dict[str, float]:
    """Compute PageRank with damping factor 0.85 by solving the full linear system."""
    size = len(nodes)
    transitions = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    transitions = np.array(
        [
            row / row.sum() if row.any() else np.full(size, 1 / size)
            for row in transitions
        ]
    ).reshape(size, size)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(size) - 0.85 * transitions.T, np.full(size, 0.15) / size
            ),
        )
    )


def assert_entries_deduplicated(rows: Rows, load_reference: ReferenceLoader) -> None:
    for row, duplicates in pair_with_expected(
        rows, load_reference("entry_copies"), *PLACEMENT_KEY, "chart_rank"
    ):
        assert row["ingested_at"] in duplicates["ingestion_times"]


def assert_reach_within_five_percent(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    for row, exact in pair_with_expected(
        rows, load_reference("weekly_reach"), "chart_type", "week"
    ):
        assert row["row_count"] == exact["row_count"]
        for column in ("track_count", "artist_count"):
            assert row[column] == pytest.approx(exact[column], rel=0.05, abs=2)


def assert_quantiles_within_tolerance(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    for row, exact in pair_with_expected(
        rows, load_reference("sorted_moves"), "chart_type", "week"
    ):
        moves, move_count = exact["moves"], row["move_count"]
        assert move_count == len(moves)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for column, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            positions = range(
                bisect_left(moves, row[column]) + 1,
                bisect_right(moves, row[column]) + 1,
            )
            assert any(
                abs(position - quantile * move_count) <= 0.005 * move_count + 1
                for position in positions
            )


def assert_frequent_artists_found(rows: Rows, load_reference: ReferenceLoader) -> None:
    actual, exact = (
        index_by_key(side, "chart_type", "artist_id")
        for side in (rows, load_reference("artist_row_counts"))
    )
    assert actual.keys() >= {
        key
        for key, row in exact.items()
        if row["row_count"] >= 0.01 * row["total_count"]
    }
    for key, row in actual.items():
        assert row["total_count"] == exact[key]["total_count"]
        assert (
            abs(row["estimated_count"] - exact[key]["row_count"])
            <= 0.005 * row["total_count"]
        )
        assert exact[key]["row_count"] >= 0.005 * row["total_count"]


def assert_similar_histories_found(rows: Rows, load_reference: ReferenceLoader) -> None:
    pair_key = ("chart_type", "country_a", "country_b")
    actual = index_by_key(rows, *pair_key)
    exact = index_by_key(load_reference("history_similarities"), *pair_key)
    similar_pairs = {key for key, row in exact.items() if row["similarity"] >= 0.6}
    assert len(similar_pairs & actual.keys()) >= int(0.9 * len(similar_pairs))
    for key, row in actual.items():
        assert 0.5 <= row["similarity"] == pytest.approx(exact[key]["similarity"])


def assert_influence_matches_pagerank(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    weights = {
        (row["country"], row["origin"]): row["weight"]
        for row in load_reference("debut_follows")
    }
    countries = sorted({row["country"] for row in load_reference("placed_snapshots")})
    assert sorted(row["country"] for row in rows) == countries
    exact = exact_pagerank(countries, weights)
    for row in rows:
        assert row["influence"] == pytest.approx(exact[row["country"]], abs=1e-9)
        assert row["follow_count"] == sum(
            weight
            for (_, origin), weight in weights.items()
            if origin == row["country"]
        )


def _pair_with_outcomes(rows: Rows, outcomes: Rows) -> list[tuple[dict, dict]]:
    pairs = pair_with_expected(
        rows,
        [row for row in outcomes if row["snapshot_date"] >= TRAINING_CUTOFF],
        *PLACEMENT_KEY,
    )
    assert all(row["chart_rank"] == outcome["chart_rank"] for row, outcome in pairs)
    return pairs


def assert_drop_predictions_beat_base_rate(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    outcomes = load_reference("placement_outcomes")
    for row, outcome in _pair_with_outcomes(rows, outcomes):
        assert 0 <= row["drop_probability"] <= 1
        assert row["dropped"] == (
            outcome["next_rank"] is None if outcome["next_date"] else None
        )
    training_labels = [
        row["next_rank"] is None
        for row in outcomes
        if row["next_date"] and row["next_date"] < TRAINING_CUTOFF
    ]
    labelled = np.array(
        [
            (row["drop_probability"], row["dropped"])
            for row in rows
            if row["dropped"] is not None
        ]
    )
    if min(len(training_labels), len(labelled)) >= 1_000:
        probabilities, dropped = labelled.T
        assert np.mean((probabilities - dropped) ** 2) <= 0.9 * np.mean(
            (np.mean(training_labels) - dropped) ** 2
        )


def assert_forecasts_beat_naive_baseline(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    outcomes = load_reference("placement_outcomes")
    for row, outcome in _pair_with_outcomes(rows, outcomes):
        assert row["predicted_rank"] >= 1
        assert row["actual_rank"] == outcome["third_rank"]
    labelled = [
        (row["predicted_rank"], row["chart_rank"], row["actual_rank"])
        for row in rows
        if row["actual_rank"]
    ]
    if len(outcomes) - len(rows) >= 10_000 and len(labelled) >= 2_000:
        predicted, baseline, actual = np.log(labelled).T
        assert np.mean((predicted - actual) ** 2) <= 0.92 * np.mean(
            (baseline - actual) ** 2
        )


def _within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def assert_clusters_converged(points: np.ndarray, labels: np.ndarray, k: int) -> None:
    """Assert that as many clusters as possible are used, equal points share one, and 99% of points are in the nearest."""
    distinct_points = set(map(tuple, points))
    assert set(labels) <= set(range(k))
    assert len(set(labels)) == min(k, len(distinct_points))
    assert len(set(zip(map(tuple, points), labels))) == len(distinct_points)
    cluster_ids, assignments = np.unique(labels, return_inverse=True)
    distances = np.array(
        [
            ((points - points[labels == cluster_id].mean(axis=0)) ** 2).sum(axis=1)
            for cluster_id in cluster_ids
        ]
    )
    assert (
        np.mean(
            distances[assignments, np.arange(len(points))]
            <= distances.min(axis=0) + 1e-12
        )
        >= 0.99
    )


def assert_clusters_improve_on_bands(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    for row, expected in pair_with_expected(
        rows, load_reference("debut_trajectories"), *CHART_KEY, "track_id"
    ):
        assert row["trajectory"] == expected["trajectory"]
    if rows:
        points = np.array([row["trajectory"] for row in rows])
        labels = np.array([row["cluster_id"] for row in rows])
        assert_clusters_converged(points, labels, 5)
        assert _within_cluster_sum_of_squares(
            points, labels
        ) <= _within_cluster_sum_of_squares(
            points, np.digitize(points.mean(axis=1), [0.2, 0.4, 0.6, 0.8])
        )


def assert_recommendations_beat_popularity(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    training_tracks = defaultdict(set)
    held_out_tracks = defaultdict(set)
    recommendations = defaultdict(list)
    for row in load_reference("numbered_placements"):
        split = (
            training_tracks
            if row["snapshot_date"] < TRAINING_CUTOFF
            else held_out_tracks
        )
        split[row["country"], row["chart_type"]].add(row["track_id"])
    for row in rows:
        recommendations[row["country"], row["chart_type"]].append(row)
    assert recommendations.keys() <= training_tracks.keys()

    popularity = Counter(
        track for tracks in training_tracks.values() for track in tracks
    )
    baseline_hits = 0
    for chart, tracks in training_tracks.items():
        candidates = sorted(
            popularity.keys() - tracks, key=lambda track: (-popularity[track], track)
        )
        baseline_hits += len(held_out_tracks[chart].intersection(candidates[:10]))
        assert sorted(row["position"] for row in recommendations[chart]) == list(
            range(1, len(candidates[:10]) + 1)
        )
        for (track,), row in index_by_key(recommendations[chart], "track_id").items():
            assert track in candidates
            assert row["entered"] == (track in held_out_tracks[chart])
    if len(training_tracks) >= 30:
        assert sum(row["entered"] for row in rows) >= 2 * baseline_hits


def assert_genres_beat_majority_baseline(
    rows: Rows, load_reference: ReferenceLoader
) -> None:
    genres_by_track = defaultdict(set)
    for row in load_reference("chart_placements"):
        genres_by_track[row["track_id"]] |= {row["primary_genre"]} - {None, "", "Music"}
    expected_rows = [
        {"track_id": track, "genre": min(genres, default=None)}
        for track, genres in genres_by_track.items()
    ]
    training_counts = Counter(
        row["genre"]
        for row in expected_rows
        if row["genre"] and row["track_id"][-1] not in "05"
    )
    for row, expected in pair_with_expected(rows, expected_rows, "track_id"):
        assert row["known_genre"] == expected["genre"]
        assert row["is_held_out"] == (
            expected["genre"] is not None and row["track_id"][-1] in "05"
        )
        assert row["predicted_genre"] in (training_counts or [None])
    held_out = [row for row in rows if row["is_held_out"]]
    if len(held_out) >= 100:
        majority_genre = min(
            training_counts, key=lambda genre: (-training_counts[genre], genre)
        )
        accuracy = np.mean(
            [row["predicted_genre"] == row["known_genre"] for row in held_out]
        )
        assert (
            accuracy
            >= np.mean([row["known_genre"] == majority_genre for row in held_out]) + 0.4
        )
