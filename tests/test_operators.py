"""Test the generic operators against brute-force results, with size limits lowered to exercise partitioning."""

from collections import Counter
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, repeat

from chartledger.operators import joins, repeats, set_similarity, sizing
from chartledger.operators.components import connected_components
from chartledger.operators.kmeans import kmeans
from chartledger.operators.pagerank import pagerank
from chartledger.operators.parsing import with_json_object
from chartledger.operators.ranking import ONE_TASK_ROWS, number_rows
from chartledger.operators.regression import fit_ridge
from tests.builders import make_dataframe, largest_task_share, values
from tests.expectations import assert_clusters_converged, exact_pagerank


def table(spark, rows, **schema: str):
    return make_dataframe(spark, [dict(zip(schema, row)) for row in rows], schema)


def test_parses_only_single_complete_json_objects(spark):
    valid_cases = {
        '{"n": 1}': 1,
        ' {"other": {"deep": []}, "n": 2}\r\n': 2,
        '{"n": [3]}': None,
        "{}": None,
    }
    invalid_cases = ["", "null", "7", '[{"n": 1}]', '{"n": 1', '{"n": 1}}']
    invalid_cases += ['{"n": 1},{}', '{"n": 1}]}', "{'n': 1}", '{"n": NaN}']
    parsed_df = with_json_object(
        table(spark, zip([*valid_cases, *invalid_cases]), text="string"),
        "found",
        "text",
        {"n": "bigint"},
    )
    assert (
        dict(values(parsed_df.where("found IS NOT NULL"), "text", "found.n"))
        == valid_cases
    )


@pytest.mark.parametrize("largest_group", [ONE_TASK_ROWS, ONE_TASK_ROWS + 1])
def test_row_numbers_are_consecutive_within_each_group(spark, largest_group):
    df = spark.range(3_000).selectExpr(
        "CASE id % 10 WHEN 0 THEN NULL WHEN 1 THEN 'few' ELSE 'hot' END AS key", "id"
    )
    numbered_rows = values(
        number_rows(df, ["key"], [desc("id")], "number", largest_group),
        "id",
        "key",
        "number",
    )
    counts_by_key = Counter()
    for _, key, row_number in reversed(numbered_rows):
        counts_by_key[key] += 1
        assert row_number == counts_by_key[key]
    assert counts_by_key.total() == 3_000


def test_repeat_rows_distributes_large_count_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK_ROWS", 10)
    counts = {"hot": 995, "one": 1, "none": 0}
    repeated_df = repeats.repeat_rows(
        table(spark, counts.items(), key="string", count="bigint"), "count", "copy"
    )
    assert values(repeated_df, "key", "copy") == [
        (key, index + 1) for key, count in counts.items() for index in range(count)
    ]
    assert largest_task_share(repeated_df) < 0.3


def test_salted_join_distributes_key_skewed_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(joins, "LANE_ROWS", 2)
    df = joins.with_group_size(
        spark.range(103).selectExpr("id DIV 100 AS key", "id"), ["key"], "size"
    )
    joined_df = joins.salted_join(
        df.withColumnRenamed("id", "a"),
        df.withColumnRenamed("id", "b"),
        ["key"],
        "size",
    )
    assert values(joined_df, "a", "b") == [
        (a, b) for a in range(103) for b in range(103) if a // 100 == b // 100
    ]
    assert largest_task_share(joined_df) < 0.3


def test_hot_key_stays_distributed_when_lookup_is_too_large_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1_000)
    keys_df = spark.range(0, 3_000, 1, 8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    group_sizes_df = joins.with_group_size(keys_df, ["key"], "size")
    assert values(group_sizes_df, "id", "size") == [
        (row_id, 1 if row_id % 3 else 1_000) for row_id in range(3_000)
    ]
    assert largest_task_share(group_sizes_df.where("size > 1")) < 0.2


def test_table_is_broadcast_only_within_byte_threshold(spark, monkeypatch):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1_000)
    small, large = (
        sizing.checkpoint_with_stats(
            spark.range(3).select(repeat(lit("é"), size).alias("text"))
        )
        for size in (1, 200)
    )
    assert (small.row_count, small.is_small, large.is_small) == (3, True, False)
    assert large.join_side is large.rows


def _overlapping_sets() -> dict[tuple[str, str], set[int]]:
    rng = Random(3)
    sets = {}
    for number in range(70):
        population = range(number % 4 * 6, number % 4 * 6 + rng.choice([3, 8, 20]))
        sample = rng.sample(
            population, rng.randint(len(population) // 2, len(population))
        )
        sets[rng.choice("xy"), f"set {number}"] = {99, *sample}
    boundary_sets = {("x", "half"): {200, 201}, ("x", "whole"): {200, 201, 202, 203}}
    return (
        sets
        | boundary_sets
        | {("x", f"copy {number}"): {200, 201} for number in range(3)}
    )


def _make_set_family(spark, sets: dict) -> set_similarity.SetFamily:
    members = [
        (*key, element) for key, elements in sets.items() for element in elements
    ]
    return set_similarity.SetFamily(
        table(spark, members, scope="string", owner="string", element="bigint")
    )


def _jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b)


@pytest.mark.parametrize(
    "search, threshold",
    [("exact", 0.5), ("exact", 0.3), ("exact", 1.0), ("minhash", 0.5)],
)
def test_similar_pairs_match_brute_force(spark, monkeypatch, search, threshold):
    monkeypatch.setattr(set_similarity, "PIECE_ELEMENTS", 3)
    monkeypatch.setattr(joins, "LANE_ROWS", 4)
    sets = _overlapping_sets()
    family = _make_set_family(spark, sets)
    pairs_df = (
        family.similar_pairs(threshold)
        if search == "exact"
        else family.likely_similar_pairs(threshold, 64, 2)
    )
    assert values(
        family.with_copies(pairs_df),
        "scope",
        "owner_a",
        "owner_b",
        "shared_count",
        "similarity",
    ) == [
        (*key_a, key_b[1], len(a & b), _jaccard(a, b))
        for (key_a, a), (key_b, b) in combinations(sorted(sets.items()), 2)
        if key_a[0] == key_b[0] and _jaccard(a, b) >= threshold
    ]


def _expected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return components


@pytest.mark.parametrize("threshold", [0.5, 0.7])
def test_grouping_matches_brute_force_despite_pair_pruning(
    spark, monkeypatch, threshold
):
    monkeypatch.setattr(set_similarity, "CROWD_SETS", 2)
    sets = _overlapping_sets()
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if a[0] == b[0] and _jaccard(sets[a], sets[b]) >= threshold
    ]
    expected = [
        (*key, min(group)[1], len(group))
        for key, group in _expected_components(sorted(sets), edges).items()
    ]
    groups_df = _make_set_family(spark, sets).groups(threshold)
    assert values(groups_df, *groups_df.columns) == expected


def test_connected_components_handles_long_chain_hub_and_isolated_nodes(spark):
    rng = Random(5)
    chain = rng.sample(range(300), 300)
    random_edges = [
        (rng.randrange(500, 600), rng.randrange(500, 600)) for _ in range(60)
    ]
    edges = [
        *pairwise(chain),
        *[(450, spoke) for spoke in range(400, 450)],
        *random_edges,
        *random_edges,
        (700, 700),
    ]
    expected = _expected_components(range(702), edges)
    components_df = connected_components(
        spark.range(702).toDF("node"), table(spark, edges, a="bigint", b="bigint")
    )
    assert values(components_df, *components_df.columns) == [
        (node, min(component), len(component)) for node, component in expected.items()
    ]


@pytest.mark.parametrize(
    "weights",
    [{}, {("a", "b"): 1, ("b", "a"): 1, ("c", "a"): 3, ("c", ""): 1}],
    ids=["no edges", "a closed cycle and a dead end"],
)
def test_pagerank_converges_to_fixed_point(spark, weights):
    nodes = ["", "a", "b", "c", "d"]
    weighted_edges = [(*edge, weight) for edge, weight in weights.items()]
    edges_df = table(
        spark, weighted_edges, source="string", target="string", weight="bigint"
    )
    scores_df = pagerank(table(spark, zip(nodes), node="string"), edges_df)
    assert dict(values(scores_df, "node", "score")) == pytest.approx(
        exact_pagerank(nodes, weights), abs=1e-9
    )


@pytest.mark.parametrize("distinct_points", [1, 3, 5, 40])
def test_kmeans_populates_all_clusters_from_single_initial_cluster(
    spark, distinct_points
):
    point_id_sql = f"id % {distinct_points}"
    points_df = spark.range(120).selectExpr(
        f"array(sin({point_id_sql}) / 10, cos(3 * ({point_id_sql})) / 10) AS point"
    )
    clustered_rows = points_df.withColumn(
        "cluster", kmeans(points_df, "point", 2, 5, lit(4))
    ).collect()
    assert_clusters_converged(
        np.array([row.point for row in clustered_rows]),
        np.array([row.cluster for row in clustered_rows]),
        5,
    )


def test_ridge_regression_fits_linear_data_and_predicts_zero_without_training_data(
    spark,
):
    df = spark.range(20_000).selectExpr(
        "sin(id) AS a", "cos(3 * id) AS b", "2 + 3 * a - b AS y"
    )
    assert (
        df.agg(F.max(F.abs(fit_ridge(df, ["a", "b"], "y") - col("y")))).first()[0]
        < 0.001
    )
    assert df.select(fit_ridge(df.limit(0), ["a", "b"], "y")).first()[0] == 0
