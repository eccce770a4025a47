"""Estimate a track's remaining chart lifetime from its rank, modeling each chart as a Markov chain over its ranks.

A typical chart is solved in a single task, which avoids a shuffle per iteration. A chart with
too many rows for one task is solved with iterative joins.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.keys import CHART_KEY
from chartledger.models.placements import NEXT_RANK, placement_calendar, placements_of
from chartledger.models.snapshots import IS_LATEST, CHART_WINDOW
from chartledger.operators.sizing import broadcast_if_small, repartition_by_key
from chartledger.sources.schemas import Schema, to_ddl
from chartledger.sources.scratch import measured, materialize_to_parquet

ONE_TASK_CHART_ROWS = 500_000

CHART_LIFETIME_SCHEMA: Schema = {
    "country": "string",
    "chart_type": "string",
    "chart_rank": "bigint",
    "observation_count": "bigint",
    "expected_snapshots": "double",
}


def _count_rank_transitions(
    placements: DataFrame, key: Sequence[str], row_count: int
) -> DataFrame:
    """Count rank-to-rank transitions per chart, partitioned by ``key``. Rank 0 means the track left the chart."""
    transitions = placements.withColumns(
        expr_map(next_rank=f"coalesce({NEXT_RANK}, 0)")
    ).where(f"NOT {IS_LATEST}")
    return (
        repartition_by_key(transitions, key, row_count)
        .groupBy(*CHART_KEY, "chart_rank", "next_rank")
        .agg(*aliased_exprs(times="count(*)"))
    )


def _solve_with_arrow(transitions: DataFrame, horizon: int) -> DataFrame:
    def solve_chart(chart_key: tuple, chart_transitions: pa.Table) -> pa.Table:
        rank, next_rank, counts = (
            chart_transitions[name].to_numpy()
            for name in ("chart_rank", "next_rank", "times")
        )
        ranks, rank_indices = np.unique(
            np.concatenate([rank, next_rank]), return_inverse=True
        )
        source, target = np.split(rank_indices, 2)
        observations = np.bincount(source, counts, len(ranks))
        transition_probs = (next_rank > 0) * counts / observations[source]
        lifetime = np.zeros(len(ranks))
        for _ in range(horizon):
            lifetime = np.bincount(
                source, transition_probs * (1 + lifetime[target]), len(ranks)
            )
        is_observed = observations > 0
        results = [
            ranks[is_observed],
            observations[is_observed].astype("int64"),
            np.minimum(lifetime[is_observed], horizon),
        ]
        return pa.table(
            [
                *(
                    pa.repeat(key_value, int(is_observed.sum()))
                    for key_value in chart_key
                ),
                *results,
            ],
            names=list(CHART_LIFETIME_SCHEMA),
        )

    return transitions.groupBy(*CHART_KEY).applyInArrow(
        solve_chart, to_ddl(CHART_LIFETIME_SCHEMA)
    )


def _solve_with_joins(transitions: DataFrame, horizon: int) -> DataFrame:
    transitions = materialize_to_parquet(transitions, "rank-transitions")
    lifetime_aggs = aliased_exprs(
        observation_count="sum(times)",
        expected_snapshots="sum(IF(next_rank > 0, times * (1 + coalesce(life_after, 0)), 0)) / sum(times)",
    )
    lifetimes = (
        transitions.withColumns(expr_map(life_after="0D"))
        .groupBy(*CHART_KEY, "chart_rank")
        .agg(*lifetime_aggs)
    )
    for _ in range(horizon - 1):
        next_rank_lifetimes = broadcast_if_small(
            lifetimes.select(
                *CHART_KEY,
                *aliased_exprs(next_rank="chart_rank", life_after="expected_snapshots"),
            )
        )
        lifetimes = (
            transitions.join(next_rank_lifetimes, [*CHART_KEY, "next_rank"], "left")
            .groupBy(*CHART_KEY, "chart_rank")
            .agg(*lifetime_aggs)
        )
    return lifetimes


def estimate_chart_lifetime(raw: DataFrame, horizon: int = 14) -> DataFrame:
    """Estimate, per chart and rank, for how many of the next ``horizon`` snapshots a track stays before dropping out."""
    chart_rows = expr_map(chart_rows=f"sum(header_rows) OVER ({CHART_WINDOW})")
    is_large = f"chart_rows > {ONE_TASK_CHART_ROWS}"
    calendar, row_counts = measured(
        placement_calendar(raw).withColumns(chart_rows),
        usual=f"coalesce(sum(IF({is_large}, 0, header_rows)), 0)",
        large=f"coalesce(sum(IF({is_large}, header_rows, 0)), 0)",
    )
    small_chart_placements = placements_of(raw, calendar.where(f"NOT {is_large}"))
    lifetimes = _solve_with_arrow(
        _count_rank_transitions(small_chart_placements, CHART_KEY, row_counts["usual"]),
        horizon,
    )
    if row_counts["large"]:
        large_chart_placements = placements_of(raw, calendar.where(is_large))
        transition_key = [*CHART_KEY, "chart_rank", "next_rank"]
        lifetimes = lifetimes.union(
            _solve_with_joins(
                _count_rank_transitions(
                    large_chart_placements, transition_key, row_counts["large"]
                ),
                horizon,
            )
        )
    return lifetimes
