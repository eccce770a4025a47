"""PageRank on a weighted graph."""

from math import isqrt

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.operators.sizing import broadcast_if_small, checkpoint_with_stats
from chartledger.sources.scratch import measured

_ITERATIONS_PER_CHECK = 8

# Random walk states include the prefixed node names and a hub state that handles all teleportation.
_HUB_STATE = "''"
_NODE_STATE_TEMPLATE = "'>' || {}"
_IS_NODE = "startswith(state, '>')"


def _transition_probabilities(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Return the probability of each state transition in the random walk.

    The hub makes each iteration a single join, with no total to collect. It retains half of its mass per
    iteration, which prevents oscillation without changing the nodes' relative scores.
    It reaches the nodes through relay states, limiting the fan-out to about ``sqrt(node_count)``.
    """
    out_weights = broadcast_if_small(
        edges.groupBy("source").agg(*aliased_exprs(total="sum(weight)"))
    )
    source_state = _NODE_STATE_TEMPLATE.format("source")
    target_state = _NODE_STATE_TEMPLATE.format("target")
    sources = nodes.selectExpr("node AS source").join(out_weights, "source", "left")
    edge_transitions = edges.join(out_weights, "source").selectExpr(
        source_state, target_state, f"{damping}D * weight / total"
    )
    to_hub = sources.selectExpr(
        source_state, _HUB_STATE, f"IF(total IS NULL, 1, 1 - {damping}D)"
    )
    relays = nodes.selectExpr(
        "node AS source", f"'<' || pmod(hash(node), {isqrt(node_count)}) AS relay"
    )
    relays = relays.withColumns(expr_map(served="count(*) OVER (PARTITION BY relay)"))
    to_relays = relays.selectExpr(
        _HUB_STATE, "relay", f"0.5D * served / {node_count}"
    ).distinct()
    from_hub = to_relays.union(relays.selectExpr("relay", source_state, "1D / served"))
    hub_self_loop = nodes.sparkSession.sql(f"SELECT {_HUB_STATE}, {_HUB_STATE}, 0.5D")
    return (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .toDF("state", "next_state", "chance")
    )


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` (a string) with its PageRank ``score``. Scores sum to 1.

    Edges have a ``source``, a ``target`` and a positive ``weight``. Teleportation is uniform across nodes, and
    dangling nodes always teleport. Iteration stops once the L1 change is within ``tolerance``.
    """
    sized_nodes = checkpoint_with_stats(nodes.select("node"))
    if not sized_nodes.row_count:
        return sized_nodes.rows.withColumns(expr_map(score="0D"))
    transitions = broadcast_if_small(
        _transition_probabilities(
            sized_nodes.rows, sized_nodes.row_count, edges, damping
        )
    )
    masses = (
        transitions.select("state")
        .distinct()
        .withColumns(expr_map(mass=f"IF({_IS_NODE}, 1D / {sized_nodes.row_count}, 0)"))
    )
    masses, metrics = measured(masses, change="sum(mass)")
    while metrics["change"] > tolerance:
        next_masses = masses.select("state", "mass")
        for _ in range(_ITERATIONS_PER_CHECK):
            contributions = next_masses.join(transitions, "state")
            next_masses = contributions.groupBy(*aliased_exprs(state="next_state")).agg(
                *aliased_exprs(mass="sum(mass * chance)")
            )
        masses, metrics = measured(
            next_masses.join(masses.selectExpr("state", "mass AS before"), "state"),
            change="sum(abs(mass - before))",
            on_nodes=f"sum(IF({_IS_NODE}, mass, 0))",
        )
    score_columns = aliased_exprs(
        node="substring(state, 2)", score=f"mass / {metrics['on_nodes']}D"
    )
    return masses.where(_IS_NODE).select(*score_columns)
