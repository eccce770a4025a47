"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected components in MapReduce and beyond", 2014. The algorithm converges in
a logarithmic number of iterations even on a long chain, and the edge count never grows. A node's
neighbours are aggregated rather than collected into a list, so high-degree nodes do not cause skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.operators.sizing import broadcast_if_small, checkpoint_with_stats
from chartledger.sources.scratch import reliable_checkpoint


def _contract_to_stars(
    edges: DataFrame, scope: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Rewire edges until each points to its component's minimum node, and return them with the node degrees."""
    directed_edges = edges.where("a != b").selectExpr(
        *scope, "greatest(a, b) AS child", "least(a, b) AS parent"
    )
    while True:
        current_edges = reliable_checkpoint(directed_edges.distinct())
        adjacency = current_edges.selectExpr(
            *scope, "stack(2, child, parent, parent, child) AS (node, other)"
        )
        node_stats = checkpoint_with_stats(
            adjacency.groupBy(*scope, "node").agg(
                *aliased_exprs(least="least(min(other), node)", degree="count(*)")
            ),
            unsettled="count_if(least < node AND degree > 1)",
        )
        if not node_stats.totals["unsettled"]:
            return current_edges, node_stats.join_side

        # Large-star: connect each child to the minimum node in its parent's neighbourhood.
        large_star_edges = current_edges.join(
            node_stats.join_side.withColumnRenamed("node", "parent"), [*scope, "parent"]
        )
        # Small-star: connect each child and all its parents to the minimum parent.
        min_parents = broadcast_if_small(
            large_star_edges.groupBy(*scope, "child").agg(
                *aliased_exprs(lowest="min(least)")
            )
        )
        small_star_columns = aliased_exprs(
            child="IF(least = lowest, child, least)", parent="lowest"
        )
        directed_edges = large_star_edges.join(min_parents, [*scope, "child"]).select(
            *scope, *small_star_columns
        )


def connected_components(
    nodes: DataFrame, edges: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by its minimum node, and the ``component_size``.

    Edges are undirected and connect nodes ``a`` and ``b`` within the same ``scope``.
    """
    star_edges, degrees = _contract_to_stars(edges, scope)
    return (
        nodes.join(
            star_edges.withColumnRenamed("child", "node"), [*scope, "node"], "left"
        )
        .withColumns(expr_map(component="coalesce(parent, node)"))
        .join(
            degrees.withColumnRenamed("node", "component"),
            [*scope, "component"],
            "left",
        )
        .select(
            *scope,
            "node",
            "component",
            *aliased_exprs(component_size="coalesce(degree, 0) + 1")
        )
    )
