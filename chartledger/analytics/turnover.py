"""Turnover and rank movement between consecutive chart snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.keys import CHART_KEY, SNAPSHOT_KEY
from chartledger.models.placements import PREVIOUS_RANK, build_movement_events
from chartledger.models.snapshots import FEED_TIME_WINDOW, CHART_WINDOW
from chartledger.operators.ranking import top_k
from chartledger.operators.sizing import task_count_for_rows


def with_rank_change(placements: DataFrame) -> DataFrame:
    """Add ``previous_chart_rank`` and ``rank_change``, both null if the track was not in the previous snapshot."""
    with_previous_rank = placements.withColumns(
        expr_map(previous_chart_rank=PREVIOUS_RANK)
    )
    return with_previous_rank.withColumns(
        expr_map(rank_change="previous_chart_rank - chart_rank")
    )


def find_top_movers(
    placements: DataFrame, top_n: int = 5, snapshot_count: int = 0
) -> DataFrame:
    """Find the largest rank gains and losses per snapshot. If given, ``snapshot_count`` sizes the shuffle partitions."""
    moves = with_rank_change(placements).where("rank_change != 0")
    moves = moves.withColumns(
        expr_map(
            direction="IF(rank_change > 0, 'up', 'down')", distance="abs(rank_change)"
        )
    )
    group_key = [*SNAPSHOT_KEY, "direction"]
    order_by = [desc("distance"), "chart_rank", "track_id"]
    if num_partitions := task_count_for_rows(
        placements.sparkSession, 2 * top_n * snapshot_count
    ):
        # Take a local top-k within each shard so that only those rows are shuffled.
        moves = top_k(
            moves, ["shard", *group_key], order_by, top_n, "position"
        ).repartition(num_partitions, *group_key)
    movers = top_k(moves, group_key, order_by, top_n, "position")
    return movers.select(
        *SNAPSHOT_KEY,
        "direction",
        "position",
        "track_id",
        "chart_rank",
        "previous_chart_rank",
        "rank_change",
    )


def _rank_band_sql(rank_col: str) -> str:
    return f"CASE WHEN {rank_col} <= 10 THEN 'top_10' WHEN {rank_col} <= 25 THEN 'top_25' ELSE nvl2({rank_col}, 'rest', 'out') END"


def compute_band_transitions(placements: DataFrame) -> DataFrame:
    """Count transitions between rank bands per chart, with each count's share of the source band's total."""
    events = build_movement_events(placements).where("movement_status != 'baseline'")
    band_cols = aliased_exprs(
        from_band=_rank_band_sql("previous_chart_rank"),
        to_band=_rank_band_sql("chart_rank"),
    )
    counts = events.groupBy(*CHART_KEY, *band_cols).agg(
        *aliased_exprs(transition_count="count(*)")
    )
    share = f"transition_count / sum(transition_count) OVER ({CHART_WINDOW}, from_band)"
    return counts.withColumns(expr_map(share=share))


def compute_snapshot_turnover(placements: DataFrame) -> DataFrame:
    """Compare each snapshot's membership and rank order with the previous one, skipping each chart's first snapshot."""
    rank_cols = "chart_rank, previous_chart_rank"
    snapshots = (
        with_rank_change(placements)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            *aliased_exprs(
                kept_count="count(previous_chart_rank)",
                entered_count="count_if(previous_chart_rank IS NULL)",
                # Spark's built-in corr raises an error when either rank column has zero variance.
                correlation=f"try_divide(regr_sxy({rank_cols}), sqrt(regr_sxx({rank_cols}) * regr_syy({rank_cols})))",
            )
        )
    )
    left_count = (
        f"lag(kept_count + entered_count) OVER ({FEED_TIME_WINDOW}) - kept_count"
    )
    similarity_cols = aliased_exprs(
        overlap="kept_count / (kept_count + entered_count + left_count)",
        rank_correlation="round(correlation, 9)",
    )
    turnover = snapshots.withColumns(expr_map(left_count=left_count)).where(
        "left_count IS NOT NULL"
    )
    return turnover.select(
        *SNAPSHOT_KEY, "kept_count", "entered_count", "left_count", *similarity_cols
    )


def find_churn_outliers(turnover: DataFrame, mad_multiplier: float = 4) -> DataFrame:
    """Filter ``compute_snapshot_turnover`` output to snapshots with churn far above their chart's median.

    Dispersion is measured by the median absolute deviation (MAD), which is robust to outliers.
    """
    return (
        turnover.select(
            *SNAPSHOT_KEY, *aliased_exprs(churn="entered_count + left_count")
        )
        .withColumns(expr_map(median_churn=f"median(churn) OVER ({CHART_WINDOW})"))
        .withColumns(
            expr_map(spread=f"median(abs(churn - median_churn)) OVER ({CHART_WINDOW})")
        )
        .where(f"churn > median_churn + {mad_multiplier} * greatest(spread, 1)")
    )
