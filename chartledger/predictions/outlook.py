"""Drop risk and rank forecasts. The models train on data before a cutoff date and score placements on or after it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, greatest, lit

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.functions.times import local_date
from chartledger.keys import PLACEMENT_KEY
from chartledger.models.placements import (
    APPEARANCE_NUMBER,
    NEXT_RANK,
    PREVIOUS_RANK,
    placement_calendar,
    placements_of,
)
from chartledger.models.snapshots import CHART_WINDOW
from chartledger.models.timeline import TIMELINE_WINDOW, snapshot_offset_window
from chartledger.operators.regression import fit_ridge
from chartledger.operators.sizing import broadcast_if_small, checkpoint_with_stats
from chartledger.sources.scratch import materialize_to_parquet

# Relative ranks are binned into this many equal-width bands.
DEPTH_BANDS = 25

# Weight of the prior, in observations, when smoothing a drop rate towards the next coarser rate.
PRIOR_WEIGHT = 10


def _placements_with_relative_rank(raw: DataFrame) -> DataFrame:
    """Return placements with ``relative_rank``, the rank divided by the snapshot's maximum rank."""
    depth = expr_map(depth=f"max(deepest_rank) OVER ({CHART_WINDOW}, snapshot_number)")
    calendar = placement_calendar(raw).withColumns(
        {**depth, "next_date": local_date("next_feed_updated_at")}
    )
    return placements_of(raw, calendar).withColumns(
        expr_map(relative_rank="chart_rank / depth")
    )


def _smoothed_rate_sql(drop_count: str, observation_count: str, prior_rate: str) -> str:
    return f"(coalesce({drop_count}, 0) + {PRIOR_WEIGHT} * {prior_rate}) / (coalesce({observation_count}, 0) + {PRIOR_WEIGHT})"


def drop_risks(raw: DataFrame, cutoff: date) -> DataFrame:
    """Return the next-snapshot drop probability and the actual outcome for each placement on or after the cutoff.

    Relative rank carries nearly all of the predictive signal, so the model
    is a lookup table of drop rates by chart type and rank band.
    """
    outcome_exprs = aliased_exprs(
        band=f"ceil(relative_rank * {DEPTH_BANDS})",
        dropped=f"IF(next_date IS NULL, NULL, {NEXT_RANK} IS NULL)",
    )
    placements = _placements_with_relative_rank(raw).select(
        *PLACEMENT_KEY, "chart_rank", "snapshot_date", "next_date", *outcome_exprs
    )
    outcomes = materialize_to_parquet(placements, "drop-outcomes")

    training = outcomes.where(col("next_date") < cutoff)
    band_type_counts = checkpoint_with_stats(
        training.groupBy("band", "chart_type").agg(
            *aliased_exprs(drops="count_if(dropped)", seen="count(*)")
        ),
        base_rate="coalesce(try_divide(sum(drops), sum(seen)), 0)",
    )
    band_counts = band_type_counts.rows.groupBy("band").agg(
        *aliased_exprs(band_drops="sum(drops)", band_seen="sum(seen)")
    )
    probability_sql = _smoothed_rate_sql(
        "drops",
        "seen",
        _smoothed_rate_sql(
            "band_drops", "band_seen", f"{band_type_counts.totals['base_rate']}D"
        ),
    )
    return (
        outcomes.where(col("snapshot_date") >= cutoff)
        .join(band_type_counts.join_side, ["band", "chart_type"], "left")
        .join(broadcast_if_small(band_counts), "band", "left")
        .select(
            *PLACEMENT_KEY,
            "chart_rank",
            *aliased_exprs(drop_probability=probability_sql),
            "dropped",
        )
    )


def _rank_features() -> dict[str, str]:
    """Return SQL for a placement's point-in-time features. Ranks are log-scaled, and past ranks are relative to the current one."""
    recent_window = f"{TIMELINE_WINDOW} RANGE BETWEEN 3 PRECEDING AND CURRENT ROW"
    return {
        "level": "log_rank",
        "depth_share": "relative_rank",
        "last_step": f"coalesce(ln({PREVIOUS_RANK}) - log_rank, 0)",
        "recent_gap": f"avg(log_rank) OVER ({recent_window}) - log_rank",
        "career_gap": f"avg(log_rank) OVER ({TIMELINE_WINDOW}) - log_rank",
        "peak_gap": f"min(log_rank) OVER ({TIMELINE_WINDOW}) - log_rank",
        "novelty": f"1 / {APPEARANCE_NUMBER}",
        "entry_level": f"log_rank / {APPEARANCE_NUMBER}",
        "freshness": "IF(release_date <= snapshot_date, 3 / (3 + datediff(snapshot_date, release_date)), 0)",
    }


def rank_forecasts(raw: DataFrame, cutoff: date, horizon: int = 3) -> DataFrame:
    """Return the predicted and actual rank ``horizon`` snapshots ahead for each placement on or after the cutoff.

    A ridge regression predicts the change in log rank, conditional on the track still charting.
    """
    features = _rank_features()
    outcome_exprs = aliased_exprs(
        actual_rank=f"min(chart_rank) OVER ({snapshot_offset_window(horizon)})",
        outcome_date=f"min(snapshot_date) OVER ({snapshot_offset_window(horizon)})",
    )
    placements = _placements_with_relative_rank(raw).withColumns(
        expr_map(log_rank="ln(chart_rank)")
    )
    with_features = placements.select(
        *PLACEMENT_KEY,
        "chart_rank",
        "snapshot_date",
        *aliased_exprs(**features),
        *outcome_exprs,
    )
    is_training = col("outcome_date") < cutoff
    is_scored = col("snapshot_date") >= cutoff
    examples = materialize_to_parquet(
        with_features.where(is_training | is_scored), "rank-examples"
    )

    training = examples.where(is_training).withColumns(
        expr_map(change="ln(actual_rank) - level")
    )
    predicted = greatest(
        exp(fit_ridge(training, list(features), "change")) * col("chart_rank"), lit(1.0)
    )
    return examples.where(is_scored).select(
        *PLACEMENT_KEY, "chart_rank", predicted.alias("predicted_rank"), "actual_rank"
    )
