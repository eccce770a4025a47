"""Detect late-arriving snapshots and compute the changes caused by backfilling them."""

from pyspark.sql import DataFrame

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.functions.times import epoch_micros
from chartledger.keys import CHART_KEY, PLACEMENT_KEY, SNAPSHOT_KEY
from chartledger.models.placements import (
    build_movement_events,
    filter_placement_candidates,
    placements_of,
)
from chartledger.models.snapshots import (
    CHART_WINDOW,
    adjacent_snapshot_max_sql,
    number_snapshots,
)
from chartledger.models.staging import get_valid_load_headers
from chartledger.operators.concurrency import run_concurrently
from chartledger.operators.sizing import broadcast_if_small
from chartledger.sources.scratch import reliable_checkpoint

_MICROS_PER_SECOND = 1_000_000


def _flag_late_loads(raw: DataFrame) -> DataFrame:
    """Return the loads that have placements, with their snapshot's first ingestion time and an ``is_late`` flag."""
    prior_arrivals_window = f"{CHART_WINDOW} ORDER BY arrival RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        get_valid_load_headers(filter_placement_candidates(raw))
        .repartition(*CHART_KEY)
        .withColumns(
            expr_map(
                first_ingested_at=f"min(ingested_at) OVER ({CHART_WINDOW}, feed_updated_at)"
            )
        )
        .withColumn("arrival", epoch_micros("first_ingested_at"))
        .withColumns(
            expr_map(
                newest_known_at=f"max(nvl2(arrival, feed_updated_at, NULL)) OVER ({prior_arrivals_window})"
            )
        )
        .withColumns(
            expr_map(is_late="coalesce(newest_known_at > feed_updated_at, false)")
        )
    )


def find_late_arrivals(raw: DataFrame) -> DataFrame:
    """Return snapshots first ingested after a newer snapshot of the same chart, with their delay in whole seconds."""
    late_loads = (
        _flag_late_loads(raw)
        .where("is_late")
        .withColumn("published", epoch_micros("feed_updated_at"))
    )
    # Feed timestamps have second precision, so only the arrival time needs rounding down.
    delay_sql = f"(arrival - pmod(arrival, {_MICROS_PER_SECOND}) - published) DIV {_MICROS_PER_SECOND}"
    return late_loads.select(
        *SNAPSHOT_KEY,
        "first_ingested_at",
        "newest_known_at",
        *aliased_exprs(delay_seconds=delay_sql),
    ).distinct()


def compute_backfill_changes(raw: DataFrame) -> DataFrame:
    """Return the movement events that are added, removed or changed by backfilling late snapshots.

    Only charts with a late snapshot are recomputed. Outside a late snapshot and its successor, the only possible
    change is whether a track entering the chart has charted before, so no other rows are compared.
    """
    affected_flag = expr_map(is_affected=f"bool_or(is_late) OVER ({CHART_WINDOW})")
    calendar = reliable_checkpoint(
        number_snapshots(
            _flag_late_loads(raw).withColumns(affected_flag).where("is_affected")
        )
    )
    late_or_successor_flag = expr_map(
        is_disturbed=f"is_late OR {adjacent_snapshot_max_sql('is_late', 'PRECEDING')}"
    )
    affected_snapshots = (
        calendar.withColumns(late_or_successor_flag)
        .where("is_disturbed")
        .select(*SNAPSHOT_KEY, "is_disturbed")
        .distinct()
    )
    on_time_placements, all_placements, affected_snapshots = run_concurrently(
        raw.sparkSession,
        lambda: placements_of(raw, number_snapshots(calendar.where("NOT is_late"))),
        lambda: placements_of(raw, calendar),
        lambda: broadcast_if_small(affected_snapshots),
    )

    def select_events_to_compare(placements: DataFrame, prefix: str) -> DataFrame:
        events = build_movement_events(placements).join(
            affected_snapshots, list(SNAPSHOT_KEY), "left"
        )
        prefixed_columns = (
            f"movement_status AS {prefix}_status",
            f"previous_chart_rank AS {prefix}_previous_rank",
        )
        return events.where("is_disturbed OR previous_chart_rank IS NULL").selectExpr(
            *PLACEMENT_KEY, *prefixed_columns
        )

    change_type_sql = "CASE WHEN old_status IS NULL THEN 'added' WHEN new_status IS NULL THEN 'removed' ELSE 'changed' END"
    return (
        select_events_to_compare(on_time_placements, "old")
        .join(
            select_events_to_compare(all_placements, "new"), list(PLACEMENT_KEY), "full"
        )
        .where(
            "NOT (old_status <=> new_status AND old_previous_rank <=> new_previous_rank)"
        )
        .withColumns(expr_map(change_type=change_type_sql))
        .select(
            *PLACEMENT_KEY,
            "change_type",
            "old_status",
            "new_status",
            "old_previous_rank",
            "new_previous_rank",
        )
    )
