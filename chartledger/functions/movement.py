"""Column expressions for rank scoring and track movement between consecutive snapshots."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from chartledger.functions.columns import expr_map, aliased_exprs
from chartledger.functions.folding import weighted_count_sql

# Maps each movement status to its dashboard label.
MOVEMENT_LABELS = {
    "baseline": "Baseline",
    "first_observed": "First observed",
    "re_entry": "Re-entry",
    "moved_up": "Rising",
    "moved_down": "Falling",
    "unchanged": "Unchanged",
    "dropped": "Dropped",
}
MOVEMENT_STATUSES = tuple(MOVEMENT_LABELS)
STATUS_COUNT_COLUMNS = tuple(f"{status}_count" for status in MOVEMENT_STATUSES)

SCORING_RANKS = 50


def movement_status() -> Column:
    """Derive the movement status of an event.

    Requires the columns ``is_charting_in_snapshot``, ``rank_change``, ``snapshot_number`` and ``seen_before``
    (whether the track has previously appeared in the chart).
    """
    rank_change_status = "CASE sign(rank_change) WHEN 1 THEN 'moved_up' WHEN -1 THEN 'moved_down' WHEN 0 THEN 'unchanged' END"
    entry_status = "IF(snapshot_number = 1, 'baseline', IF(seen_before, 're_entry', 'first_observed'))"
    return expr(
        f"IF(is_charting_in_snapshot, coalesce({rank_change_status}, {entry_status}), 'dropped')"
    )


def override_when_dropped(**expressions: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping that overrides the given columns in rows where the track is not charting."""
    return expr_map(
        **{
            name: f"IF(is_charting_in_snapshot, {name}, {value})"
            for name, value in expressions.items()
        }
    )


def movement_label(column: str) -> Column:
    """Map a status to its display label, passing unknown statuses through unchanged."""
    when_clauses = " ".join(
        f"WHEN '{status}' THEN '{label}'" for status, label in MOVEMENT_LABELS.items()
    )
    return expr(f"CASE {column} {when_clauses} ELSE {column} END")


def status_counts() -> list[Column]:
    """Build a ``<status>_count`` aggregate for each movement status, weighted by ``copies``."""
    return aliased_exprs(
        **{
            f"{status}_count": weighted_count_sql(f"movement_status = '{status}'")
            for status in MOVEMENT_STATUSES
        }
    )


def rank_points(column: str) -> Column:
    """Convert a rank to points: 50 for rank 1, down to 1 for rank 50, and 0 outside the top 50."""
    return expr(f"greatest({SCORING_RANKS + 1} - {column}, 0)")
