"""The 52 data quality checks that the six models must pass, in model build order."""

from chartledger.functions.movement import MOVEMENT_STATUSES, STATUS_COUNT_COLUMNS
from chartledger.keys import PLACEMENT_KEY, SNAPSHOT_KEY
from chartledger.quality.checks import Expectations

_EVENT_REQUIRED_COLUMNS = (
    "chart_history_key",
    "track_id",
    "feed_updated_at",
    "movement_status",
)
_EVENT_KEY = {"chart_history_key": PLACEMENT_KEY}

MODEL_CHECKS = (
    Expectations(
        "stage_chart_entries",
        not_null=(
            "chart_rank",
            "track_id",
            "track_name",
            "artist_name",
            "country",
            "chart_type",
            "ingested_at",
        ),
    ),
    Expectations(
        "chart_snapshots",
        not_null=(
            "country",
            "chart_type",
            "feed_updated_at",
            "snapshot_number",
            "chart_size",
        ),
    ),
    Expectations(
        "rank_history",
        not_null=_EVENT_REQUIRED_COLUMNS,
        unique_keys=_EVENT_KEY,
        accepted_values={"movement_status": MOVEMENT_STATUSES},
        rows_of="track_chart_history",
    ),
    Expectations(
        "track_chart_history",
        not_null=(
            *_EVENT_REQUIRED_COLUMNS,
            "snapshot_number",
            "snapshot_date",
            "is_charting_in_snapshot",
            "is_latest_snapshot",
            "is_currently_charting",
            "chart_appearances_to_date",
        ),
        unique_keys=_EVENT_KEY,
        accepted_values={"movement_status": MOVEMENT_STATUSES},
    ),
    Expectations(
        "current_track_momentum",
        not_null=(
            "chart_history_key",
            "track_id",
            "current_rank",
            "movement_status",
            "movement_label",
            "best_rank_to_date",
            "chart_appearances_to_date",
        ),
        unique_keys=_EVENT_KEY,
        unique_in_chart=("track_id",),
        accepted_values={
            "movement_status": [
                status for status in MOVEMENT_STATUSES if status != "dropped"
            ]
        },
        rows_of="track_chart_history",
        where="is_currently_charting",
        renamed={"current_rank": "chart_rank"},
    ),
    Expectations(
        "chart_snapshot_summary",
        not_null=(
            "snapshot_key",
            "snapshot_number",
            "snapshot_date",
            "is_latest_snapshot",
            "charting_track_count",
            *[column for column in STATUS_COUNT_COLUMNS if column != "baseline_count"],
        ),
        unique_keys={"snapshot_key": SNAPSHOT_KEY},
    ),
)

# Fact columns that no check depends on, directly or through a mart. Validation-only runs can skip them.
UNCHECKED_FACT_COLUMNS = (
    "artist_id",
    "track_name",
    "artist_name",
    "primary_genre",
    "snapshot_selector",
    "previous_feed_updated_at",
    "ingested_at",
    "release_date",
    "days_since_release",
    "first_observed_at",
    "first_observed_date",
)
