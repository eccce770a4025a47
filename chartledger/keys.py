"""Composite keys used throughout the library."""

CHART_KEY = ("country", "chart_type")
CHART_TRACK_KEY = (*CHART_KEY, "track_id")
SNAPSHOT_KEY = (*CHART_KEY, "feed_updated_at")
PLACEMENT_KEY = (*SNAPSHOT_KEY, "track_id")
