"""The six warehouse models, the placements derived from them, and the dashboard queries.

raw entries -> stage_chart_entries -> chart_snapshots -> rank_history -> track_chart_history
track_chart_history -> current_track_momentum, chart_snapshot_summary
"""
