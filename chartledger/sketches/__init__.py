"""Approximate aggregations with known error bounds, computed from sketches of bounded size."""
