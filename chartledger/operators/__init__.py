"""Generic, skew-tolerant DataFrame operators with no chart-specific logic."""
