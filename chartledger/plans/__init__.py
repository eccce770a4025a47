"""End-to-end jobs: the warehouse build with its quality checks, and the daily run that feeds it."""
