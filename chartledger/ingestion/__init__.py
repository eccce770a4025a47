"""Ingest landed files into the raw table: validate, archive, flatten, and append once per chart and day."""
