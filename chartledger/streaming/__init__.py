"""Streaming tables maintained from the raw entries or the landing directory.

Charts are reloaded and backfilled days or months late, and no late row may be lost. A watermark
would drop such rows, and without one Spark's state store would hold all history on the executors.
Each micro-batch is therefore merged into a stored table and committed under its batch ID, which
keeps the merge idempotent when Spark replays a batch after a restart.
"""
