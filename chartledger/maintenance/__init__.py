"""Incremental table maintenance for new and late-arriving loads, without full rebuilds."""
