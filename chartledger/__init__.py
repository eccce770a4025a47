"""Ranked-chart analytics on Spark: from landed feed documents to validated history marts."""
