"""shopfloor: Spark jobs for a restaurant's loyalty data, a product catalogue,
sensor logs, table ingestion, and a shop's stock, checkout and billing.

Operators are plain functions from DataFrames to DataFrames (``shopfloor.operators``);
readers and writers live in ``shopfloor.sources``; column expressions shared by
several operators in ``shopfloor.functions``; complete jobs that read a folder of
tables, run operators and write their outputs in ``shopfloor.plans``; and
Structured Streaming jobs in ``shopfloor.streaming``.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
