"""Spark-native analytics for movie ratings, fragmented rating logs, business
search and spatial / space-time hot-spot detection.

Every job is a batch (or Structured Streaming) DataFrame plan built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the parquet
scans and partially aggregates before every shuffle.
"""

__version__ = "0.1.0"
