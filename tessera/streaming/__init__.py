"""Structured Streaming versions of the ingest, fragment and count jobs.

Each job reads a table as a file stream and writes through ``foreachBatch``
sinks that commit once per micro-batch id, so a query restarted from its
checkpoint neither loses nor repeats a batch.
"""
