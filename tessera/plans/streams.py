"""Streaming jobs run over a data folder's tables until every file has arrived.

Each job streams the raw table with an ``availableNow`` trigger, so it processes
what exists and stops; run with another trigger to keep it running. Sinks and
checkpoints go to ``output_dir`` (or a fresh shared work folder), and the
result is read back from the sink once the stream stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import fragments as FR
from tessera.plans.common import output_folder
from tessera.sources import batches
from tessera.sources.tables import read_table
from tessera.streaming import jobs
from tessera.streaming.sources import stream_table


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_rating_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-ingest")
    stream = stream_table(spark, tables_dir, "rating_log", max_files_per_trigger)
    _run(jobs.start_rating_ingest(stream, f"{out}/rows", f"{out}/quarantine", f"{out}/_checkpoint"))
    return jobs.read_rating_ingest(spark, f"{out}/rows")


def streaming_range_fragments(spark: SparkSession, tables_dir: str, n: int = 5,
                              output_dir: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-range")
    stream = stream_table(spark, tables_dir, "rating_log", max_files_per_trigger)
    _run(jobs.start_range_fragments(stream, f"{out}/range", f"{out}/_checkpoint", n))
    return FR.read_layout(spark, f"{out}/range").drop("fragment_name")


def streaming_round_robin_fragments(spark: SparkSession, tables_dir: str, n: int = 5,
                                    output_dir: str | None = None,
                                    max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-robin")
    stream = stream_table(spark, tables_dir, "rating_log", max_files_per_trigger)
    _run(jobs.start_round_robin_fragments(stream, f"{out}/round_robin", f"{out}/_checkpoint", n))
    return FR.read_layout(spark, f"{out}/round_robin").drop("fragment_name")


def streaming_zone_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-zones")
    stream = stream_table(spark, tables_dir, "trips", max_files_per_trigger)
    _run(jobs.start_zone_counts(stream, read_table(spark, tables_dir, "zones"), f"{out}/counts",
                                f"{out}/_checkpoint"))
    return batches.read_merged(spark, f"{out}/counts", jobs.ZONE_COUNT_SCHEMA)


def streaming_cell_counts(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-cells")
    stream = stream_table(spark, tables_dir, "trips", max_files_per_trigger)
    _run(jobs.start_cell_counts(stream, f"{out}/counts", f"{out}/_checkpoint"))
    return batches.read_merged(spark, f"{out}/counts", jobs.CELL_COUNT_SCHEMA)


def streaming_hot_cells(spark: SparkSession, tables_dir: str, k: int = 50, output_dir: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-hot-cells")
    stream = stream_table(spark, tables_dir, "trips", max_files_per_trigger)
    _run(jobs.start_hot_cells(stream, f"{out}/counts", f"{out}/top", f"{out}/_checkpoint", k))
    top = batches.read_merged(spark, f"{out}/top", jobs.TOP_CELLS_SCHEMA)
    return top.orderBy("rank").select("x", "y", "z")


def streaming_trip_dedupe(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-dedupe")
    stream = stream_table(spark, tables_dir, "trips", max_files_per_trigger)
    _run(jobs.start_trip_dedupe(stream, f"{out}/trips", f"{out}/_checkpoint"))
    return spark.read.parquet(f"{out}/trips")


def streaming_hourly_pickups(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    out = output_folder(spark, output_dir, "stream-hourly")
    stream = stream_table(spark, tables_dir, "trips", max_files_per_trigger)
    _run(jobs.start_hourly_pickups(stream, f"{out}/hours", f"{out}/_checkpoint"))
    return batches.read_merged(spark, f"{out}/hours", jobs.HOURLY_SCHEMA)
