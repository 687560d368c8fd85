"""Streaming jobs reach the batch result across micro-batches and a restart."""

from pyspark.sql import functions as F

from tessera.plans import fragments as FP
from tessera.plans import spatial as SP
from tessera.plans import streams
from tests.compare import duck_connection, duck_rows, spark_rows


def _chunks(spark, src_dir, name, key, parts):
    df = spark.read.parquet(f"{src_dir}/{name}.parquet")
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    step = (hi - lo) // parts + 1
    return [df.where((F.col(key) >= lo + i * step) & (F.col(key) < lo + (i + 1) * step)) for i in range(parts)]


def _deliver(chunks, folder):
    """Drop chunks into the table folder as new files, oldest first."""
    for chunk in chunks:
        chunk.coalesce(1).write.mode("append").parquet(folder)


CASES = [
    (streams.streaming_rating_ingest, FP.LOAD_RATING_LOG_SQL),
    (streams.streaming_range_fragments, FP.RANGE_FRAGMENT_SQL),
    (streams.streaming_round_robin_fragments, FP.ROUND_ROBIN_FRAGMENT_SQL),
    (streams.streaming_zone_counts, SP.HOT_ZONE_ANALYSIS_SQL),
    (streams.streaming_cell_counts, SP.CELL_COUNTS_SQL),
    (streams.streaming_hot_cells, SP.HOT_CELL_ANALYSIS_SQL),
    (streams.streaming_trip_dedupe, SP.DEDUPE_TRIPS_SQL),
    (streams.streaming_hourly_pickups, SP.TRIPS_PER_HOUR_SQL),
]


def test_stream_stop_and_restart_match_batch(spark, sf0001, workdir):
    tables = f"{workdir}/tables"
    logs = _chunks(spark, sf0001, "rating_log", "seq", 4)
    trips = _chunks(spark, sf0001, "trips", "trip_id", 4)
    spark.read.parquet(f"{sf0001}/zones.parquet").write.parquet(f"{tables}/zones.parquet")
    _deliver(logs[:2], f"{tables}/rating_log.parquet")
    _deliver(trips[:2], f"{tables}/trips.parquet")
    for job, _ in CASES:
        job(spark, tables, output_dir=f"{workdir}/{job.__name__}", max_files_per_trigger=1)
    # The job stopped; the rest of the table arrives and the job resumes.
    _deliver(logs[2:], f"{tables}/rating_log.parquet")
    _deliver(trips[2:], f"{tables}/trips.parquet")
    con = duck_connection(sf0001)
    for job, sql in CASES:
        got = spark_rows(job(spark, tables, output_dir=f"{workdir}/{job.__name__}", max_files_per_trigger=1))
        assert got == duck_rows(con, sql), job.__name__


def test_stream_rerun_adds_nothing(spark, sf0001, workdir):
    out = f"{workdir}/again"
    first = spark_rows(streams.streaming_zone_counts(spark, sf0001, output_dir=out))
    again = spark_rows(streams.streaming_zone_counts(spark, sf0001, output_dir=out))
    assert first == again
