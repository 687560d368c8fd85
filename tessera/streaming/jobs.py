"""Streaming jobs. Each ``start_*`` function takes a streaming DataFrame of raw
rows and returns the running ``StreamingQuery``; each ``read_*`` function reads
the job's current result back as a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.cells import DEFAULT_GRID, Grid
from tessera.operators import fragments as FR
from tessera.operators import hotspots, spatial
from tessera.plans.spatial import hourly_counts
from tessera.sources import batches
from tessera.sources.rating_log import RATING_COLUMNS, parse_rating_lines
from tessera.sources.trips import load_trips
from tessera.sources.zones import load_zones

LOG_SCHEMA = "seq BIGINT, userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT"
QUARANTINE_SCHEMA = "seq BIGINT, line STRING, reason STRING"
CELL_COUNT_SCHEMA = "x INT, y INT, z INT, point_count BIGINT"
ZONE_COUNT_SCHEMA = "rectangle STRING, num_points BIGINT"
HOURLY_SCHEMA = "hour_start TIMESTAMP_NTZ, pickups BIGINT, in_grid BIGINT"
TOP_CELLS_SCHEMA = "rank INT, x INT, y INT, z INT"


def _start(stream: DataFrame, checkpoint_dir: str, handler, trigger: dict | None) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(handler)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _batch_id(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


# Rating log ---------------------------------------------------------------

def start_rating_ingest(log_stream: DataFrame, table_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse arriving log lines; append typed rows and bad lines, once per batch."""
    parsed = parse_rating_lines(log_stream)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batches.append_batch(batch.where(F.col("reason").isNull()).select(*RATING_COLUMNS),
                                   table_dir, _batch_id(batch_id))
        batches.append_batch(batch.where(F.col("reason").isNotNull()).select("seq", "line", "reason"),
                                   quarantine_dir, _batch_id(batch_id))
        batch.unpersist()
    return _start(parsed, checkpoint_dir, handle, trigger)


def read_rating_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    return batches.read_appended(spark, table_dir, LOG_SCHEMA)


def start_range_fragments(log_stream: DataFrame, layout_dir: str, checkpoint_dir: str, n: int = 5,
                          trigger: dict | None = None) -> StreamingQuery:
    """Route arriving parsed ratings into range fragments, once per batch."""
    FR.create_layout(log_stream.sparkSession, layout_dir, FR.RANGE, n)
    parsed = parse_rating_lines(log_stream).where(F.col("reason").isNull()).select(*RATING_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        FR.range_insert(batch.drop("seq"), layout_dir, _batch_id(batch_id))
    return _start(parsed, checkpoint_dir, handle, trigger)


def start_round_robin_fragments(log_stream: DataFrame, layout_dir: str, checkpoint_dir: str,
                                n: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """Deal arriving parsed ratings over round-robin fragments in seq order.

    The running row count is the sum of the committed batches' row counts, so
    the rotation continues exactly where the last committed batch stopped.
    """
    FR.create_layout(log_stream.sparkSession, layout_dir, FR.ROUND_ROBIN, n)
    parsed = parse_rating_lines(log_stream).where(F.col("reason").isNull()).select(*RATING_COLUMNS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        FR.round_robin_insert(batch, layout_dir, _batch_id(batch_id))
    return _start(parsed, checkpoint_dir, handle, trigger)


# Trips ---------------------------------------------------------------------
#
# Running totals live in the streaming state store (a stateful aggregation with
# no watermark, since late records must still count). In ``update`` mode each
# micro-batch emits the new totals of the keys it touched, and the sink replaces
# those keys in a stored table, once per batch id.


def _start_totals(totals: DataFrame, store_dir: str, keys: list[str], schema: str, checkpoint_dir: str,
                  trigger: dict | None, after=None) -> StreamingQuery:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batches.merge_batch(batch, store_dir, _batch_id(batch_id), schema, batches.replace_by_key(*keys))
        if after is not None:
            after(batch_id)
    writer = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(handle).trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def _valid_pickups(trip_stream: DataFrame) -> DataFrame:
    return load_trips(trip_stream).rows


def start_zone_counts(trip_stream: DataFrame, zones: DataFrame, store_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running pickups per zone string; the stored table holds the current totals."""
    pairs = spatial.points_in_zones(_valid_pickups(trip_stream).select("lon", "lat"), load_zones(zones).rows)
    totals = pairs.groupBy("rectangle").agg(F.count(F.lit(1)).alias("num_points"))
    return _start_totals(totals, store_dir, ["rectangle"], ZONE_COUNT_SCHEMA, checkpoint_dir, trigger)


def _cell_totals(trip_stream: DataFrame, grid: Grid) -> DataFrame:
    return hotspots.cell_counts(_valid_pickups(trip_stream), grid)


def start_cell_counts(trip_stream: DataFrame, store_dir: str, checkpoint_dir: str,
                      grid: Grid = DEFAULT_GRID, trigger: dict | None = None) -> StreamingQuery:
    """Running in-grid pickups per cell (no lateness cut-off)."""
    return _start_totals(_cell_totals(trip_stream, grid), store_dir, list(hotspots.CELL_KEY),
                         CELL_COUNT_SCHEMA, checkpoint_dir, trigger)


def start_hot_cells(trip_stream: DataFrame, counts_dir: str, published_dir: str, checkpoint_dir: str,
                    k: int = 50, grid: Grid = DEFAULT_GRID, trigger: dict | None = None) -> StreamingQuery:
    """Keep running cell counts and, after each batch, republish the k hottest
    cells over everything received so far, computed from the stored counts."""
    spark = trip_stream.sparkSession

    def publish(batch_id: int) -> None:
        if batches.has_batch(spark, published_dir, _batch_id(batch_id)):
            return
        counts = batches.read_merged(spark, counts_dir, CELL_COUNT_SCHEMA)
        scores = hotspots.getis_ord_scores(counts, grid, count_self=True)
        # At most k rows reach this window.
        order = Window.orderBy(F.col("score").desc_nulls_last(), "x", "y", "z")
        ranked = (hotspots.top_cells(scores, k).withColumn("rank", F.row_number().over(order))
                  .select(F.col("rank").cast("int"), "x", "y", "z"))
        batches.merge_batch(ranked, published_dir, _batch_id(batch_id), TOP_CELLS_SCHEMA, lambda current, new: new)
    return _start_totals(_cell_totals(trip_stream, grid), counts_dir, list(hotspots.CELL_KEY),
                         CELL_COUNT_SCHEMA, checkpoint_dir, trigger, after=publish)


def start_trip_dedupe(trip_stream: DataFrame, table_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Write each trip_id once, however late its resend arrives.

    The seen trip ids live in the streaming state store under the checkpoint
    (use the RocksDB provider for large key sets); the parquet file sink's log
    makes the written files exactly-once.
    """
    writer = (trip_stream.dropDuplicates(["trip_id"]).writeStream
              .option("checkpointLocation", checkpoint_dir).format("parquet").outputMode("append")
              .option("path", table_dir).trigger(**(trigger or {"availableNow": True})))
    return writer.start()


def start_hourly_pickups(trip_stream: DataFrame, store_dir: str, checkpoint_dir: str,
                         grid: Grid = DEFAULT_GRID, trigger: dict | None = None) -> StreamingQuery:
    """Running pickups per clock hour; a late record updates its hour, which never closes."""
    totals = hourly_counts(hotspots.assign_cells(_valid_pickups(trip_stream), grid), grid)
    return _start_totals(totals, store_dir, ["hour_start"], HOURLY_SCHEMA, checkpoint_dir, trigger)
