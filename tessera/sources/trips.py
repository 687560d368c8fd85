"""Taxi trip records: pickup time and point parsed from the meter feed's text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_number_list, parse_timestamp_ntz, strip_parentheses
from tessera.sources.loaded import Loaded, stage


def parse_pickups(trips: DataFrame, time_col: str = "pickup_time", point_col: str = "pickup_point",
                  extra: tuple[str, ...] = ()) -> DataFrame:
    """``trip_id``, ``pickup_ts``, ``lon``, ``lat``, the ``extra`` columns and a ``reason`` that is NULL for valid rows.

    A valid row has a ``yyyy-MM-dd HH:mm:ss`` time and a point that, with every
    parenthesis removed, is exactly two plain decimals, longitude first. The fields
    leave through ``inline``, which Spark neither merges into later expressions nor
    pushes filters through, so the text is parsed once per row in the scan, however
    often filters and join keys use the values.
    """
    staged = trips.withColumns({
        "pickup_ts": parse_timestamp_ntz(F.col(time_col)),
        "_point": strip_parentheses(F.col(point_col)),
    })
    lon, lat = parse_number_list(F.col("_point"), 2)
    staged = staged.withColumns({"lon": lon, "lat": lat})
    reason = (F.when(F.col(time_col).isNull(), F.lit("null_time"))
              .when(F.col("pickup_ts").isNull(), F.lit("bad_time"))
              .when(F.col(point_col).isNull(), F.lit("null_point"))
              .when(F.col("lon").isNull() | F.col("lat").isNull(), F.lit("bad_point")))
    return staged.select(F.inline(F.array(F.struct("trip_id", "pickup_ts", "lon", "lat", *extra, reason.alias("reason")))))


def load_trips(trips: DataFrame, time_col: str = "pickup_time", point_col: str = "pickup_point",
               extra: tuple[str, ...] = ()) -> Loaded:
    """Typed pickups (trip_id, pickup_ts, lon, lat and ``extra``); resent rows are kept.

    Invalid records go to the quarantine with their trip_id and the first rule
    they break. Nothing is written: both parts parse the text where it is read.
    """
    parsed = parse_pickups(trips, time_col, point_col, extra)
    return Loaded(parsed.where(F.col("reason").isNull()).drop("reason"),
                  parsed.where(F.col("reason").isNotNull()).select("trip_id", "reason"))


PICKUP_SCHEMA = "trip_id BIGINT, pickup_ts TIMESTAMP_NTZ, lon DOUBLE, lat DOUBLE"


def stage_trips(trips: DataFrame, out_dir: str) -> Loaded:
    """Parse once and write typed pickups plus the quarantine under ``out_dir``."""
    return stage(parse_pickups(trips), out_dir, ["trip_id", "pickup_ts", "lon", "lat"], PICKUP_SCHEMA, ["trip_id"])


def read_trip_file(spark: SparkSession, path: str, sep: str = ";", time_field: int = 1,
                   point_field: int = 5) -> DataFrame:
    """Read headerless delimited trip records as text; keep the pickup time and
    point fields and give each record a unique ``trip_id``."""
    raw = spark.read.option("sep", sep).option("header", "false").csv(path)
    return raw.select(F.monotonically_increasing_id().alias("trip_id"),
                      F.col(f"_c{time_field}").alias("pickup_time"),
                      F.col(f"_c{point_field}").alias("pickup_point"))
