"""Trips under way at the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_timestamp_ntz
from tessera.operators.flows import second_of


def _moment(second: Column) -> Column:
    """A timestamp without time zone from its seconds."""
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(
        F.floor(second / 86400).cast("int"), F.lit(0), F.lit(0), F.pmod(second, F.lit(86400)))


def trips_under_way(trips: DataFrame) -> DataFrame:
    """``hour_start, peak, peak_at, average`` for each hour in which a trip is under way.

    A trip counts from its pickup to just before its drop-off; resent trips count once, those without two valid times in order
    not at all. Starts and ends are summed per second, then per hour. Each hour begins with the running total of
    the hours before it, so no task sees more than one hour's seconds or one row per hour.
    """
    times = trips.select("trip_id", parse_timestamp_ntz(F.col("pickup_time")).alias("a"),
                         parse_timestamp_ntz(F.col("dropoff_time")).alias("b")).where("b > a").dropDuplicates(["trip_id"])
    changes = times.select(F.inline(F.array(F.struct(second_of(F.col("a")).alias("second"), F.lit(1).alias("change")),
                                            F.struct(second_of(F.col("b")).alias("second"), F.lit(-1).alias("change")))))
    changes = changes.groupBy("second").agg(F.sum("change").alias("change")).withColumn("hour", F.floor(F.col("second") / 3600))
    by_hour = Window.orderBy("hour")
    hours = changes.groupBy("hour").agg(F.sum("change").alias("total")).select(
        "hour", (F.sum("total").over(by_hour) - F.col("total")).alias("before"), F.sum("total").over(by_hour).alias("after"),
        F.lead("hour").over(by_hour).alias("next"))
    # Hours in which nothing starts or ends keep the number of trips that they begin with.
    quiet = hours.where("after > 0 AND next > hour + 1").select(
        F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("change"))
    starts = hours.select("hour", F.col("before").alias("change")).union(quiet).select(
        (F.col("hour") * 3600).alias("second"), "change", "hour")
    in_hour = Window.partitionBy("hour").orderBy("second")
    steps = starts.union(changes.select("second", "change", "hour")).groupBy("hour", "second").agg(F.sum("change").alias("change"))
    levels = steps.select("hour", "second", F.sum("change").over(in_hour).alias("level"),
                          (F.coalesce(F.lead("second").over(in_hour), (F.col("hour") + 1) * 3600) - F.col("second")).alias("lasts"))
    most = F.max(F.struct("level", (-F.col("second")).alias("since")))
    return levels.groupBy("hour").agg(most.alias("most"), F.sum(F.col("level") * F.col("lasts")).alias("seconds")).where(
        "most.level > 0").select(
        _moment(F.col("hour") * 3600).alias("hour_start"), F.col("most.level").alias("peak"),
        _moment(-F.col("most.since")).alias("peak_at"), (F.col("seconds") / 3600.0).alias("average"))
