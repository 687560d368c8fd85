"""The ``userid::movieid::rating::timestamp`` rating log, one line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.parsing import parse_decimal, parse_long
from tessera.operators.numbering import number_rows
from tessera.sources.loaded import Loaded, stage

RATING_COLUMNS = ("seq", "userid", "movieid", "rating", "timestamp")


def parse_rating_lines(log: DataFrame, line_col: str = "line") -> DataFrame:
    """Add typed fields and a ``reason`` (NULL when the line is valid).

    A valid line splits on '::' into exactly four fields; after trimming space,
    tab, CR and LF the first, second and fourth are 64-bit integers and the third
    a plain decimal. No range check is applied to the rating.
    """
    staged = log.withColumn("_fields", F.split(F.col(line_col), "::", -1))
    fields = F.col("_fields")
    staged = staged.withColumns({
        "userid": parse_long(F.get(fields, 0)),
        "movieid": parse_long(F.get(fields, 1)),
        "rating": parse_decimal(F.get(fields, 2)),
        "timestamp": parse_long(F.get(fields, 3)),
        "_n": F.size(fields),
    }).drop("_fields")
    reason = (F.when(F.col(line_col).isNull(), F.lit("null_line"))
              .when(F.col("_n") != 4, F.lit("field_count"))
              .when(F.col("userid").isNull(), F.lit("bad_userid"))
              .when(F.col("movieid").isNull(), F.lit("bad_movieid"))
              .when(F.col("rating").isNull(), F.lit("bad_rating"))
              .when(F.col("timestamp").isNull(), F.lit("bad_timestamp")))
    return staged.withColumn("reason", reason).drop("_n")


def load_rating_log(log: DataFrame) -> Loaded:
    """Typed rating rows (seq, userid, movieid, rating, timestamp) and the bad lines."""
    parsed = parse_rating_lines(log)
    rows = parsed.where(F.col("reason").isNull()).select(*RATING_COLUMNS)
    quarantine = parsed.where(F.col("reason").isNotNull()).select("seq", "line", "reason")
    return Loaded(rows, quarantine)


LOG_SCHEMA = "seq BIGINT, userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT, line STRING"


def stage_rating_log(log: DataFrame, out_dir: str) -> Loaded:
    """Parse once and write typed ratings plus the bad lines under ``out_dir``."""
    staged = stage(parse_rating_lines(log), out_dir, [*RATING_COLUMNS, "line"], LOG_SCHEMA, ["seq", "line"])
    return Loaded(staged.rows.drop("line"), staged.quarantine)


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read rating-log text files as (seq, line), seq numbering lines in file order.

    File order is the file path, then the block within the file, then the
    position at which the scan met the line; the numbering is gap-free and done
    without gathering the lines in one task.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("line"))
    numbered = number_rows(lines, ["_file", "_block", "_pos"], "seq")
    return numbered.select("seq", "line")


def load_ratings(spark: SparkSession, path: str) -> Loaded:
    """Parse a ``userid::movieid::rating::timestamp`` text log into typed rows."""
    return load_rating_log(read_log_lines(spark, path))
