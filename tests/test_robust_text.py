"""Odd white space, line breaks and session time zones."""

import datetime

from pyspark.sql import functions as F

from tessera.functions.parsing import parse_number_list, parse_timestamp_ntz
from tessera.plans.spatial import hourly_counts
from tessera.sources.sinks import read_csv, write_csv, write_delimited


def test_numbers_and_times_with_unicode_line_ends_do_not_parse(spark):
    rows = [("1.5,2.5", "2021-03-14 02:30:00"), ("1.5,2.5\u0085", "2021-03-14 02:30:00\u0085"),
            ("1.5,2.5\u2028", "2021-03-14 02:30:00\u2028")]
    df = spark.createDataFrame(rows, "numbers string, time string")
    found = df.select(*parse_number_list(F.col("numbers"), 2), parse_timestamp_ntz(F.col("time"), " ")).collect()
    assert tuple(found[0]) == (1.5, 2.5, datetime.datetime(2021, 3, 14, 2, 30))
    assert [tuple(r) for r in found[1:]] == [(None, None, None)] * 2


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    cells = spark.sql("SELECT TIMESTAMP_NTZ'2021-03-14 02:30:00' AS pickup_ts, 0 AS x, 0 AS y, 0 AS z")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert hourly_counts(cells).first()["hour_start"] == datetime.datetime(2021, 3, 14, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_written_fields_keep_spaces_and_rows_are_single_lines(spark, workdir):
    df = spark.createDataFrame([(" 1, 2 ", 3), ("1,\n2", 4)], "field string, n int")
    write_csv(df, f"{workdir}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{workdir}/csv", "field string, n int").collect())) == sorted(map(tuple, df.collect()))
    write_delimited(df, f"{workdir}/lines", "$")
    assert sorted(r[0] for r in spark.read.text(f"{workdir}/lines").collect()) == [" 1, 2 $3", "1, 2$4"]
