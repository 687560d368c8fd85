"""Writers: delimited text, headerless CSV and named tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _line(columns: list[str], sep: str) -> Column:
    """The columns joined by ``sep``.

    NULLs become empty text first, because ``concat_ws`` would drop them and shift the
    later fields. Line breaks inside fields become spaces, so every row is one line.
    """
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    return F.regexp_replace(F.concat_ws(sep, *fields), r"\r\n|\r|\n", " ").alias("value")


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> None:
    """Overwrite ``path`` with unquoted lines of the columns joined by ``sep``."""
    df.select(_line(df.columns, sep)).write.mode("overwrite").text(path)


def write_delimited_parts(df: DataFrame, path: str, part: str, sep: str = ",") -> None:
    """Like :func:`write_delimited`, with the lines of each value of ``part`` in a folder ``part=<value>``, without that column."""
    df.select(part, _line([c for c in df.columns if c != part], sep)).write.mode("overwrite").partitionBy(part).text(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with headerless CSV; fields holding commas are quoted, outer spaces stay."""
    (df.write.mode("overwrite").option("header", "false").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read back a headerless CSV written by :func:`write_csv` under ``schema``."""
    return spark.read.schema(schema).option("header", "false").option("multiLine", "true").option("mode", "FAILFAST").csv(path)


def save_as_table(df: DataFrame, name: str, path: str | None = None) -> None:
    """Store ``df`` under a table name; fails if the name already exists."""
    writer = df.write.mode("errorifexists").format("parquet")
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
