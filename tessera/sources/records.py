r"""Raw records as plain text lines that read back unchanged.

One record per line, fields joined by a separator, no header and no quotes. A null is ``\N``. A backslash, line
break, carriage return or separator inside a field is written as ``\\``, ``\n``, ``\r`` or ``\s``. So a line
always is a whole record and large files are read in parallel. Other text is written as it is, and
files without backslashes read like any separated text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NULL = "\\N"


def _marks(sep: str) -> dict[str, str]:
    return {"\n": "\\n", "\r": "\\r", sep: "\\s"}


def _swap(text: Column, pairs) -> Column:
    return reduce(lambda t, pair: F.replace(t, F.lit(pair[0]), F.lit(pair[1])), pairs, text)


def write_records(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write the columns of ``df`` as text; an existing path is an error."""
    fields = [F.coalesce(_swap(F.col(c).cast("string"), [("\\", "\\\\"), *_marks(sep).items()]), F.lit(NULL)) for c in df.columns]
    df.select(F.concat_ws(sep, *fields).alias("value")).write.text(path)


def read_records(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """The records of a text file as ``fields``, an array of texts; an empty line is a record with one empty field."""
    lines = spark.read.option("lineSep", "\n").text(path)
    back = [(mark, character) for character, mark in _marks(sep).items()]

    def field(text: Column) -> Column:
        # Cut at escaped backslashes first, so that what follows one is never taken for a mark.
        parts = F.transform(F.split(text, r"\\\\", -1), lambda part: _swap(part, back))
        return F.when(text != NULL, F.array_join(parts, "\\"))
    return lines.select(F.transform(F.split("value", f"\\Q{sep}\\E", -1), field).alias("fields"))
