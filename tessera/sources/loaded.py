"""The result of a strict load: typed rows and the rows set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class InvalidInputError(ValueError):
    """Raised by a strict load when any input row breaks the parsing rules."""


@dataclass(frozen=True)
class Loaded:
    """Typed rows that passed every rule, and a quarantine of the rest with a reason."""

    rows: DataFrame
    quarantine: DataFrame

    def require_clean(self) -> "Loaded":
        """Strict mode: fail when the quarantine holds any row (reads at most one)."""
        if self.quarantine.limit(1).count() > 0:
            example = self.quarantine.first()
            raise InvalidInputError(f"input holds rows that do not parse, e.g. {example}")
        return self


OK = "ok"


def stage(parsed: DataFrame, out_dir: str, columns: list[str], schema: str,
          quarantine_columns: list[str]) -> Loaded:
    """Write parsed rows once, split by outcome, and read both parts back.

    ``parsed`` carries a ``reason`` column (NULL when the row is valid). Rows are
    written in one pass partitioned by ``outcome`` (``ok`` or the reason), so the
    typed rows and the quarantine come from a single scan and a single parse.
    Reading the typed rows back from parquet also keeps later filters and join
    keys from re-evaluating the parsing expressions.
    """
    spark = parsed.sparkSession
    (parsed.select(*columns, F.coalesce(F.col("reason"), F.lit(OK)).alias("outcome"))
     .write.partitionBy("outcome").parquet(out_dir))
    written = spark.read.schema(f"{schema}, outcome STRING").parquet(out_dir)
    rows = written.where(F.col("outcome") == OK).drop("outcome")
    quarantine = (written.where(F.col("outcome") != OK)
                  .select(*quarantine_columns, F.col("outcome").alias("reason")))
    return Loaded(rows, quarantine)
