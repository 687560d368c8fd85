"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tessera.session import materialize, new_work_dir

__all__ = ["REPORT_DECIMALS", "materialize", "output_folder", "rounded"]

# Averages, distances and scores are reported to six decimal places.
REPORT_DECIMALS = 6


def rounded(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c, REPORT_DECIMALS)


def output_folder(spark: SparkSession, output_dir: str | None, label: str) -> str:
    return output_dir if output_dir else new_work_dir(spark, label)
