"""Locating the raw parquet exports of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MOVIE_TABLES = ("users", "movies", "genres", "taginfo", "ratings", "tags", "hasagenre")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one exported table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, names=MOVIE_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
