"""Tables that grow by named batches, each counted once.

Spark writes a folder completely or not at all, but a job that is started again would
write its batch twice. So every batch goes to a folder of its own and counts once
a record names it. A batch that stopped halfway is invisible, and a batch with a
record is skipped. A table has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.storage import commits, is_committed, record_commit


def _write(df: DataFrame, table_dir: str, batch_id: str, done: list) -> None:
    spark, folder = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{table_dir}/{folder}")
    record_commit(spark, table_dir, done, folder, batch_id, spark.read.parquet(f"{table_dir}/{folder}").count())


def append_batch(batch: DataFrame, table_dir: str, batch_id: str) -> bool:
    """Add the rows of a batch; returns False if it was already added."""
    done = commits(batch.sparkSession, table_dir)
    if is_committed(done, batch_id):
        return False
    _write(batch, table_dir, batch_id, done)
    return True


def read_appended(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The rows of all batches (empty, with ``schema``, when there are none)."""
    paths = [f"{table_dir}/{commit.folder}" for commit in commits(spark, table_dir)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def has_batch(spark: SparkSession, table_dir: str, batch_id: str) -> bool:
    return is_committed(commits(spark, table_dir), batch_id)


def merge_batch(batch: DataFrame, table_dir: str, batch_id: str, schema: str,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
    """Replace the table by ``merge(table, batch)``; returns False if the batch was already merged."""
    done = commits(batch.sparkSession, table_dir)
    if is_committed(done, batch_id):
        return False
    _write(merge(read_merged(batch.sparkSession, table_dir, schema), batch), table_dir, batch_id, done)
    return True


def read_merged(spark: SparkSession, table_dir: str, schema: str) -> DataFrame:
    """The table as the newest batch left it (empty when there is none)."""
    done = commits(spark, table_dir)
    return spark.read.schema(schema).parquet(f"{table_dir}/{done[-1].folder}") if done else spark.createDataFrame([], schema)


def add_by_key(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge that adds up all other columns per key."""
    def merge(table: DataFrame, batch: DataFrame) -> DataFrame:
        values = [c for c in table.columns if c not in keys]
        return table.unionByName(batch.select(*table.columns)).groupBy(*keys).agg(
            *[F.sum(c).cast(table.schema[c].dataType).alias(c) for c in values])
    return merge


def replace_by_key(*keys: str) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """A merge in which a batch's row replaces the table's row of the same key."""
    def merge(table: DataFrame, batch: DataFrame) -> DataFrame:
        values = [c for c in table.columns if c not in keys]
        both = table.withColumn("_new", F.lit(0)).unionByName(batch.select(*table.columns).withColumn("_new", F.lit(1)))
        newest = both.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        return newest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in table.columns])
    return merge
