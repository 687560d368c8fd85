"""Gap-free row numbers over a whole table, without a single-task window.

``row_number()`` over an unpartitioned window sends every row to one task.
Instead the table is range-partitioned on the order key, each partition is
sorted and tagged with its position, the per-partition row counts are prefix-summed
into a table of one offset per partition, and each row adds the offset it is joined with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import checkpoint_root, materialize


def number_rows(df: DataFrame, order_col: str | list[str], out_col: str = "row_number", start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start, start + 1, ... following ascending ``order_col``.

    ``order_col`` (one column or a list) must be unique, so the numbering is
    deterministic. The tagged
    table is written to the shared work folder before its partition sizes are
    counted, so a retried task cannot shift positions between the two passes.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = [order_col] if isinstance(order_col, str) else list(order_col)
    tagged = (df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = materialize(tagged, "row-numbers")
    # One row per partition, however many rows there are.
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", (before - F.col("_first") + F.lit(start)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(out_col, (F.col("_pos") + F.col("_offset")).cast("long")).drop("_part", "_pos", "_offset"))
