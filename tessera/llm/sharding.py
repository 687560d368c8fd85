"""Balanced shards for training readers.

Every text has a key, the hash of its content, and shards are contiguous ranges of keys, so equal
texts share a shard. The ranges come from global prefix sums of byte sizes: sizes are
summed per partition, the partition totals are accumulated, and the running sum is
cut at equal targets. Texts whose copies take a noticeable part of a shard are placed
first, each on the emptiest shard, and the cuts then fill up what room is left.
"""

from __future__ import annotations

import heapq
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Groups of equal texts over 1/100 of a shard are placed by themselves: at most 100 for each shard.
LARGE_GROUP = 100


def _offsets(df: DataFrame, by: list[str], value) -> DataFrame:
    """Sums of ``value`` over the partitions before, for each partition and ``by``."""
    before = Window.partitionBy(*by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return df.groupBy("part", *by).agg(F.sum(value).alias("size")).select(
        "part", *by, F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))


def _ranged(df: DataFrame, order: list[str]) -> DataFrame:
    """Range-partition, note each row's partition and fix the result."""
    return materialize(df.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")


def _levels(loads: list[int], rest: int) -> list[float]:
    """Room of each shard when ``rest`` more bytes raise the emptiest shards to one level."""
    ordered = sorted(loads)
    for k, held in enumerate(accumulate(ordered), start=1):
        level = (held + rest) / k
        if k == len(ordered) or level <= ordered[k]:
            return [max(0.0, level - load) for load in loads]
    return []


def assign_shards(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all rows over ``shards`` shards of nearly equal size in bytes.

    Returns ``doc_id, size, text_crc32, shard, slot``. A row's size is the UTF-8 length of its text
    plus one; a null text counts as empty. Equal texts are never separated, so a shard
    can only be larger than the others if one text's copies alone exceed its share. ``slot``
    numbers the rows of a shard from 0 without gaps. Rows without an id and repeated rows get slots like others.
    Other columns are ignored. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = materialize(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "sizes")
    groups = _ranged(rows.groupBy("key").agg(F.sum("size").alias("bytes")), ["key"])
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    is_large = F.col("bytes") * (shards * LARGE_GROUP) > total
    # The sizes of these groups add up to the total at most, so there are at most shards * LARGE_GROUP of them.
    heap = [(0, k) for k in range(shards)]
    placed = []
    for key, size in sorted(groups.where(is_large).select("key", "bytes").collect(), key=lambda r: (-r[1], r[0])):
        load, shard = heapq.heappop(heap)
        placed.append((key, shard))
        heapq.heappush(heap, (load + size, shard))
    loads = [load for load, _ in sorted(heap, key=lambda x: x[1])]
    small = groups.where(~is_large)
    cuts = list(accumulate(_levels(loads, total - sum(loads))))[:-1]
    running = F.sum("bytes").over(Window.partitionBy("part").orderBy("key")) + F.col("base")
    position = small.join(_offsets(small, [], F.col("bytes")), "part").withColumn("end", running)
    crossed = F.lit(0)
    for cut in cuts:
        crossed = crossed + (F.col("end") - F.col("bytes") / 2 > cut).cast("int")
    first_keys = dict(position.groupBy(crossed.alias("shard")).agg(F.min("key")).collect())
    shard = F.lit(min(first_keys, default=0))
    for number in sorted(first_keys)[1:]:
        shard = F.when(F.col("key") >= first_keys[number], number).otherwise(shard)
    own = rows.sparkSession.createDataFrame(placed, "key long, own int")
    placed_rows = _ranged(rows.join(F.broadcast(own), "key", "left").select(
        "doc_id", "size", "text_crc32", "key", F.coalesce("own", shard).cast("int").alias("shard")),
        ["shard", "key", "doc_id"])
    within = F.row_number().over(Window.partitionBy("part", "shard").orderBy("key", "doc_id")) - 1
    return (placed_rows.withColumn("within", within).join(_offsets(placed_rows, ["shard"], F.lit(1)), ["part", "shard"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("base") + F.col("within")).alias("slot")))
