"""Row numbers and round-robin dealing do not depend on how the input is split."""

import random

from pyspark.sql import functions as F

from tessera.operators.fragments import deal_round_robin
from tessera.operators.numbering import number_rows


def test_numbering_is_gap_free_for_any_partitioning(spark):
    rng = random.Random(11)
    seqs = rng.sample(range(1, 10**7), 3000)
    df = spark.createDataFrame([(s,) for s in seqs], "seq BIGINT")
    expected = {s: i for i, s in enumerate(sorted(seqs), start=1)}
    for parts in (1, 3, 17):
        got = number_rows(df.repartition(parts), "seq", partitions=parts).collect()
        assert {r.seq: r.row_number for r in got} == expected


def test_numbering_starts_anywhere_and_handles_empty(spark):
    df = spark.createDataFrame([(5,), (2,)], "seq BIGINT")
    assert sorted((r.seq, r.row_number) for r in number_rows(df, "seq", start=11).collect()) == [(2, 11), (5, 12)]
    assert number_rows(df.where("seq < 0"), "seq").count() == 0


def test_dealing_balances_fragments(spark):
    df = spark.range(1, 1001).select(F.col("id").alias("seq"))
    sizes = sorted(r["count"] for r in deal_round_robin(df, 7).groupBy("fragment").count().collect())
    assert max(sizes) - min(sizes) <= 1 and sum(sizes) == 1000
