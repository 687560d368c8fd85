"""Keyed merges: independent of cut points and batch order, and idempotent."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.plans import merges
from tessera.plans.spatial import HOT_ZONE_ANALYSIS_SQL
from tessera.sources import batches as stored
from tests.compare import duck_connection, duck_rows, spark_rows

LATEST_SQL = """
SELECT userid, movieid, rating, timestamp FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY userid, movieid
                               ORDER BY timestamp DESC, rating DESC NULLS LAST) AS rn
  FROM ratings WHERE movieid IS NOT NULL) WHERE rn = 1"""


def test_upsert_ignores_cuts_and_order(spark, sf001, workdir):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    want = duck_rows(duck_connection(sf001), LATEST_SQL)
    rng = random.Random(5)
    lo, hi = ratings.agg(F.min("timestamp"), F.max("timestamp")).first()
    for trial in range(2):
        cuts = sorted(rng.randint(lo, hi) for _ in range(3))
        bounds = [lo - 1, *cuts, hi + 1]
        batches = [ratings.where((F.col("timestamp") > a) & (F.col("timestamp") <= b))
                   for a, b in zip(bounds, bounds[1:])]
        order = list(range(len(batches)))
        rng.shuffle(order)
        store = f"{workdir}/store{trial}"
        for i in order:
            merges.upsert_ratings(batches[i], store, f"b{i}")
        assert spark_rows(merges.read_ratings_store(spark, store)) == want
        # A merged batch run again changes nothing.
        assert not merges.upsert_ratings(batches[order[0]], store, f"b{order[0]}")
        assert spark_rows(merges.read_ratings_store(spark, store)) == want


def test_zone_count_merge_adds_per_batch_once(spark, workdir):
    a = spark.createDataFrame([("z1", 2), ("z2", 1)], "rectangle STRING, num_points BIGINT")
    b = spark.createDataFrame([("z1", 3), ("z3", 4)], "rectangle STRING, num_points BIGINT")
    store = f"{workdir}/zones"
    merges.merge_zone_counts(b, store, "day-2")
    merges.merge_zone_counts(a, store, "day-1")
    merges.merge_zone_counts(a, store, "day-1")
    got = {r.rectangle: r.num_points for r in merges.read_zone_counts(spark, store).collect()}
    assert got == {"z1": 5, "z2": 1, "z3": 4}


def test_a_second_writer_is_refused(spark, workdir):
    schema, store = "k STRING, n BIGINT", f"{workdir}/counts"
    add = stored.add_by_key("k")
    mine, other = (spark.createDataFrame([("a", n)], schema) for n in (1, 10))

    def overtaken(current, batch):
        # The other writer finishes while this merge is under way.
        stored.merge_batch(other, store, "other", schema, add)
        return add(current, batch)

    with pytest.raises(RuntimeError):
        stored.merge_batch(mine, store, "mine", schema, overtaken)
    assert [tuple(r) for r in stored.read_merged(spark, store, schema).collect()] == [("a", 10)]
    assert stored.merge_batch(mine, store, "mine", schema, add)
    assert [tuple(r) for r in stored.read_merged(spark, store, schema).collect()] == [("a", 11)]
    assert not stored.merge_batch(other, store, "other", schema, add)


def test_an_append_reads_one_record(spark, workdir, monkeypatch):
    from tessera import storage
    from tessera.operators import fragments

    rows = spark.createDataFrame([(k, k, k, 3.0) for k in range(3)], "seq BIGINT, userid BIGINT, movieid BIGINT, rating DOUBLE")
    layout, read = f"{workdir}/layout", []
    fragments.round_robin_fragment(rows, layout, 2)
    real = storage.read_json_marker
    monkeypatch.setattr(storage, "read_json_marker", lambda s, path: read.append(path) or real(s, path))
    for batch in range(4):
        read.clear()
        fragments.round_robin_insert(rows, layout, f"more-{batch}")
        assert len(set(read)) <= 1
    counts = {r.fragment: r.row_count for r in fragments.fragment_counts(spark, layout).collect()}
    assert counts == {0: 8, 1: 7}


def test_days_merged_before_are_left_out(spark, sf0001, workdir):
    want = duck_rows(duck_connection(sf0001), HOT_ZONE_ANALYSIS_SQL)
    store = f"{workdir}/zones"
    merges.merge_zone_counts(spark.createDataFrame([], merges.ZONE_COUNT_SCHEMA), store, "date-1999-01-01")
    assert spark_rows(merges.incremental_zone_counts_merge(spark, sf0001, store)) == want
    batches = len(stored.commits(spark, store))
    assert spark_rows(merges.incremental_zone_counts_merge(spark, sf0001, store)) == want
    assert len(stored.commits(spark, store)) == batches > 2


def test_genre_ratings_follow_changes_and_stops(spark, workdir, monkeypatch):
    tables = {"users": spark.createDataFrame([(1, "a"), (2, "b")], "userid BIGINT, name STRING"),
              "movies": spark.createDataFrame([(1, "x"), (2, "y")], "movieid BIGINT, title STRING"),
              "genres": spark.createDataFrame([(1, "Art"), (2, "War"), (3, "None")], "genreid BIGINT, name STRING"),
              "hasagenre": spark.createDataFrame([(1, 1), (1, 1), (2, 2)], "movieid BIGINT, genreid BIGINT")}
    store = f"{workdir}/genres"

    def refresh(name, *rows):
        batch = spark.createDataFrame([(u, m, r, t) for u, m, r, t in rows], "userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT")
        merges.refresh_genre_ratings(batch, tables, store, name)

    def table():
        return {r.name: tuple(r)[1:] for r in merges.read_genre_ratings(spark, tables, store).collect()}
    assert table() == {"Art": (2, 0, None), "War": (1, 0, None)}
    refresh("first", (1, 1, 4.0, 10), (1, 1, 3.0, 5), (1, 1, 4.0, 10), (2, 1, 2.0, 10), (9, 1, 5.0, 1), (1, 2, 6.0, 1), (1, 2, None, 1))
    assert table() == {"Art": (2, 4, 3.0), "War": (1, 0, None)}
    rules = spark.read.parquet(*[f"{store}/quarantine/{c.folder}" for c in stored.commits(spark, f"{store}/quarantine")])
    assert sorted(r.rule for r in rules.collect()) == ["domain", "foreign_key", "not_null", "primary_key", "primary_key"]
    later = [(1, 1, 1.0, 20), (2, 1, 5.0, 1), (2, 2, 3.5, 1)]  # one newer, one older, one new
    real = merges.upsert_ratings
    monkeypatch.setattr(merges, "upsert_ratings", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):  # stops between the changes and the ratings
        refresh("second", *later)
    monkeypatch.setattr(merges, "upsert_ratings", real)
    for name in ("second", "second", "same rows again"):
        refresh(name, *later)
        assert table() == {"Art": (2, 4, 1.5), "War": (1, 1, 3.5)}
