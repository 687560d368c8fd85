"""Seeded random inputs: results do not depend on tiling or partitioning, and
fragment layouts rebuild their source exactly."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.operators import fragments as FR
from tessera.operators.fleet import trips_under_way
from tests.compare import spark_rows


def _random_zones_and_points(spark, seed):
    rng = random.Random(seed)
    zones = []
    for _ in range(60):
        x, y = rng.uniform(-74.3, -73.7), rng.uniform(40.5, 40.9)
        w, h = rng.choice([0.0, 0.002, 0.03, 0.4]), rng.choice([0.0, 0.004, 0.05])
        zones.append((f"{x:.6f},{y:.6f},{x + w:.6f},{y + h:.6f}", x, y, x + w, y + h))
    zones += zones[:5]  # repeated lines count again
    points = [(i, round(rng.uniform(-74.4, -73.6), 6), round(rng.uniform(40.4, 41.0), 6)) for i in range(3000)]
    # Points exactly on zone corners and edges.
    points += [(10_000 + i, z[1], z[2]) for i, z in enumerate(zones[:20])]
    points += [(20_000 + i, z[3], (z[2] + z[4]) / 2) for i, z in enumerate(zones[:20])]
    z = spark.createDataFrame(zones, "rectangle STRING, min_lon DOUBLE, min_lat DOUBLE, max_lon DOUBLE, max_lat DOUBLE")
    p = spark.createDataFrame(points, "trip_id BIGINT, lon DOUBLE, lat DOUBLE")
    return zones, points, z, p


def test_trips_under_way(spark):
    day = "2021-03-05 "
    times = [(1, day + "08:10:00", day + "08:30:00"), (1, day + "08:10:00", day + "08:30:00"), (2, day + "08:30:00", day + "11:00:00"),
             (3, day + "09:00:00", day + "09:00:01"), (4, day + "12:00:00", day + "12:00:00"), (5, None, day + "12:00:00"),
             (6, "2021/03/05T08:00:00", day + "12:00:00"), (7, "1969-12-31 23:30:00", "1970-01-01 00:30:00")]
    trips = spark.createDataFrame(times, "trip_id long, pickup_time string, dropoff_time string")
    found = sorted((str(r.hour_start), r.peak, str(r.peak_at), r.average) for r in trips_under_way(trips).collect())
    assert found == [("1969-12-31 23:00:00", 1, "1969-12-31 23:30:00", 0.5), ("1970-01-01 00:00:00", 1, "1970-01-01 00:00:00", 0.5),
                     (day + "08:00:00", 1, day + "08:10:00", 50 / 60), (day + "09:00:00", 2, day + "09:00:00", 3601 / 3600),
                     (day + "10:00:00", 1, day + "10:00:00", 1.0)]
    assert trips_under_way(trips.where("false")).count() == 0


def _random_ratings(spark, seed, n=2000):
    rng = random.Random(seed)
    steps = [i / 2 for i in range(-1, 12)] + [None]
    rows = [(s, rng.randint(1, 50), rng.randint(1, 90), rng.choice(steps), 1000 + s) for s in rng.sample(range(10**6), n)]
    return spark.createDataFrame(rows, "seq BIGINT, userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT")


@pytest.mark.parametrize("n", [1, 3, 5, 11])
def test_layouts_rebuild_their_source(spark, workdir, n):
    rows = _random_ratings(spark, n)
    FR.range_fragment(rows.drop("seq"), f"{workdir}/r", n)
    FR.round_robin_fragment(rows.where(F.col("rating").isNotNull()), f"{workdir}/b", n)
    in_domain = rows.where(F.col("rating").between(0, 5)).select("userid", "movieid", "rating", "timestamp")
    assert spark_rows(FR.reconstruct_fragments(spark, f"{workdir}/r")) == spark_rows(in_domain)
    robin_src = rows.where(F.col("rating").isNotNull()).select("userid", "movieid", "rating")
    assert spark_rows(FR.reconstruct_fragments(spark, f"{workdir}/b")) == spark_rows(robin_src)
    sizes = [r.row_count for r in FR.fragment_counts(spark, f"{workdir}/b").orderBy("fragment").collect()]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_inserting_equals_reloading(spark, workdir):
    rows = _random_ratings(spark, 9).where(F.col("rating").isNotNull())
    seqs = sorted(r.seq for r in rows.select("seq").collect())
    cut_a, cut_b = seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]
    parts = [rows.where(F.col("seq") < cut_a), rows.where((F.col("seq") >= cut_a) & (F.col("seq") < cut_b)),
             rows.where(F.col("seq") >= cut_b)]
    FR.range_fragment(rows.drop("seq"), f"{workdir}/r_all", 4)
    FR.round_robin_fragment(rows, f"{workdir}/b_all", 4)
    FR.range_fragment(parts[0].drop("seq"), f"{workdir}/r_inc", 4)
    FR.round_robin_fragment(parts[0], f"{workdir}/b_inc", 4)
    for i, part in enumerate(parts[1:], start=1):
        FR.range_insert(part.drop("seq"), f"{workdir}/r_inc", f"batch-{i}")
        FR.round_robin_insert(part, f"{workdir}/b_inc", f"batch-{i}")
    for a, b in (("r_all", "r_inc"), ("b_all", "b_inc")):
        got = spark_rows(FR.read_layout(spark, f"{workdir}/{b}").drop("fragment_name"))
        assert got == spark_rows(FR.read_layout(spark, f"{workdir}/{a}").drop("fragment_name")), b
