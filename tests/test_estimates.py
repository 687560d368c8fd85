"""Approximate, learned and iterative jobs checked against exact or brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import hotspots
from tessera.plans import models, movies, spatial
from tests.compare import duck_connection


def test_distinct_raters_within_five_percent(spark, sf001):
    got = {r.name: r.raters for r in movies.approx_distinct_raters_per_genre(spark, sf001).collect()}
    exact = dict(duck_connection(sf001).execute(
        "SELECT g.name, COUNT(DISTINCT r.userid) FROM ratings r JOIN hasagenre h ON r.movieid = h.movieid "
        "JOIN genres g ON h.genreid = g.genreid GROUP BY g.name").fetchall())
    assert got.keys() == exact.keys()
    for name, n in exact.items():
        assert abs(got[name] - n) <= 0.05 * n, name


def _rank(values, v):
    return sum(1 for x in values if x <= v)


def test_quantiles_within_one_percent_rank(spark, sf001):
    con = duck_connection(sf001)
    got = {r.name: (r.median, r.p90) for r in movies.approx_rating_quantiles_per_genre(spark, sf001).collect()}
    for name, (median, p90) in got.items():
        values = sorted(v for (v,) in con.execute(
            "SELECT CAST(r.rating AS DOUBLE) FROM ratings r JOIN hasagenre h ON r.movieid = h.movieid "
            "JOIN genres g ON h.genreid = g.genreid WHERE g.name = ? AND r.rating IS NOT NULL", [name]).fetchall())
        m = len(values)
        for q, answer in ((0.5, median), (0.9, p90)):
            target = values[math.ceil(q * m) - 1]
            assert answer in values
            assert abs(_rank(values, answer) - _rank(values, target)) <= 0.01 * m + 1e-9, (name, q)


def test_rating_model_beats_movie_means(spark, sf001, workdir):
    predictions = models.rating_model(spark, sf001, output_dir=workdir)
    report = spark.read.parquet(f"{workdir}/report").first()
    assert report.rmse <= 0.98 * report.baseline_rmse
    stats = predictions.agg(F.min("prediction"), F.max("prediction"), F.count("*")).first()
    assert 0.5 <= stats[0] and stats[1] <= 5.0 and stats[2] > 0


def test_recommendations_skip_rated_movies(spark, sf0001):
    recs = models.movie_recommendations(spark, sf0001, k=5)
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet").select("userid", "movieid")
    assert recs.join(ratings, ["userid", "movieid"], "left_semi").count() == 0
    per_user = recs.groupBy("userid").agg(F.max("rank").alias("k"), F.count("*").alias("n")).collect()
    assert all(r.k == r.n <= 5 for r in per_user)


def test_rating_jobs_take_large_ids(spark, sf0001, workdir):
    """Ids beyond 32 bits give the same predictions as small ones."""
    shift = 1 << 40
    ratings = spark.read.parquet(f"{sf0001}/ratings.parquet")
    ratings.withColumns({c: F.col(c) + shift for c in ("userid", "movieid")}).write.parquet(f"{workdir}/ratings.parquet")
    movies = spark.read.parquet(f"{sf0001}/movies.parquet").withColumn("movieid", F.col("movieid") + shift)
    movies.write.parquet(f"{workdir}/movies.parquet")
    large = {(r.userid - shift, r.movieid - shift) for r in models.rating_model(spark, workdir).collect()}
    assert large == {(r.userid, r.movieid) for r in models.rating_model(spark, sf0001).collect()}
    assert models.movie_recommendations(spark, workdir).where(F.col("userid") < shift).count() == 0


def _brute_force_clusters(cells):
    parent = {c: c for c in cells}

    def find(c):
        while parent[c] != c:
            c = parent[c]
        return c
    for a in cells:
        for b in cells:
            if all(abs(a[i] - b[i]) <= 1 for i in range(3)):
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    return {c: find(c) for c in cells}


def test_clusters_match_union_find(spark):
    cells = [(0, 0, 1), (1, 1, 2), (2, 2, 3), (10, 10, 1), (11, 10, 1), (20, 0, 5), (3, 3, 4), (5, 5, 6)]
    scores = spark.createDataFrame([(*c, 5.0) for c in cells] + [(30, 30, 1, 1.0), (31, 30, 1, None)],
                                   "x INT, y INT, z INT, score DOUBLE")
    got = {(r.x, r.y, r.z): ((r.cluster_x, r.cluster_y, r.cluster_z), r.cluster_size)
           for r in hotspots.hot_cell_clusters(scores, 3.0).collect()}
    roots = _brute_force_clusters(cells)
    sizes = {root: sum(1 for v in roots.values() if v == root) for root in roots.values()}
    assert got == {c: (roots[c], sizes[roots[c]]) for c in cells}


def test_heavy_cells_meet_their_bounds(spark, sf001):
    counts = {(r.x, r.y, r.z): r.point_count for r in spatial.cell_counts(spark, sf001).collect()}
    total = sum(counts.values())
    got = {(r.x, r.y, r.z): r.estimate for r in spatial.approx_heavy_pickup_cells(spark, sf001).collect()}
    for cell, n in counts.items():
        if n >= 0.001 * total:
            assert cell in got
    for cell, est in got.items():
        assert counts[cell] >= (0.001 - 0.0001) * total
        assert abs(est - counts[cell]) <= 0.0001 * total


@pytest.mark.parametrize("fraction", [0.25, 1.0])
def test_sampled_zone_counts_scale_up(spark, sf001, fraction):
    est = {r.rectangle: r.estimated_points for r in spatial.sampled_zone_counts(spark, sf001, fraction).collect()}
    exact = {r.rectangle: r.num_points for r in spatial.hot_zone_analysis(spark, sf001).collect()}
    assert set(est) <= set(exact)
    if fraction == 1.0:
        assert est == exact
    else:
        assert sum(est.values()) == pytest.approx(sum(exact.values()), rel=0.2)


def test_clusters_match_union_find_on_real_scores(spark, sf001):
    con = duck_connection(sf001)
    hot = [tuple(r) for r in con.execute(
        f"WITH {spatial._PARSED_TRIPS}, {spatial._CELLS}, {spatial._scores_sql(1)} "
        "SELECT x, y, z FROM scores WHERE score >= 3.0").fetchall()]
    roots = _brute_force_clusters(hot) if len(hot) <= 300 else _grid_union_find(hot)
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    got = {(r.x, r.y, r.z): ((r.cluster_x, r.cluster_y, r.cluster_z), r.cluster_size)
           for r in spatial.hot_cell_clusters(spark, sf001).collect()}
    assert got == {c: (roots[c], sizes[roots[c]]) for c in hot}


def _grid_union_find(cells):
    index = {c: i for i, c in enumerate(cells)}
    parent = list(range(len(cells)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i
    for (x, y, z), i in index.items():
        for dx in (-1, 0, 1):
            for dy in (-1, 0, 1):
                for dz in (-1, 0, 1):
                    j = index.get((x + dx, y + dy, z + dz))
                    if j is not None:
                        a, b = find(i), find(j)
                        if a != b:
                            parent[max(a, b)] = min(a, b)
    groups = {}
    for c, i in index.items():
        groups.setdefault(find(i), []).append(c)
    return {c: min(members) for members in groups.values() for c in members}
