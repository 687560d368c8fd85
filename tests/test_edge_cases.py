"""Hand-built inputs for the boundary rules of each operator."""

import datetime
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tessera.functions.cells import DEFAULT_GRID
from tessera.operators import fragments as FR
from tessera.operators import hotspots, integrity, movies
from tessera.sources.rating_log import load_rating_log
from tessera.sources.trips import load_trips

RATINGS = "userid BIGINT, movieid BIGINT, rating DECIMAL(38,18), timestamp BIGINT"


def _tables(spark, **overrides):
    base = {
        "users": spark.createDataFrame([(1, "a"), (2, "b")], "userid BIGINT, name STRING"),
        "movies": spark.createDataFrame([(10, "X (2000)"), (11, "Y (2001)")], "movieid BIGINT, title STRING"),
        "genres": spark.createDataFrame([(1, "Comedy"), (2, "Romance")], "genreid BIGINT, name STRING"),
        "taginfo": spark.createDataFrame([(1, "fun")], "tagid BIGINT, content STRING"),
        "ratings": spark.createDataFrame([(1, 10, Decimal("4"), 5)], RATINGS),
        "tags": spark.createDataFrame([(1, 10, 1, 5)], "userid BIGINT, movieid BIGINT, tagid BIGINT, timestamp BIGINT"),
        "hasagenre": spark.createDataFrame([(10, 1)], "movieid BIGINT, genreid BIGINT"),
    }
    base.update({k: (spark.createDataFrame(v[0], v[1]) if isinstance(v, tuple) else v)
                 for k, v in overrides.items()})
    return base


def test_domain_and_not_null(spark):
    rows = [(1, 10, Decimal("0"), 1), (1, 11, Decimal("5"), 1), (2, 10, Decimal("5.5"), 1), (2, 11, None, 1)]
    t = _tables(spark, ratings=(rows, RATINGS))
    bad = sorted(float(r.rating) for r in integrity.check_domain(t["ratings"]).collect())
    assert bad == [0.0, 5.5]
    nulls = {(r.table_name, r.column_name): r.null_count for r in integrity.check_not_null(t).collect()}
    assert nulls[("ratings", "rating")] == 1 and len(nulls) == 18


def test_null_foreign_key_is_not_an_orphan(spark):
    t = _tables(spark, ratings=([(None, 10, Decimal("3"), 1), (9, 10, Decimal("3"), 1)], RATINGS))
    orphans = [(r.table_name, r.column_name, r.value) for r in integrity.check_foreign_key(t).collect()]
    assert orphans == [("ratings", "userid", 9)]


def test_cascade_delete_one_movie(spark):
    t = _tables(spark, ratings=([(1, 10, Decimal("3"), 1), (2, 11, Decimal("3"), 1),
                                 (2, None, Decimal("3"), 1)], RATINGS))
    out = integrity.cascade_delete(t, "movies", [10])
    assert [r.movieid for r in out["movies"].collect()] == [11]
    assert sorted((r.movieid is None, r.movieid) for r in out["ratings"].collect()) == [(False, 11), (True, None)]
    assert out["tags"].count() == 0 and out["hasagenre"].count() == 0
    assert out["users"].count() == 2 and out["genres"].count() == 2


def test_titles_merge_and_links_count_twice(spark):
    m = spark.createDataFrame([(1, "Same"), (2, "Same")], "movieid BIGINT, title STRING")
    r = spark.createDataFrame([(u, mid, Decimal("3"), 0) for mid in (1, 2) for u in range(5)], RATINGS)
    assert [(x.title, x.countofratings) for x in movies.frequently_rated_movies(m, r, 10).collect()] == [("Same", 10)]
    g = spark.createDataFrame([(1, "Comedy"), (3, "Unrated")], "genreid BIGINT, name STRING")
    h = spark.createDataFrame([(1, 1), (1, 1), (2, 3)], "movieid BIGINT, genreid BIGINT")
    counts = {x.name: x.moviecount for x in movies.movies_per_genre(g, m, h).collect()}
    assert counts == {"Comedy": 2, "Unrated": 1}
    empty = r.where("movieid = 99")
    assert movies.avg_rating_in_genre(empty, g, h, "Unrated").collect()[0].average is None
    assert movies.avg_rating_per_genre(g, h, empty).count() == 0


@pytest.mark.parametrize("n,rating,fragment", [
    (5, 0.0, 0), (5, 0.5, 0), (5, 1.0, 0), (5, 1.5, 1), (5, 3.0, 2), (5, 5.0, 4),
    (77, 5.0, 76), (5, -0.5, None), (5, 5.5, None), (5, None, None), (5, float("nan"), None)])
def test_range_fragment_edges(spark, n, rating, fragment):
    df = spark.createDataFrame([(rating,)], "rating DOUBLE")
    assert df.select(FR.range_fragment_of(F.col("rating"), n).alias("f")).first().f == fragment


def _log_rows(spark, ratings, start_seq=1):
    return spark.createDataFrame([(start_seq + i, 1, 100 + i, float(r), 1000 + i) for i, r in enumerate(ratings)],
                                 "seq BIGINT, userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT")


def test_range_insert_equals_bulk_load(spark, workdir):
    ratings = [0, 0.5, 1, 1.5, 3, 5]
    bulk = f"{workdir}/bulk"
    FR.range_fragment(_log_rows(spark, ratings).drop("seq"), bulk, 5)
    inc = f"{workdir}/inc"
    FR.range_fragment(_log_rows(spark, ratings[:2]).drop("seq"), inc, 5)
    FR.range_insert(_log_rows(spark, ratings[2:], 3).drop("seq"), inc, "b1")
    FR.range_insert(_log_rows(spark, ratings[2:], 3).drop("seq"), inc, "b1")  # a rerun adds nothing
    got = sorted((r.fragment, r.rating) for r in FR.read_layout(spark, inc).collect())
    assert got == sorted((r.fragment, r.rating) for r in FR.read_layout(spark, bulk).collect())
    assert [f for f, _ in got] == [0, 0, 0, 1, 2, 4]


def test_round_robin_insert_continues_rotation(spark, workdir):
    layout = f"{workdir}/rr"
    FR.round_robin_fragment(_log_rows(spark, [1] * 7), layout, 3)
    sizes = [r.row_count for r in FR.fragment_counts(spark, layout).orderBy("fragment").collect()]
    assert sizes == [3, 2, 2]
    FR.round_robin_insert(_log_rows(spark, [2] * 3, 100), layout, "b1")
    placed = sorted((r.movieid, r.fragment) for r in FR.read_layout(spark, layout).where("rating = 2").collect())
    assert [f for _, f in placed] == [1, 2, 0]


def test_fragment_query_reads_both_layouts(spark, workdir):
    rows = _log_rows(spark, [1, 2, 3])
    FR.range_fragment(rows.drop("seq"), f"{workdir}/r", 5)
    FR.round_robin_fragment(rows, f"{workdir}/b", 5)
    hits = (FR.fragment_range_query(spark, f"{workdir}/r", 2, 2).collect()
            + FR.fragment_range_query(spark, f"{workdir}/b", 2, 2).collect())
    assert sorted(r.fragment_name for r in hits) == ["range_part1", "rrobin_part1"]
    record = FR.scheme_record(spark, f"{workdir}/r")
    assert FR.fragments_for_bounds(record, 0, 0) == [0]
    assert FR.fragments_for_bounds(record, 1.5, 3.5) == [1, 2, 3]
    assert FR.fragments_for_bounds(record, 6, 7) == []


def test_fragment_count_rejects_zero(spark, workdir):
    with pytest.raises(ValueError):
        FR.range_fragment(_log_rows(spark, [1]).drop("seq"), f"{workdir}/z", 0)


def test_trip_parsing_rules(spark):
    # Made-up meter records covering each parsing rule.
    raw = spark.createDataFrame([
        (1, "2021-03-15 00:30:00", "(-73.985,40.73)"),
        (2, " 2021-03-15 12:30:00 ", "( -73.98, 40.75 )"),
        (3, "2021-03-15 23:30:00", "-73.98,40.75"),
        (4, "2021/03/15T10:00:00", "(-73.98,40.75)"),
        (5, "2021-02-30 10:00:00", "(-73.98,40.75)"),
        (6, "2021-03-15 10:00:60", "(-73.98,40.75)"),
        (7, "2021-03-15 10:00:00", "(-73.98 40.75)"),
        (8, None, "(-73.98,40.75)"),
        (9, "2021-03-15 10:00:00", None),
    ], "trip_id BIGINT, pickup_time STRING, pickup_point STRING")
    loaded = load_trips(raw)
    assert sorted(r.trip_id for r in loaded.rows.collect()) == [1, 2, 3]
    reasons = {r.trip_id: r.reason for r in loaded.quarantine.collect()}
    assert reasons == {4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "bad_point", 8: "null_time", 9: "null_point"}
    cells = hotspots.assign_cells(loaded.rows).orderBy("trip_id").collect()
    assert (cells[0].x, cells[0].y) == (-7399, 4072)
    assert {c.z for c in cells} == {15}
    assert cells[0].pickup_ts == datetime.datetime(2021, 3, 15, 0, 30)


def test_rating_log_rules(spark):
    # Made-up log lines covering each parsing rule.
    lines = [(1, "1::2::3.5::100"), (2, " 1 :: 2 :: 4 :: 100\r"), (3, "1::2::4.0"), (4, "1::2::x::100"),
             (5, ""), (6, "1::2::5.5::100"), (7, "1::2::-0.5::100"), (8, "1::2::3::4::5"),
             (9, "99999999999999999999::2::3::100"), (10, "+1::-2::.5::+100")]
    loaded = load_rating_log(spark.createDataFrame(lines, "seq BIGINT, line STRING"))
    got = {r.seq: (r.userid, r.movieid, r.rating, r.timestamp) for r in loaded.rows.collect()}
    assert got == {1: (1, 2, 3.5, 100), 2: (1, 2, 4.0, 100), 6: (1, 2, 5.5, 100), 7: (1, 2, -0.5, 100),
                   10: (1, -2, 0.5, 100)}
    assert sorted(r.seq for r in loaded.quarantine.collect()) == [3, 4, 5, 8, 9]


@pytest.mark.parametrize("cell,with_self,without", [
    ((-7400, 4070, 15), 27, 26), ((-7450, 4070, 15), 18, 17), ((-7450, 4050, 15), 12, 11),
    ((-7450, 4050, 1), 8, 7)])
def test_neighbour_counts(spark, cell, with_self, without):
    df = spark.createDataFrame([cell], "x INT, y INT, z INT")
    g = DEFAULT_GRID
    row = df.select(g.block_size(F.col("x"), F.col("y"), F.col("z"), True).alias("a"),
                    g.block_size(F.col("x"), F.col("y"), F.col("z"), False).alias("b")).first()
    assert (row.a, row.b) == (with_self, without)


def test_scores_overflow_uniform_and_empty(spark):
    big = spark.createDataFrame([(-7400, 4070, 15, 46341)], "x INT, y INT, z INT, point_count BIGINT")
    m = hotspots.grid_moments(big).first()
    assert m.square_total == 46341.0 ** 2
    assert hotspots.getis_ord_scores(big).first().score is not None
    empty = big.where("x = 0")
    assert hotspots.getis_ord_scores(empty).count() == 0
    g = type(DEFAULT_GRID)(min_x=0, max_x=1, min_y=0, max_y=0, min_z=1, max_z=1)
    uniform = spark.createDataFrame([(0, 0, 1, 3), (1, 0, 1, 3)], "x INT, y INT, z INT, point_count BIGINT")
    assert [r.score for r in hotspots.getis_ord_scores(uniform, g).collect()] == [None, None]
