"""Physical-plan checks: pruning, pushdown, join strategy and no Python evaluation."""

from tessera.operators import fragments as FR
from tessera.operators import hotspots
from tessera.plans import fragments, movies
from tessera.plans import spatial as spatial_plan
from tessera.sources.tables import read_table
from tessera.sources.trips import load_trips

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_report_plans(spark, sf0001):
    for job in (movies.genre_report, movies.top_movies_per_genre, movies.user_genre_profile,
                spatial_plan.hot_cell_scores, spatial_plan.zone_point_pairs, fragments.fragment_range_query):
        plan = _plan(job(spark, sf0001))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = _plan(movies.user_ratings(spark, sf0001))
    assert "ReadSchema: struct<userid:bigint,movieid:bigint,rating:decimal(38,18)>" in plan
    assert "PushedFilters: [IsNotNull(userid), EqualTo(userid,7)]" in plan


def test_range_query_reads_only_candidate_fragments(spark, workdir):
    rows = spark.createDataFrame([(1, i, float(r), 0) for i, r in enumerate([0.5, 1.5, 2.5, 3.5, 4.5, 5.0])],
                                 "userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT")
    FR.range_fragment(rows, f"{workdir}/r", 5)
    query = FR.fragment_range_query(spark, f"{workdir}/r", 1.5, 2.5)
    assert len(query.collect()) == 2
    scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
    # One file per fragment was written; only fragments 1 and 2 can hold [1.5, 2.5].
    assert scan.metrics().get("numFiles").get().value() == 2


def test_neighbour_sums_form_no_cell_pairs(spark, sf0001):
    counts = hotspots.cell_counts(load_trips(read_table(spark, sf0001, "trips")).rows)
    plan = _plan(hotspots.neighbour_sums(counts))
    assert "Join" not in plan and "Generate" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(movies.top_movies_per_genre(spark, sf0001))
    assert "WindowGroupLimit" in plan
