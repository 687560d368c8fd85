"""Side effects the jobs promise: sinks, strict modes, refusals and resumption."""

import json
import os

import pytest

from tessera.plans import fragments, integrity, movies, spatial
from tessera.sources.businesses import read_business_json
from tessera.sources.loaded import InvalidInputError
from tessera.sources.sinks import read_csv, save_as_table, write_csv, write_delimited


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                out.extend(f.read().splitlines())
    return out


def test_delimited_lines_keep_null_positions(spark, workdir):
    df = spark.createDataFrame([("a", None, "c"), ("x,y", "b", None)], "p STRING, q STRING, r STRING")
    write_delimited(df, f"{workdir}/lines", "$")
    assert sorted(_lines(f"{workdir}/lines")) == ["a$$c", "x,y$b$"]


def test_csv_quotes_fields_with_commas_and_reads_back(spark, workdir):
    df = spark.createDataFrame([("-73.9,40.7,-73.8,40.8", 3)], "rectangle STRING, num_points BIGINT")
    write_csv(df, f"{workdir}/csv")
    assert _lines(f"{workdir}/csv") == ['"-73.9,40.7,-73.8,40.8",3']
    back = read_csv(spark, f"{workdir}/csv", "rectangle STRING, num_points BIGINT").collect()
    assert [tuple(r) for r in back] == [("-73.9,40.7,-73.8,40.8", 3)]


def test_save_as_table_refuses_an_existing_name(spark, workdir):
    df = spark.createDataFrame([(1,)], "a INT")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS sink_test LOCATION '{workdir}/db'")
    save_as_table(df, "sink_test.t1")
    with pytest.raises(Exception):
        save_as_table(df, "sink_test.t1")
    assert spark.table("sink_test.t1").count() == 1


def test_business_json_reads_the_declared_fields(spark, workdir):
    # Made-up business documents.
    docs = [{"business_id": "b1", "name": "Cafe, One", "full_address": "1 Main St\nTown, AZ", "city": "Town",
             "state": "AZ", "latitude": 33.4, "longitude": -111.9, "categories": ["Coffee & Tea"], "stars": 4.0},
            {"business_id": "b2", "name": "Two", "city": None, "categories": []}]
    with open(f"{workdir}/b.json", "w") as f:
        f.write("\n".join(json.dumps(d) for d in docs) + "\n")
    rows = {r.business_id: r for r in read_business_json(spark, f"{workdir}/b.json").collect()}
    assert rows["b1"].full_address == "1 Main St\nTown, AZ" and rows["b1"].categories == ["Coffee & Tea"]
    assert rows["b2"].city is None and rows["b2"].categories == []


def test_strict_loads_fail_on_bad_rows(spark, workdir):
    tables = f"{workdir}/tables"
    # Made-up log lines and trip records, one of each deliberately malformed.
    spark.createDataFrame([(1, "1::2::3::4"), (2, "1::2::x::4")], "seq BIGINT, line STRING") \
        .write.parquet(f"{tables}/rating_log.parquet")
    spark.createDataFrame([(1, "2021-03-01 10:00:00", "(-73.9,40.7)"), (2, "2021-03-01", "(-73.9,40.7)")],
                          "trip_id BIGINT, pickup_time STRING, pickup_point STRING") \
        .write.parquet(f"{tables}/trips.parquet")
    with pytest.raises(InvalidInputError):
        fragments.load_rating_log(spark, tables, output_dir=f"{workdir}/log", strict=True)
    assert not os.path.exists(f"{workdir}/log")
    with pytest.raises(InvalidInputError):
        spatial.load_trips(spark, tables, output_dir=f"{workdir}/trips", strict=True)
    assert fragments.load_rating_log(spark, tables, output_dir=f"{workdir}/lenient").count() == 1


def test_quarantines_hold_reasons(spark, sf0001, workdir):
    rows = fragments.load_rating_log(spark, sf0001, output_dir=f"{workdir}/log")
    total = spark.read.parquet(f"{sf0001}/rating_log.parquet").count()
    bad = spark.read.parquet(f"{workdir}/log").where("outcome <> 'ok'")
    assert rows.count() + bad.count() == total and bad.where("outcome IS NULL").count() == 0


def test_schema_load_refuses_to_overwrite(spark, sf0001, workdir):
    first = {r.table_name: r for r in integrity.movie_schema_load(spark, sf0001, output_dir=workdir).collect()}
    assert all(r.rows_in == r.rows_loaded + r.rows_rejected for r in first.values())
    quarantined = spark.read.parquet(f"{workdir}/quarantine/ratings").groupBy("rule").count().collect()
    assert {r.rule for r in quarantined} <= {"not_null", "primary_key", "domain", "foreign_key"}
    with pytest.raises(ValueError):
        integrity.movie_schema_load(spark, sf0001, output_dir=workdir)


def test_stored_queries_refuse_existing_names(spark, sf0001, workdir):
    spark.sql(f"CREATE DATABASE IF NOT EXISTS stored_reports LOCATION '{workdir}/reports'")
    counts = movies.save_query_results(spark, sf0001, database="stored_reports")
    assert counts.count() == 9
    with pytest.raises(ValueError):
        movies.save_query_results(spark, sf0001, database="stored_reports")


def test_task_batch_checks_names_and_resumes(spark, sf0001, workdir, monkeypatch):
    prefix = f"{workdir}/task"
    with pytest.raises(ValueError):
        spatial.spatial_task_batch(spark, sf0001, prefix, ["hotzoneanalysis", "nosuchtask"])
    assert not os.path.exists(f"{prefix}0")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as stopped, pytest.raises(RuntimeError):
        stopped.setattr(spatial, "hot_cell_analysis", stop)
        spatial.spatial_task_batch(spark, sf0001, prefix)
    stamp = os.path.getmtime(f"{prefix}0/_SUCCESS")
    rows = spatial.spatial_task_batch(spark, sf0001, prefix).collect()
    assert [r.task for r in rows] == ["hotzoneanalysis", "hotcellanalysis"]
    assert os.path.getmtime(f"{prefix}0/_SUCCESS") == stamp
    assert len(_lines(f"{prefix}1")) == rows[1].row_count


def test_task_batch_over_new_data_overwrites(spark, workdir):
    # Made-up trips and zones; one zone line has outer spaces and one does not parse.
    for name, copies in (("old", 1), ("new", 3)):
        spark.createDataFrame([(i, "2021-03-01 10:00:00", "(-73.9,40.7)") for i in range(copies)] + [(9, "noon", "x")],
                              "trip_id BIGINT, pickup_time STRING, pickup_point STRING").write.parquet(f"{workdir}/{name}/trips.parquet")
        spark.createDataFrame([(" -74,40,-73,41 ",), ("-74,40,-73",)], "rectangle STRING").write.parquet(f"{workdir}/{name}/zones.parquet")
    prefix = f"{workdir}/task"
    for name, points in (("old", 1), ("new", 3)):
        spatial.spatial_task_batch(spark, f"{workdir}/old", prefix, [("hotzoneanalysis", f"{workdir}/{name}")])
        assert [tuple(r) for r in read_csv(spark, f"{prefix}0", "z STRING, n BIGINT").collect()] == [(" -74,40,-73,41 ", points)]
    assert [tuple(r) for r in spark.read.parquet(f"{prefix}0-quarantine/zones").collect()] == [("-74,40,-73", "bad_rectangle")]
    assert [tuple(r) for r in spark.read.parquet(f"{prefix}0-quarantine/trips").collect()] == [(9, "bad_time")]
