"""Raw record files: every value reads back unchanged; task batches over them."""

import pytest

from tessera.plans.spatial import raw_file_task_batch
from tessera.sources.records import read_records, write_records


@pytest.mark.parametrize("sep", [";", "|", "\t"])
def test_round_trip(spark, workdir, sep):
    # Made-up values with everything that a text format could lose.
    values = [None, "", " ", "\\N", "\\", "\\\\n", "\n", "\r\n", "a;b|c\td", '"', 'x"y', "\\s", "\\\n", " é  ", "null", "\\\\\\N"]
    rows = [(i, a, b) for i, (a, b) in enumerate((a, b) for a in values for b in values)]
    df = spark.createDataFrame(rows, "i INT, a STRING, b STRING")
    write_records(df, f"{workdir}/records", sep)
    found = {tuple(r.fields) for r in read_records(spark, f"{workdir}/records", sep).collect()}
    assert found == {(str(i), a, b) for i, a, b in rows}


def test_batch_over_other_files(spark, workdir):
    def files(name, points):
        trips = spark.createDataFrame([("V", f"2021-03-0{1 + k % 3} 10:00:00", "", "", "", p) for k, p in enumerate(points)],
                                      ", ".join(f"c{k} STRING" for k in range(6)))
        write_records(trips, f"{workdir}/{name}")
        return f"{workdir}/{name}"
    zones = spark.createDataFrame([("-74,40,-73,41",), (" -74,40,-73,41 ",), ("no zone",)], "rectangle STRING")
    write_records(zones, f"{workdir}/zones")
    first = files("first", ["(-73.95,40.75)"] * 3 + ["nowhere"])
    second = files("second", ["(-73.85,40.65)"] * 2)

    def run(trips):
        tasks = [("hotzoneanalysis", trips, f"{workdir}/zones"), ("hotcellanalysis", trips)]
        return sorted(tuple(r) for r in raw_file_task_batch(spark, tasks, f"{workdir}/out").collect())
    assert run(first)[:2] == [(0, 1, " -74,40,-73,41 ", 3), (0, 2, "-74,40,-73,41", 3)]
    assert spark.read.parquet(f"{workdir}/out0-quarantine/trips").count() == 1
    again = run(second)
    assert [r[3] for r in again] == [2, 2, None, None] and {r[2] for r in again[2:]} == {"-7385,4065,1", "-7385,4065,2"}
    assert spark.read.csv(f"{workdir}/out1").count() == 2


def test_bad_tasks_write_nothing(spark, workdir):
    for task in [("coldzoneanalysis", "a"), ("hotzoneanalysis", "a"), ("hotcellanalysis", "a", "b")]:
        with pytest.raises(ValueError):
            raw_file_task_batch(spark, [("hotcellanalysis", "missing"), task], f"{workdir}/out")
