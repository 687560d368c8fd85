"""Raw text inputs: rating logs in file order, delimited trip files and zone lines."""

from tessera.sources.rating_log import load_ratings, read_log_lines
from tessera.sources.trips import load_trips


def test_log_lines_keep_file_order(spark, workdir):
    # Made-up log lines; the second file sorts after the first.
    lines_a = [f"{u}::{100 + u}::{(u % 10) / 2}::{1000 + u}" for u in range(1, 1201)]
    lines_b = ["bad line", "7::8::4.5::99"]
    with open(f"{workdir}/a.dat", "w") as f:
        f.write("\n".join(lines_a) + "\n")
    with open(f"{workdir}/b.dat", "w") as f:
        f.write("\n".join(lines_b) + "\n")
    got = read_log_lines(spark, workdir).orderBy("seq").collect()
    assert [r.seq for r in got] == list(range(1, 1203))
    assert [r.line for r in got] == lines_a + lines_b
    loaded = load_ratings(spark, workdir)
    assert loaded.rows.count() == 1201 and loaded.quarantine.count() == 1


def test_file_order_survives_split_files(spark, workdir):
    # Made-up log lines, enough to split one file into many blocks.
    lines = [f"{i % 997}::{i % 89}::{(i % 11) / 2}::{1_000_000 + i}" for i in range(60_000)]
    with open(f"{workdir}/big.dat", "w") as f:
        f.write("\n".join(lines) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "65536")
    try:
        df = read_log_lines(spark, f"{workdir}/big.dat")
        assert spark.read.text(f"{workdir}/big.dat").rdd.getNumPartitions() > 8
        got = [r.line for r in df.orderBy("seq").collect()]
        seqs = sorted(r.seq for r in df.select("seq").collect())
    finally:
        spark.conf.set(key, before)
    assert got == lines and seqs == list(range(1, len(lines) + 1))
