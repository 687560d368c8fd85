"""Small file-system helpers over Hadoop's FileSystem API.

They work on any Hadoop-compatible store (local disk, HDFS, S3A, ABFS), which is
what a job writing fragments or progress markers on a cluster needs.
"""

from __future__ import annotations

import json
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it is missing)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small marker or manifest file once; never replace an existing one.

    The content is written beside the target and renamed into place, so a reader
    never sees a half-written marker. Returns False when the target already
    exists (another attempt finished first), in which case nothing changes.
    """
    fs, hpath = _fs_and_path(spark, path)
    if fs.exists(hpath):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.inprogress")
    stream = fs.create(tmp, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    return bool(fs.rename(tmp, hpath))


def read_text_file(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_json_marker(spark: SparkSession, path: str, payload: dict) -> bool:
    return write_text_file(spark, path, json.dumps(payload, sort_keys=True))


def read_json_marker(spark: SparkSession, path: str) -> dict | None:
    text = read_text_file(spark, path)
    return None if text is None else json.loads(text)


COMMITS = "_commits"


class Commit(NamedTuple):
    """A finished batch of a table: its place in the order of batches, its folder and its name."""

    number: int
    folder: str
    batch_id: str


def commits(spark: SparkSession, table_dir: str) -> list[Commit]:
    """The finished batches of a table, oldest first, from one listing; no record is read."""
    names = [n[:-len(".json")].split(".", 2) for n in list_children(spark, f"{table_dir}/{COMMITS}") if n.endswith(".json")]
    return [Commit(int(number), folder, batch_id) for number, folder, batch_id in sorted(names)]


def is_committed(done: list[Commit], batch_id: str) -> bool:
    return any(commit.batch_id == batch_id for commit in done)


def committed_rows(spark: SparkSession, table_dir: str, done: list[Commit]) -> int:
    """Rows of all finished batches. The newest record holds their total, so it is the only one read."""
    if not done:
        return 0
    return int(read_json_marker(spark, f"{table_dir}/{COMMITS}/{_record_name(done[-1])}")["total_rows"])


def _record_name(commit: Commit) -> str:
    return f"{commit.number:012d}.{commit.folder}.{commit.batch_id}.json"


def record_commit(spark: SparkSession, table_dir: str, done: list[Commit], folder: str, batch_id: str, rows: int) -> None:
    """Publish a finished batch on top of the batches ``done``, those known when it started.

    A table has one writer at a time. If another one finished a batch meanwhile, this
    one fails and nothing is published; run it again.
    """
    if "/" in batch_id:
        raise ValueError(f"a batch id names a file and can't hold '/': {batch_id}")
    if commits(spark, table_dir) != done:
        raise RuntimeError(f"another writer finished a batch in {table_dir}")
    commit = Commit(done[-1].number + 1 if done else 0, folder, batch_id)
    write_json_marker(spark, f"{table_dir}/{COMMITS}/{_record_name(commit)}",
                      {"rows": rows, "total_rows": committed_rows(spark, table_dir, done) + rows})


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())
