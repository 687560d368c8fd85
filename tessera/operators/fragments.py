"""Horizontally fragmented rating datasets: range and round-robin layouts.

A layout is one parquet dataset partitioned by ``fragment_name``
(``range_part<i>`` or ``rrobin_part<i>``), written in one scan with a routing
column instead of one scan per fragment. Beside the data, ``_scheme.json``
records the scheme, n and the rating domain, because an empty fragment leaves no
folder to discover. Every append (the bulk load or an insert batch) is written
under its own attempt folder and published by a commit record; readers only see
committed attempts, so a batch that stopped halfway is invisible and rerunning a
committed batch changes nothing.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.numbering import number_rows
from tessera.storage import (committed_rows, commits, is_committed, path_exists, read_json_marker, record_commit,
                             write_json_marker)

RANGE = "range"
ROUND_ROBIN = "round_robin"
PREFIX = {RANGE: "range_part", ROUND_ROBIN: "rrobin_part"}
COLUMNS = {RANGE: ("userid", "movieid", "rating", "timestamp"),
           ROUND_ROBIN: ("userid", "movieid", "rating")}
SCHEMA = {RANGE: "userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT",
          ROUND_ROBIN: "userid BIGINT, movieid BIGINT, rating DOUBLE"}


def range_fragment_of(rating: Column, n: int, lo: float = 0.0, hi: float = 5.0) -> Column:
    """Fragment of a rating: 0 holds [lo, lo + w], i > 0 holds (lo + i*w, lo + (i+1)*w].

    NULL for ratings outside [lo, hi] (and NULL or NaN ratings). The product is
    taken before the division, which is exact for half-step ratings.
    """
    inside = rating.between(F.lit(lo), F.lit(hi)) & ~F.isnan(rating)
    raw = F.ceil((rating - F.lit(lo)) * F.lit(n) / F.lit(hi - lo)) - 1
    return F.when(inside, F.greatest(raw, F.lit(0)).cast("int"))


def _check_n(n: int) -> None:
    if n < 1:
        raise ValueError("the number of fragments must be at least 1")


def _named(fragment: Column, scheme: str) -> Column:
    return F.concat(F.lit(PREFIX[scheme]), fragment.cast("string"))


def scheme_record(spark: SparkSession, layout_dir: str) -> dict:
    record = read_json_marker(spark, f"{layout_dir}/_scheme.json")
    if record is None:
        raise FileNotFoundError(f"no fragmented layout at {layout_dir}")
    return record


def _append(rows: DataFrame, layout_dir: str, scheme: str, commit_id: str) -> None:
    """Write ``rows`` (with ``fragment``) as one committed attempt, unless already committed."""
    spark = rows.sparkSession
    done = commits(spark, layout_dir)
    if is_committed(done, commit_id):
        return
    attempt = uuid.uuid4().hex
    out = (rows.select(_named(F.col("fragment"), scheme).alias("fragment_name"), *COLUMNS[scheme])
           .withColumn("attempt", F.lit(attempt)))
    out.write.mode("append").partitionBy("attempt", "fragment_name").parquet(layout_dir)
    new_dir = f"{layout_dir}/attempt={attempt}"
    written = spark.read.schema(SCHEMA[scheme]).parquet(new_dir).count() if path_exists(spark, new_dir) else 0
    record_commit(spark, layout_dir, done, attempt, commit_id, written)


def read_layout(spark: SparkSession, layout_dir: str, fragments: list[int] | None = None) -> DataFrame:
    """Committed rows of a layout with an integer ``fragment`` column.

    With ``fragments``, only those fragment folders are listed and read.
    """
    scheme = scheme_record(spark, layout_dir)["scheme"]
    attempts = [commit.folder for commit in commits(spark, layout_dir)]
    df = (spark.read.schema(f"{SCHEMA[scheme]}, attempt STRING, fragment_name STRING")
          .parquet(layout_dir).where(F.col("attempt").isin(attempts)))
    if fragments is not None:
        df = df.where(F.col("fragment_name").isin([f"{PREFIX[scheme]}{i}" for i in fragments]))
    fragment = F.regexp_extract("fragment_name", r"([0-9]+)$", 1).cast("int")
    return df.select(fragment.alias("fragment"), "fragment_name", *COLUMNS[scheme])


def create_layout(spark: SparkSession, layout_dir: str, scheme: str, n: int,
                  lo: float = 0.0, hi: float = 5.0) -> None:
    _check_n(n)
    record = {"scheme": scheme, "n": n}
    if scheme == RANGE:
        record.update({"lo": lo, "hi": hi})
    write_json_marker(spark, f"{layout_dir}/_scheme.json", record)
    stored = scheme_record(spark, layout_dir)
    if stored != record:
        raise ValueError(f"{layout_dir} already holds a different layout: {stored}")


def route_range(rows: DataFrame, n: int, lo: float = 0.0, hi: float = 5.0) -> tuple[DataFrame, DataFrame]:
    """(rows with their ``fragment``, rows outside the domain)."""
    _check_n(n)
    routed = rows.withColumn("fragment", range_fragment_of(F.col("rating"), n, lo, hi))
    return routed.where(F.col("fragment").isNotNull()), routed.where(F.col("fragment").isNull()).drop("fragment")


def range_fragment(rows: DataFrame, layout_dir: str, n: int = 5, lo: float = 0.0, hi: float = 5.0,
                   commit_id: str = "load") -> DataFrame:
    """Write the range layout of ``rows``; returns the rows outside the domain."""
    create_layout(rows.sparkSession, layout_dir, RANGE, n, lo, hi)
    placed, outside = route_range(rows, n, lo, hi)
    _append(placed, layout_dir, RANGE, commit_id)
    return outside


def range_insert(batch: DataFrame, layout_dir: str, commit_id: str) -> DataFrame:
    """Append a batch to the fragments owning its ratings; returns rows placed nowhere."""
    record = scheme_record(batch.sparkSession, layout_dir)
    placed, outside = route_range(batch, record["n"], record["lo"], record["hi"])
    _append(placed, layout_dir, RANGE, commit_id)
    return outside


def deal_round_robin(rows: DataFrame, n: int, order_col: str = "seq", start: int = 0) -> DataFrame:
    """Row k (k = start + 1, start + 2, ... in ``order_col`` order) goes to fragment (k - 1) mod n."""
    _check_n(n)
    numbered = number_rows(rows, order_col, "_k", start=start + 1)
    return numbered.withColumn("fragment", F.pmod(F.col("_k") - 1, F.lit(n)).cast("int")).drop("_k")


def round_robin_fragment(rows: DataFrame, layout_dir: str, n: int = 5, order_col: str = "seq",
                         commit_id: str = "load") -> None:
    """Write the round-robin layout of ``rows`` dealt in ``order_col`` order."""
    create_layout(rows.sparkSession, layout_dir, ROUND_ROBIN, n)
    if is_committed(commits(rows.sparkSession, layout_dir), commit_id):
        return
    _append(deal_round_robin(rows, n, order_col), layout_dir, ROUND_ROBIN, commit_id)


def round_robin_insert(batch: DataFrame, layout_dir: str, commit_id: str, order_col: str = "seq") -> None:
    """Append a batch, continuing the rotation from the committed row count."""
    spark = batch.sparkSession
    done = commits(spark, layout_dir)
    if is_committed(done, commit_id):
        return
    n = scheme_record(spark, layout_dir)["n"]
    start = committed_rows(spark, layout_dir, done)
    _append(deal_round_robin(batch, n, order_col, start), layout_dir, ROUND_ROBIN, commit_id)


def fragments_for_bounds(record: dict, lo_q: float, hi_q: float) -> list[int]:
    """Range fragments that can hold a rating in [lo_q, hi_q]."""
    n, lo, hi = record["n"], record["lo"], record["hi"]
    a, b = max(lo_q, lo), min(hi_q, hi)
    if a > b:
        return []

    def frag(v: float) -> int:
        # The same double arithmetic as range_fragment_of, so edges agree exactly.
        return max(0, math.ceil((v - lo) * n / (hi - lo)) - 1)
    first, last = frag(a), frag(b)
    return list(range(first, min(last, n - 1) + 1))


def fragment_range_query(spark: SparkSession, layout_dir: str, lo_q: float, hi_q: float) -> DataFrame:
    """Rows with lo_q <= rating <= hi_q as (fragment_name, userid, movieid, rating).

    A range layout reads only the fragment folders that can hold the bounds.
    """
    record = scheme_record(spark, layout_dir)
    fragments = fragments_for_bounds(record, lo_q, hi_q) if record["scheme"] == RANGE else None
    rows = read_layout(spark, layout_dir, fragments)
    return (rows.where(F.col("rating").between(F.lit(lo_q), F.lit(hi_q)))
            .select("fragment_name", "userid", "movieid", "rating"))


def fragment_point_query(spark: SparkSession, layout_dir: str, value: float) -> DataFrame:
    """Rows with rating = value; a range layout reads the single fragment owning it."""
    return fragment_range_query(spark, layout_dir, value, value)


def _slot(rating: Column, n: int, lo: float, hi: float) -> Column:
    """The fragment of a rating, -1 below the domain and n above it; it never falls when the rating rises."""
    return (F.when(rating < F.lit(lo), F.lit(-1)).when(rating > F.lit(hi), F.lit(n))
            .otherwise(range_fragment_of(rating, n, lo, hi)))


def answer_range_queries(layout_dir: str, queries: DataFrame, lo: float = 0.0, hi: float = 5.0) -> DataFrame:
    """Stored rows for each of many ``queries(query, low, high)``, bounds inclusive, from one scan of a layout.

    Ranges are first matched to the fragments that they touch; a range layout reads the folders of
    those only. Rows then meet the ranges of their own fragment. A round-robin layout has rows of all
    ratings in every fragment, so there rows and ranges meet by the fragment that a range layout
    over ``lo`` to ``hi`` would give them. A range that ends before it begins, or has a null
    bound, matches nothing. Returns ``query, fragment_name, userid, movieid, rating``, one row per query and matching row.
    """
    spark = queries.sparkSession
    record = scheme_record(spark, layout_dir)
    n, lo, hi = record["n"], record.get("lo", lo), record.get("hi", hi)
    touched = queries.where("low <= high").select("query", "low", "high", F.explode(F.sequence(
        _slot(F.col("low"), n, lo, hi), _slot(F.col("high"), n, lo, hi))).alias("slot"))
    fragments = None
    if record["scheme"] == RANGE:
        # No more values than fragments come back.
        fragments = sorted(r[0] for r in touched.where(F.col("slot").between(0, n - 1)).select("slot").distinct().collect())
    rows = read_layout(spark, layout_dir, fragments).withColumn("slot", _slot(F.col("rating"), n, lo, hi))
    return (rows.join(touched, "slot").where(F.col("rating").between(F.col("low"), F.col("high")))
            .select("query", "fragment_name", "userid", "movieid", "rating"))


def reconstruct_fragments(spark: SparkSession, layout_dir: str) -> DataFrame:
    """Bag union of every committed fragment, the fragment columns dropped."""
    scheme = scheme_record(spark, layout_dir)["scheme"]
    return read_layout(spark, layout_dir).select(*COLUMNS[scheme])


def fragment_counts(spark: SparkSession, layout_dir: str) -> DataFrame:
    """(scheme, fragment, row_count) for fragments 0 .. n-1, empty ones included."""
    record = scheme_record(spark, layout_dir)
    counts = read_layout(spark, layout_dir).groupBy("fragment").agg(F.count(F.lit(1)).alias("row_count"))
    return (spark.range(record["n"]).select(F.col("id").cast("int").alias("fragment"))
            .join(counts, "fragment", "left")
            .select(F.lit(record["scheme"]).alias("scheme"), "fragment",
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def _bag_difference(wanted: DataFrame, found: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct rows whose number differs: ``cols`` and ``_n``, copies in ``wanted`` less copies in ``found``.

    Grouping treats nulls as equal, so rows with null fields compare like any other.
    """
    signed = wanted.select(*cols, F.lit(1).alias("_n")).union(found.select(*cols, F.lit(-1).alias("_n")))
    return signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)


def verify_fragments(spark: SparkSession, layout_dir: str, source: DataFrame, n: int,
                  order_col: str = "seq") -> DataFrame:
    """Audit a layout against its source rows, comparing bags.

    Rows: fragment_count (n in the stored record), missing_rows, extra_rows and
    misplaced_fragments (fragments whose bag differs from what the rule assigns).
    """
    record = scheme_record(spark, layout_dir)
    scheme = record["scheme"]
    cols = list(COLUMNS[scheme])
    stored = read_layout(spark, layout_dir).select("fragment", *cols)
    if scheme == RANGE:
        expected = source.withColumn("fragment", range_fragment_of(F.col("rating"), record["n"],
                                                                   record["lo"], record["hi"]))
    else:
        expected = deal_round_robin(source, record["n"], order_col)
    expected = expected.select("fragment", *cols)
    diffs = _bag_difference(source, stored, cols).agg(
        F.coalesce(F.sum(F.greatest("_n", F.lit(0))), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.greatest(-F.col("_n"), F.lit(0))), F.lit(0)).alias("extra")).first()
    misplaced = (_bag_difference(expected.where(F.col("fragment").isNotNull()), stored, ["fragment", *cols])
                 .select("fragment").distinct().count())
    rows = [(scheme, "fragment_count", int(record["n"]), int(record["n"]) == n),
            (scheme, "missing_rows", int(diffs["missing"]), int(diffs["missing"]) == 0),
            (scheme, "extra_rows", int(diffs["extra"]), int(diffs["extra"]) == 0),
            (scheme, "misplaced_fragments", int(misplaced), int(misplaced) == 0)]
    return spark.createDataFrame(rows, "scheme STRING, check STRING, value BIGINT, passed BOOLEAN")
