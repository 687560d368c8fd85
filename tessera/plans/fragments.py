"""Rating-log jobs: strict parsing, gap-free numbering and fragmented layouts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import fragments as FR
from tessera.operators.integrity import compare_ratings
from tessera.operators.numbering import number_rows as number_rows_op
from tessera.plans.common import output_folder
from tessera.sources.loaded import Loaded
from tessera.sources.rating_log import load_rating_log as parse_log
from tessera.sources.rating_log import stage_rating_log
from tessera.sources.sinks import write_delimited, write_delimited_parts
from tessera.sources.tables import read_table


def staged_ratings(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                   strict: bool = False) -> Loaded:
    """Parse the rating log once into typed rows and a quarantine (one scan).

    In strict mode a bad line fails the job before anything is written.
    """
    log = read_table(spark, tables_dir, "rating_log")
    if strict:
        parse_log(log).require_clean()
    return stage_rating_log(log, output_folder(spark, output_dir, "rating-log"))


def parsed_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid rows of the rating log (seq, userid, movieid, rating, timestamp)."""
    return staged_ratings(spark, tables_dir).rows


def load_rating_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                    strict: bool = False) -> DataFrame:
    """Typed ratings and bad lines (seq, line, reason), written in one pass under
    ``output_dir`` partitioned by outcome. In strict mode any bad line fails the
    job before writing."""
    return staged_ratings(spark, tables_dir, output_dir, strict).rows


def reconcile_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which ratings the rating log and the ratings table hold alike, differently or alone."""
    return compare_ratings(parse_log(read_table(spark, tables_dir, "rating_log")).rows, read_table(spark, tables_dir, "ratings"))


def number_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating-log line, valid or not, numbered from 1 in file (seq) order."""
    log = read_table(spark, tables_dir, "rating_log").select("seq")
    return number_rows_op(log, "seq").select("seq", "row_number")


def build_layouts(spark: SparkSession, tables_dir: str, n: int = 5, output_dir: str | None = None,
                  schemes=(FR.RANGE, FR.ROUND_ROBIN)) -> dict[str, str]:
    """Fragment all parsed rows into the requested layouts; returns their folders."""
    out = output_folder(spark, output_dir, "fragments")
    rows = parsed_ratings(spark, tables_dir)
    dirs = {}
    if FR.RANGE in schemes:
        dirs[FR.RANGE] = f"{out}/range"
        outside = FR.range_fragment(rows.drop("seq"), dirs[FR.RANGE], n)
        outside.write.mode("overwrite").parquet(f"{out}/range_quarantine")
    if FR.ROUND_ROBIN in schemes:
        dirs[FR.ROUND_ROBIN] = f"{out}/round_robin"
        FR.round_robin_fragment(rows, dirs[FR.ROUND_ROBIN], n)
    return dirs


def range_fragment(spark: SparkSession, tables_dir: str, n: int = 5,
                   output_dir: str | None = None) -> DataFrame:
    """Range layout of the parsed log; returns the stored fragments."""
    dirs = build_layouts(spark, tables_dir, n, output_dir, (FR.RANGE,))
    return FR.read_layout(spark, dirs[FR.RANGE]).drop("fragment_name")


def round_robin_fragment(spark: SparkSession, tables_dir: str, n: int = 5,
                         output_dir: str | None = None) -> DataFrame:
    """Round-robin layout of the parsed log in seq order; returns the stored fragments."""
    dirs = build_layouts(spark, tables_dir, n, output_dir, (FR.ROUND_ROBIN,))
    return FR.read_layout(spark, dirs[FR.ROUND_ROBIN]).drop("fragment_name")


def _query_both(spark: SparkSession, tables_dir: str, lo: float, hi: float, n: int,
                output_dir: str | None, label: str) -> DataFrame:
    out = output_folder(spark, output_dir, label)
    dirs = build_layouts(spark, tables_dir, n, f"{out}/layouts")
    result = reduce(DataFrame.unionByName,
                    [FR.fragment_range_query(spark, d, lo, hi) for d in dirs.values()])
    write_delimited(result, f"{out}/lines", ",")
    return result


def fragment_range_query(spark: SparkSession, tables_dir: str, lo: float = 1.5, hi: float = 3.5,
                         n: int = 5, output_dir: str | None = None) -> DataFrame:
    """Rows with lo <= rating <= hi from both layouts, labelled by fragment name;
    also written as ``fragment_name,userid,movieid,rating`` lines."""
    return _query_both(spark, tables_dir, lo, hi, n, output_dir, "range-query")


def fragment_point_query(spark: SparkSession, tables_dir: str, v: float = 3.0, n: int = 5,
                         output_dir: str | None = None) -> DataFrame:
    """Rows with rating = v from both layouts; only one range fragment is read."""
    return _query_both(spark, tables_dir, v, v, n, output_dir, "point-query")


def stored_fragment_queries(spark: SparkSession, layouts: list[str], queries: list[tuple[float, float]],
                            output_dir: str | None = None) -> DataFrame:
    """Answer rating queries, given as inclusive bounds, from fragments that are already stored.

    The layouts stay as they are. The answer to query i is also written under ``output_dir/query=<i>``, as
    lines ``fragment_name,userid,movieid,rating``; a query without rows leaves no folder.
    """
    asked = spark.createDataFrame([(i, float(low), float(high)) for i, (low, high) in enumerate(queries)],
                                  "query INT, low DOUBLE, high DOUBLE")
    result = reduce(DataFrame.unionByName, [FR.answer_range_queries(layout, asked) for layout in layouts])
    write_delimited_parts(result, f"{output_folder(spark, output_dir, 'stored-queries')}/lines", "query")
    return result


def fragment_counts(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    dirs = build_layouts(spark, tables_dir, n)
    return reduce(DataFrame.unionByName, [FR.fragment_counts(spark, d) for d in dirs.values()])


def verify_fragments(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    dirs = build_layouts(spark, tables_dir, n)
    source = parsed_ratings(spark, tables_dir)
    return reduce(DataFrame.unionByName,
                  [FR.verify_fragments(spark, d, source, n) for d in dirs.values()])


def reconstruct_fragments(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Bag union of every range fragment, the fragment number dropped."""
    dirs = build_layouts(spark, tables_dir, n, schemes=(FR.RANGE,))
    return FR.reconstruct_fragments(spark, dirs[FR.RANGE])


# Reference SQL (DuckDB dialect, tables registered as views under their names).

_FIELD_INT = r"^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$"
_FIELD_DEC = r"^[ \t\r\n]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))[ \t\r\n]*$"

_PARSED_LOG = f"""
f AS (SELECT seq, line, string_split(line, '::') AS p FROM rating_log),
typed AS (
  SELECT seq,
    CASE WHEN len(p) = 4 AND regexp_full_match(p[1], '{_FIELD_INT}') THEN TRY_CAST(regexp_extract(p[1], '{_FIELD_INT}', 1) AS BIGINT) END AS userid,
    CASE WHEN len(p) = 4 AND regexp_full_match(p[2], '{_FIELD_INT}') THEN TRY_CAST(regexp_extract(p[2], '{_FIELD_INT}', 1) AS BIGINT) END AS movieid,
    CASE WHEN len(p) = 4 AND regexp_full_match(p[3], '{_FIELD_DEC}') THEN TRY_CAST(regexp_extract(p[3], '{_FIELD_DEC}', 1) AS DOUBLE) END AS rating,
    CASE WHEN len(p) = 4 AND regexp_full_match(p[4], '{_FIELD_INT}') THEN TRY_CAST(regexp_extract(p[4], '{_FIELD_INT}', 1) AS BIGINT) END AS timestamp
  FROM f),
parsed AS (SELECT * FROM typed WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL
           AND timestamp IS NOT NULL),
ranged AS (SELECT *, greatest(0, CAST(ceil(rating * 5 / 5.0) AS INTEGER) - 1) AS fragment FROM parsed
           WHERE rating BETWEEN 0 AND 5),
robin AS (SELECT *, CAST((ROW_NUMBER() OVER (ORDER BY seq) - 1) % 5 AS INTEGER) AS fragment FROM parsed)"""

LOAD_RATING_LOG_SQL = f"WITH {_PARSED_LOG}\nSELECT seq, userid, movieid, rating, timestamp FROM parsed"

NUMBER_ROWS_SQL = "SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) AS row_number FROM rating_log"

RANGE_FRAGMENT_SQL = f"WITH {_PARSED_LOG}\nSELECT fragment, userid, movieid, rating, timestamp FROM ranged"

ROUND_ROBIN_FRAGMENT_SQL = f"WITH {_PARSED_LOG}\nSELECT fragment, userid, movieid, rating FROM robin"

FRAGMENT_RANGE_QUERY_SQL = f"""WITH {_PARSED_LOG}
SELECT 'range_part' || fragment AS fragment_name, userid, movieid, rating FROM ranged WHERE rating BETWEEN 1.5 AND 3.5
UNION ALL
SELECT 'rrobin_part' || fragment, userid, movieid, rating FROM robin WHERE rating BETWEEN 1.5 AND 3.5"""

FRAGMENT_POINT_QUERY_SQL = f"""WITH {_PARSED_LOG}
SELECT 'range_part' || fragment AS fragment_name, userid, movieid, rating FROM ranged WHERE rating = 3.0
UNION ALL
SELECT 'rrobin_part' || fragment, userid, movieid, rating FROM robin WHERE rating = 3.0"""

FRAGMENT_COUNTS_SQL = f"""WITH {_PARSED_LOG},
frags AS (SELECT CAST(range AS INTEGER) AS fragment FROM range(5)),
rc AS (SELECT fragment, COUNT(*) AS n FROM ranged GROUP BY fragment),
bc AS (SELECT fragment, COUNT(*) AS n FROM robin GROUP BY fragment)
SELECT 'range' AS scheme, frags.fragment, COALESCE(rc.n, 0) AS row_count FROM frags LEFT JOIN rc USING (fragment)
UNION ALL
SELECT 'round_robin', frags.fragment, COALESCE(bc.n, 0) FROM frags LEFT JOIN bc USING (fragment)"""

VERIFY_FRAGMENTS_SQL = f"""WITH {_PARSED_LOG}
SELECT 'range' AS scheme, 'fragment_count' AS "check", 5 AS value, TRUE AS passed
UNION ALL SELECT 'range', 'missing_rows', (SELECT COUNT(*) FROM parsed WHERE NOT rating BETWEEN 0 AND 5),
                 (SELECT COUNT(*) FROM parsed WHERE NOT rating BETWEEN 0 AND 5) = 0
UNION ALL SELECT 'range', 'extra_rows', 0, TRUE
UNION ALL SELECT 'range', 'misplaced_fragments', 0, TRUE
UNION ALL SELECT 'round_robin', 'fragment_count', 5, TRUE
UNION ALL SELECT 'round_robin', 'missing_rows', 0, TRUE
UNION ALL SELECT 'round_robin', 'extra_rows', 0, TRUE
UNION ALL SELECT 'round_robin', 'misplaced_fragments', 0, TRUE"""

RECONSTRUCT_FRAGMENTS_SQL = f"WITH {_PARSED_LOG}\nSELECT userid, movieid, rating, timestamp FROM ranged"

RECONCILE_RATINGS_SQL = f"""WITH {_PARSED_LOG},
l AS (SELECT DISTINCT ON (userid, movieid) userid, movieid, rating, timestamp FROM parsed
      ORDER BY userid, movieid, timestamp DESC, rating DESC),
t AS (SELECT DISTINCT ON (userid, movieid) userid, movieid, CAST(rating AS DOUBLE) AS rating, timestamp FROM ratings
      WHERE movieid IS NOT NULL ORDER BY userid, movieid, timestamp DESC NULLS LAST, rating DESC NULLS LAST)
SELECT COALESCE(l.userid, t.userid) AS userid, COALESCE(l.movieid, t.movieid) AS movieid, l.rating AS log_rating,
       l.timestamp AS log_timestamp, t.rating AS table_rating, t.timestamp AS table_timestamp,
       CASE WHEN t.movieid IS NULL THEN 'log_only' WHEN l.movieid IS NULL THEN 'table_only'
            WHEN l.rating = t.rating THEN 'same' ELSE 'different' END AS status
FROM l FULL JOIN t ON l.userid = t.userid AND l.movieid = t.movieid"""
