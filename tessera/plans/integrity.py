"""Constraint checks, cascading deletes and the strict schema load over the
seven raw movie tables of a data folder."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.operators import integrity as I
from tessera.plans.common import output_folder
from tessera.sources.tables import MOVIE_TABLES, read_tables
from tessera.storage import path_exists


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_not_null(read_tables(spark, tables_dir))


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_primary_key(read_tables(spark, tables_dir))


def check_domain(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_domain(read_tables(spark, tables_dir, ("ratings",))["ratings"])


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.check_foreign_key(read_tables(spark, tables_dir))


def integrity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.integrity_summary(read_tables(spark, tables_dir))


def _write_tables(tables: dict[str, DataFrame], out: str, mode: str = "overwrite") -> None:
    for name in I.TABLE_ORDER:
        tables[name].write.mode(mode).parquet(f"{out}/{name}")


def _row_counts(spark: SparkSession, before: dict[str, DataFrame], out: str) -> list[tuple]:
    return [(name, before[name].count(), spark.read.parquet(f"{out}/{name}").count())
            for name in I.TABLE_ORDER]


def _cascade(spark: SparkSession, tables_dir: str, parent: str, ids, output_dir: str | None,
             label: str) -> DataFrame:
    out = output_folder(spark, output_dir, label)
    tables = read_tables(spark, tables_dir)
    _write_tables(I.cascade_delete(tables, parent, ids), out)
    return spark.createDataFrame(_row_counts(spark, tables, out),
                                 "table_name STRING, rows_before BIGINT, rows_after BIGINT")


def cascade_delete_movies(spark: SparkSession, tables_dir: str, ids=(1, 2, 3),
                          output_dir: str | None = None) -> DataFrame:
    """Delete movies and the ratings, tags and links that refer to them; write the seven tables."""
    return _cascade(spark, tables_dir, "movies", ids, output_dir, "cascade-movies")


def cascade_delete_users(spark: SparkSession, tables_dir: str, ids=(7,),
                         output_dir: str | None = None) -> DataFrame:
    """Delete users and their ratings and tags; write the seven tables."""
    return _cascade(spark, tables_dir, "users", ids, output_dir, "cascade-users")


def movie_schema_load(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the seven tables under their declared schema and constraints.

    Valid rows go to ``<out>/<table>``, rejected rows with the violated rule to
    ``<out>/quarantine/<table>``. An existing loaded table is never overwritten.
    """
    out = output_folder(spark, output_dir, "movie-schema-load")
    existing = [t for t in MOVIE_TABLES if path_exists(spark, f"{out}/{t}")]
    if existing:
        raise ValueError(f"loaded tables already exist: {existing}")
    tables = read_tables(spark, tables_dir)
    kept: list[DataFrame] = []

    def keep(df: DataFrame) -> DataFrame:
        # Surviving rows feed the loaded table, the quarantine and the children's
        # key checks; they are computed once and recomputed only if lost.
        kept.append(df.persist(StorageLevel.MEMORY_AND_DISK))
        return kept[-1]
    loaded, rejected = I.schema_load(tables, keep=keep)
    _write_tables(loaded, out, mode="errorifexists")
    for name in I.TABLE_ORDER:
        rejected[name].write.mode("errorifexists").parquet(f"{out}/quarantine/{name}")
    for df in kept:
        df.unpersist()
    rows = [(name, before, after, before - after) for name, before, after in _row_counts(spark, tables, out)]
    return spark.createDataFrame(rows, "table_name STRING, rows_in BIGINT, rows_loaded BIGINT, "
                                       "rows_rejected BIGINT")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count "
    f"FROM {t}" for t in I.TABLE_ORDER for c, _ in I.MOVIE_SCHEMA[t])

CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    + " || ',' || ".join(f"CAST({c} AS VARCHAR)" for c in key)
    + f" AS key_value, COUNT(*) AS occurrences FROM {t} WHERE "
    + " AND ".join(f"{c} IS NOT NULL" for c in key)
    + f" GROUP BY {', '.join(key)} HAVING COUNT(*) > 1"
    for t, key in I.PRIMARY_KEYS.items())

CHECK_DOMAIN_SQL = "SELECT * FROM ratings WHERE rating IS NOT NULL AND (rating <= 0 OR rating > 5)"

CHECK_FOREIGN_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{child}' AS table_name, '{col}' AS column_name, {col} AS value, COUNT(*) AS row_count "
    f"FROM {child} c WHERE {col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col}) GROUP BY {col}"
    for child, col, parent, pcol in I.FOREIGN_KEYS)


def _summary_sql() -> str:
    parts = []
    for t in I.TABLE_ORDER:
        cols = [c for c, _ in I.MOVIE_SCHEMA[t]]
        parts.append(f"SELECT '{t}' AS table_name, 'not_null' AS rule, COUNT(*) FILTER (WHERE "
                     + " OR ".join(f"{c} IS NULL" for c in cols) + f") AS violations FROM {t}")
        if t in I.PRIMARY_KEYS:
            key = ", ".join(I.PRIMARY_KEYS[t])
            nonnull = " AND ".join(f"{c} IS NOT NULL" for c in I.PRIMARY_KEYS[t])
            parts.append(f"SELECT '{t}', 'primary_key', COALESCE(SUM(n), 0)::BIGINT FROM "
                         f"(SELECT COUNT(*) AS n FROM {t} WHERE {nonnull} GROUP BY {key} HAVING COUNT(*) > 1)")
        if t == "ratings":
            parts.append("SELECT 'ratings', 'domain', COUNT(*) FROM ratings "
                         "WHERE rating IS NOT NULL AND (rating <= 0 OR rating > 5)")
        fks = [fk for fk in I.FOREIGN_KEYS if fk[0] == t]
        if fks:
            cond = " OR ".join(f"(c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p "
                               f"WHERE p.{pcol} = c.{col}))" for _, col, parent, pcol in fks)
            parts.append(f"SELECT '{t}', 'foreign_key', COUNT(*) FROM {t} c WHERE {cond}")
    return "\nUNION ALL\n".join(parts)


INTEGRITY_SUMMARY_SQL = _summary_sql()


def _cascade_sql(parent: str, ids: tuple[int, ...]) -> str:
    id_list = ", ".join(str(i) for i in ids)
    key = I.PRIMARY_KEYS[parent][0]
    parts = []
    for t in I.TABLE_ORDER:
        cols = [col for child, col, p, _ in I.FOREIGN_KEYS if child == t and p == parent]
        if t == parent:
            cols = [key]
        keep = " AND ".join(f"({c} IS NULL OR {c} NOT IN ({id_list}))" for c in cols) or "TRUE"
        parts.append(f"SELECT '{t}' AS table_name, COUNT(*) AS rows_before, "
                     f"COUNT(*) FILTER (WHERE {keep}) AS rows_after FROM {t}")
    return "\nUNION ALL\n".join(parts)


CASCADE_DELETE_MOVIES_SQL = _cascade_sql("movies", (1, 2, 3))
CASCADE_DELETE_USERS_SQL = _cascade_sql("users", (7,))

MOVIE_SCHEMA_LOAD_SQL = """
WITH
u0 AS (SELECT * FROM users WHERE userid IS NOT NULL AND name IS NOT NULL),
u AS (SELECT * FROM u0 WHERE userid IN (SELECT userid FROM u0 GROUP BY userid HAVING COUNT(*) = 1)),
m0 AS (SELECT * FROM movies WHERE movieid IS NOT NULL AND title IS NOT NULL),
m AS (SELECT * FROM m0 WHERE movieid IN (SELECT movieid FROM m0 GROUP BY movieid HAVING COUNT(*) = 1)),
g0 AS (SELECT * FROM genres WHERE genreid IS NOT NULL AND name IS NOT NULL),
g AS (SELECT * FROM g0 WHERE genreid IN (SELECT genreid FROM g0 GROUP BY genreid HAVING COUNT(*) = 1)),
ti0 AS (SELECT * FROM taginfo WHERE tagid IS NOT NULL AND content IS NOT NULL),
ti AS (SELECT * FROM ti0 WHERE tagid IN (SELECT tagid FROM ti0 GROUP BY tagid HAVING COUNT(*) = 1)),
r0 AS (SELECT * FROM ratings WHERE userid IS NOT NULL AND movieid IS NOT NULL AND rating IS NOT NULL
       AND timestamp IS NOT NULL AND rating > 0 AND rating <= 5),
r1 AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY userid, movieid
                                                  ORDER BY timestamp DESC, rating DESC) AS rn FROM r0)
       WHERE rn = 1),
r AS (SELECT * FROM r1 WHERE userid IN (SELECT userid FROM u) AND movieid IN (SELECT movieid FROM m)),
t AS (SELECT * FROM tags WHERE userid IS NOT NULL AND movieid IS NOT NULL AND tagid IS NOT NULL
      AND timestamp IS NOT NULL AND userid IN (SELECT userid FROM u) AND movieid IN (SELECT movieid FROM m)
      AND tagid IN (SELECT tagid FROM ti)),
h AS (SELECT * FROM hasagenre WHERE movieid IS NOT NULL AND genreid IS NOT NULL
      AND movieid IN (SELECT movieid FROM m) AND genreid IN (SELECT genreid FROM g))
SELECT 'users' AS table_name, (SELECT COUNT(*) FROM users) AS rows_in, (SELECT COUNT(*) FROM u) AS rows_loaded,
       (SELECT COUNT(*) FROM users) - (SELECT COUNT(*) FROM u) AS rows_rejected
UNION ALL SELECT 'movies', (SELECT COUNT(*) FROM movies), (SELECT COUNT(*) FROM m),
       (SELECT COUNT(*) FROM movies) - (SELECT COUNT(*) FROM m)
UNION ALL SELECT 'genres', (SELECT COUNT(*) FROM genres), (SELECT COUNT(*) FROM g),
       (SELECT COUNT(*) FROM genres) - (SELECT COUNT(*) FROM g)
UNION ALL SELECT 'taginfo', (SELECT COUNT(*) FROM taginfo), (SELECT COUNT(*) FROM ti),
       (SELECT COUNT(*) FROM taginfo) - (SELECT COUNT(*) FROM ti)
UNION ALL SELECT 'ratings', (SELECT COUNT(*) FROM ratings), (SELECT COUNT(*) FROM r),
       (SELECT COUNT(*) FROM ratings) - (SELECT COUNT(*) FROM r)
UNION ALL SELECT 'tags', (SELECT COUNT(*) FROM tags), (SELECT COUNT(*) FROM t),
       (SELECT COUNT(*) FROM tags) - (SELECT COUNT(*) FROM t)
UNION ALL SELECT 'hasagenre', (SELECT COUNT(*) FROM hasagenre), (SELECT COUNT(*) FROM h),
       (SELECT COUNT(*) FROM hasagenre) - (SELECT COUNT(*) FROM h)
"""
