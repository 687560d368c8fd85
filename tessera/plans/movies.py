"""Movie-rating report jobs over the raw movie tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import movies as M
from tessera.operators.similarity import similar_users
from tessera.plans.common import rounded
from tessera.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.movies_per_genre(*_t(spark, tables_dir, "genres", "movies", "hasagenre"))


def avg_rating_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.avg_rating_per_genre(*_t(spark, tables_dir, "genres", "hasagenre", "ratings"))
    return df.select("name", rounded("rating").alias("rating"))


def frequently_rated_movies(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return M.frequently_rated_movies(*_t(spark, tables_dir, "movies", "ratings"), k=k)


def movies_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Comedy") -> DataFrame:
    return M.movies_in_genre(*_t(spark, tables_dir, "movies", "genres", "hasagenre"), genre=genre)


def avg_rating_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.avg_rating_per_movie(*_t(spark, tables_dir, "movies", "ratings"))
    return df.select("title", rounded("average").alias("average"))


def avg_rating_in_genre(spark: SparkSession, tables_dir: str, genre: str = "Comedy") -> DataFrame:
    df = M.avg_rating_in_genre(*_t(spark, tables_dir, "ratings", "genres", "hasagenre"), genre=genre)
    return df.select(rounded("average").alias("average"))


def avg_rating_both_genres(spark: SparkSession, tables_dir: str, a: str = "Comedy",
                           b: str = "Romance") -> DataFrame:
    df = M.avg_rating_both_genres(*_t(spark, tables_dir, "ratings", "genres", "hasagenre"), a=a, b=b)
    return df.select(rounded("average").alias("average"))


def avg_rating_genre_except(spark: SparkSession, tables_dir: str, keep: str = "Romance",
                            drop: str = "Comedy") -> DataFrame:
    df = M.avg_rating_genre_except(*_t(spark, tables_dir, "ratings", "genres", "hasagenre"),
                                   keep=keep, drop=drop)
    return df.select(rounded("average").alias("average"))


def user_ratings(spark: SparkSession, tables_dir: str, userid: int = 7) -> DataFrame:
    return M.user_ratings(read_table(spark, tables_dir, "ratings"), userid)


def genre_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.genre_report(*_t(spark, tables_dir, "genres", "movies", "hasagenre", "ratings"))
    return df.withColumn("avg_rating", rounded("avg_rating"))


def top_movies_per_genre(spark: SparkSession, tables_dir: str, k: int = 10,
                         min_ratings: int = 10) -> DataFrame:
    df = M.top_movies_per_genre(*_t(spark, tables_dir, "genres", "movies", "hasagenre", "ratings"),
                                k=k, min_ratings=min_ratings)
    return df.withColumn("avg_rating", rounded("avg_rating"))


def movies_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.movies_without_ratings(*_t(spark, tables_dir, "movies", "ratings"))


def user_genre_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.user_genre_profile(*_t(spark, tables_dir, "users", "genres", "hasagenre", "ratings"))
    return df.select("userid", "genreid", "rating_rows", rounded("avg_rating").alias("avg_rating"),
                     rounded("share").alias("share"))


def user_similarity_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each user, the k users with the most similar genre profile."""
    return similar_users(M.user_genre_profile(*_t(spark, tables_dir, "users", "genres", "hasagenre", "ratings")), k)


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.rating_histogram(read_table(spark, tables_dir, "ratings"))


def tag_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.tag_popularity(*_t(spark, tables_dir, "tags", "taginfo"))


def ratings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.ratings_by_year(read_table(spark, tables_dir, "ratings"))
    return df.withColumn("avg_rating", rounded("avg_rating"))


def rating_drift_per_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = M.rating_drift_per_movie(read_table(spark, tables_dir, "ratings"))
    return df.select("movieid", "year", "rating_rows", rounded("avg_rating").alias("avg_rating"),
                     rounded("drift").alias("drift"))


def movie_tag_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.movie_tag_summary(*_t(spark, tables_dir, "tags", "taginfo", "movies"))


def approx_distinct_raters_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_distinct_raters_per_genre(*_t(spark, tables_dir, "genres", "hasagenre", "ratings"))


def approx_rating_quantiles_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_rating_quantiles_per_genre(*_t(spark, tables_dir, "genres", "hasagenre", "ratings"))


# The nine stored movie queries, in storage order query1 .. query9.
STORED_QUERIES = (
    movies_per_genre, avg_rating_per_genre, frequently_rated_movies, movies_in_genre,
    avg_rating_per_movie, avg_rating_in_genre, avg_rating_both_genres, avg_rating_genre_except,
    user_ratings,
)


def save_query_results(spark: SparkSession, tables_dir: str, database: str | None = None,
                       location: str | None = None) -> DataFrame:
    """Store the nine movie queries as tables ``query1`` .. ``query9``.

    All target names are checked first, so nothing is written when any exists.
    Without a database name a fresh one is created in the shared work folder.
    """
    if database is None:
        import uuid

        from tessera.plans.common import output_folder
        database = f"movie_reports_{uuid.uuid4().hex[:10]}"
        location = location or output_folder(spark, None, "movie-reports")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    names = [f"{database}.query{i}" for i in range(1, len(STORED_QUERIES) + 1)]
    existing = [n for n in names if spark.catalog.tableExists(n)]
    if existing:
        raise ValueError(f"tables already exist: {existing}")
    for name, job in zip(names, STORED_QUERIES):
        job(spark, tables_dir).write.mode("errorifexists").format("parquet").saveAsTable(name)
    rows = [(f"query{i}", spark.table(n).count()) for i, n in enumerate(names, start=1)]
    return spark.createDataFrame(rows, "table_name STRING, row_count BIGINT")


# Reference SQL (DuckDB dialect, tables registered as views under their names).

MOVIES_PER_GENRE_SQL = """
SELECT g.name, COUNT(*) AS moviecount
FROM hasagenre h JOIN movies m ON h.movieid = m.movieid JOIN genres g ON h.genreid = g.genreid
GROUP BY g.name
"""

AVG_RATING_PER_GENRE_SQL = """
SELECT g.name, ROUND(AVG(r.rating)::DOUBLE, 6) AS rating
FROM ratings r JOIN hasagenre h ON r.movieid = h.movieid JOIN genres g ON h.genreid = g.genreid
GROUP BY g.name
"""

FREQUENTLY_RATED_MOVIES_SQL = """
SELECT m.title, COUNT(*) AS countofratings
FROM ratings r JOIN movies m ON r.movieid = m.movieid
GROUP BY m.title HAVING COUNT(*) >= 10
"""

MOVIES_IN_GENRE_SQL = """
SELECT m.movieid, m.title
FROM movies m JOIN hasagenre h ON m.movieid = h.movieid JOIN genres g ON h.genreid = g.genreid
WHERE g.name = 'Comedy'
"""

AVG_RATING_PER_MOVIE_SQL = """
SELECT m.title, ROUND(AVG(r.rating)::DOUBLE, 6) AS average
FROM ratings r JOIN movies m ON r.movieid = m.movieid
GROUP BY m.title
"""

AVG_RATING_IN_GENRE_SQL = """
SELECT ROUND(AVG(r.rating)::DOUBLE, 6) AS average
FROM ratings r JOIN hasagenre h ON r.movieid = h.movieid JOIN genres g ON h.genreid = g.genreid
WHERE g.name = 'Comedy'
"""

AVG_RATING_BOTH_GENRES_SQL = """
SELECT ROUND(AVG(r.rating)::DOUBLE, 6) AS average
FROM ratings r
JOIN hasagenre h1 ON r.movieid = h1.movieid JOIN genres g1 ON h1.genreid = g1.genreid AND g1.name = 'Comedy'
JOIN hasagenre h2 ON r.movieid = h2.movieid JOIN genres g2 ON h2.genreid = g2.genreid AND g2.name = 'Romance'
"""

AVG_RATING_GENRE_EXCEPT_SQL = """
SELECT ROUND(AVG(r.rating)::DOUBLE, 6) AS average
FROM ratings r JOIN hasagenre h ON r.movieid = h.movieid JOIN genres g ON h.genreid = g.genreid
WHERE g.name = 'Romance'
  AND r.movieid NOT IN (SELECT h2.movieid FROM hasagenre h2 JOIN genres g2 ON h2.genreid = g2.genreid
                        WHERE g2.name = 'Comedy')
"""

USER_RATINGS_SQL = "SELECT movieid, rating FROM ratings WHERE userid = 7"

GENRE_REPORT_SQL = """
WITH links AS (SELECT genreid, movieid FROM hasagenre WHERE movieid IN (SELECT movieid FROM movies)),
lstats AS (SELECT genreid, COUNT(*) AS movie_links, COUNT(DISTINCT movieid) AS distinct_movies
           FROM links GROUP BY genreid),
rstats AS (SELECT l.genreid, COUNT(*) AS rating_rows, AVG(r.rating)::DOUBLE AS avg_rating
           FROM links l JOIN ratings r ON r.movieid = l.movieid GROUP BY l.genreid)
SELECT g.genreid, g.name, COALESCE(movie_links, 0)::BIGINT AS movie_links,
       COALESCE(distinct_movies, 0)::BIGINT AS distinct_movies,
       COALESCE(rating_rows, 0)::BIGINT AS rating_rows, ROUND(avg_rating, 6) AS avg_rating
FROM genres g LEFT JOIN lstats USING (genreid) LEFT JOIN rstats USING (genreid)
"""

TOP_MOVIES_PER_GENRE_SQL = """
WITH pm AS (SELECT movieid, AVG(rating)::DOUBLE AS avg_rating, COUNT(*) AS ratings FROM ratings
            WHERE rating > 0 AND rating <= 5 AND movieid IS NOT NULL
            GROUP BY movieid HAVING COUNT(*) >= 10),
mem AS (SELECT DISTINCT h.movieid, h.genreid FROM hasagenre h
        JOIN movies m ON h.movieid = m.movieid JOIN genres g ON h.genreid = g.genreid),
ranked AS (SELECT mem.genreid, g.name, mem.movieid, m.title, pm.avg_rating, pm.ratings,
                  ROW_NUMBER() OVER (PARTITION BY mem.genreid
                                     ORDER BY pm.avg_rating DESC, pm.ratings DESC, mem.movieid) AS rank
           FROM mem JOIN pm ON mem.movieid = pm.movieid JOIN movies m ON mem.movieid = m.movieid
           JOIN genres g ON mem.genreid = g.genreid)
SELECT genreid, rank::INTEGER AS rank, name, movieid, title, ROUND(avg_rating, 6) AS avg_rating, ratings
FROM ranked WHERE rank <= 10
"""

MOVIES_WITHOUT_RATINGS_SQL = """
SELECT movieid, title FROM movies
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.movieid = movies.movieid)
"""

USER_GENRE_PROFILE_SQL = """
WITH j AS (SELECT r.userid, h.genreid, r.rating FROM ratings r
           JOIN users u ON r.userid = u.userid
           JOIN hasagenre h ON r.movieid = h.movieid JOIN genres g ON h.genreid = g.genreid)
SELECT userid, genreid, COUNT(*) AS rating_rows, ROUND(AVG(rating)::DOUBLE, 6) AS avg_rating,
       ROUND(COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY userid), 6) AS share
FROM j GROUP BY userid, genreid
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, COUNT(*) AS row_count, COUNT(*) / (SELECT COUNT(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""

TAG_POPULARITY_SQL = """
SELECT lower(trim(ti.content)) AS tag, COUNT(*) AS uses, COUNT(DISTINCT t.userid) AS users,
       COUNT(DISTINCT t.movieid) AS movies
FROM tags t JOIN taginfo ti ON t.tagid = ti.tagid
GROUP BY lower(trim(ti.content))
"""

RATINGS_BY_YEAR_SQL = """
SELECT year(epoch_ms(timestamp * 1000))::INTEGER AS year, COUNT(*) AS rating_rows,
       COUNT(DISTINCT userid) AS raters, COUNT(DISTINCT movieid) AS rated_movies,
       ROUND(AVG(rating)::DOUBLE, 6) AS avg_rating
FROM ratings GROUP BY 1
"""

RATING_DRIFT_PER_MOVIE_SQL = """
WITH y AS (SELECT movieid, year(epoch_ms(timestamp * 1000))::INTEGER AS year, COUNT(*) AS rating_rows,
                  AVG(rating)::DOUBLE AS avg_rating
           FROM ratings WHERE movieid IS NOT NULL AND rating > 0 AND rating <= 5 GROUP BY 1, 2)
SELECT movieid, year, rating_rows, ROUND(avg_rating, 6) AS avg_rating,
       ROUND(avg_rating - LAG(avg_rating) OVER (PARTITION BY movieid ORDER BY year), 6) AS drift
FROM y
"""

MOVIE_TAG_SUMMARY_SQL = """
WITH j AS (SELECT t.movieid, lower(trim(ti.content)) AS tag FROM tags t
           JOIN movies m ON t.movieid = m.movieid JOIN taginfo ti ON t.tagid = ti.tagid),
pt AS (SELECT movieid, tag, COUNT(*) AS uses FROM j GROUP BY movieid, tag),
pm AS (SELECT movieid, SUM(uses)::BIGINT AS tag_uses, COUNT(*) AS distinct_tags FROM pt GROUP BY movieid),
top AS (SELECT movieid, tag FROM (SELECT movieid, tag, ROW_NUMBER() OVER (
            PARTITION BY movieid ORDER BY uses DESC, tag) AS rn FROM pt) WHERE rn = 1)
SELECT pm.movieid, m.title, pm.tag_uses, pm.distinct_tags, top.tag AS top_tag
FROM pm JOIN top ON pm.movieid = top.movieid JOIN movies m ON pm.movieid = m.movieid
"""

SAVE_QUERY_RESULTS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'query{i}' AS table_name, (SELECT COUNT(*) FROM ({sql})) AS row_count"
    for i, sql in enumerate((MOVIES_PER_GENRE_SQL, AVG_RATING_PER_GENRE_SQL, FREQUENTLY_RATED_MOVIES_SQL,
                             MOVIES_IN_GENRE_SQL, AVG_RATING_PER_MOVIE_SQL, AVG_RATING_IN_GENRE_SQL,
                             AVG_RATING_BOTH_GENRES_SQL, AVG_RATING_GENRE_EXCEPT_SQL, USER_RATINGS_SQL),
                            start=1))
