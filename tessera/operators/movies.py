"""Analytical queries over the movie-rating schema.

Semantics follow the relational originals: joins are inner with bag semantics
(a link listed twice counts twice, a repeated ratings row counts twice) and
grouping is by label (genre name or movie title), so movies sharing a title
merge. Ratings are first reduced to one row per movie (sum, count of non-null
ratings, row count) and only then joined to the genre links, which keeps every
join small and absorbs the skew of blockbuster movies in the map-side partial
aggregation. Link multiplicities carry the bag semantics through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _mean(total: Column, count: Column) -> Column:
    """Mean from a sum and a count of non-null values; NULL when the count is 0."""
    return F.when(count > 0, total.cast("double") / count)


def rating_totals(ratings: DataFrame, *keys: str) -> DataFrame:
    """Per key: ``rating_sum`` (exact decimal), ``rated`` (non-null ratings) and ``rows``."""
    keys = keys or ("movieid",)
    return (ratings.where(F.col("movieid").isNotNull())
            .groupBy(*keys)
            .agg(F.sum("rating").alias("rating_sum"), F.count("rating").alias("rated"),
                 F.count(F.lit(1)).alias("rows")))


def genre_links(hasagenre: DataFrame, genres: DataFrame, name: str | None = None) -> DataFrame:
    """Links joined to their genre (name), optionally only for one genre name."""
    g = genres.select("genreid", "name")
    if name is not None:
        g = g.where(F.col("name") == name)
    return hasagenre.select("movieid", "genreid").join(g, "genreid")


def link_multiplicity(hasagenre: DataFrame, genres: DataFrame, name: str) -> DataFrame:
    """Per movie, the number of its links to genres named ``name``."""
    return (genre_links(hasagenre, genres, name).groupBy("movieid")
            .agg(F.count(F.lit(1)).alias("links")))


def movies_per_genre(genres: DataFrame, movies: DataFrame, hasagenre: DataFrame) -> DataFrame:
    """Movie links per genre name; links to unknown movies or genres do not count."""
    return (genre_links(hasagenre, genres).join(movies.select("movieid"), "movieid")
            .groupBy("name").agg(F.count(F.lit(1)).alias("moviecount")))


def avg_rating_per_genre(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre name; each rating counts once per link of its movie."""
    joined = rating_totals(ratings).join(genre_links(hasagenre, genres), "movieid")
    return (joined.groupBy("name")
            .agg(_mean(F.sum("rating_sum"), F.sum("rated")).alias("rating")))


def frequently_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """Titles with at least ``k`` joined ratings rows (movies sharing a title merge)."""
    joined = rating_totals(ratings).join(movies.select("movieid", "title"), "movieid")
    return (joined.groupBy("title").agg(F.sum("rows").cast("long").alias("countofratings"))
            .where(F.col("countofratings") >= k))


def movies_in_genre(movies: DataFrame, genres: DataFrame, hasagenre: DataFrame,
                    genre: str = "Comedy") -> DataFrame:
    """Every (movie, link) pair of a genre name; a movie linked twice appears twice."""
    return (genre_links(hasagenre, genres, genre).join(movies.select("movieid", "title"), "movieid")
            .select("movieid", "title"))


def avg_rating_per_movie(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per title over all movies bearing it; unrated movies are absent."""
    joined = rating_totals(ratings).join(movies.select("movieid", "title"), "movieid")
    return joined.groupBy("title").agg(_mean(F.sum("rating_sum"), F.sum("rated")).alias("average"))


def _weighted_mean(totals: DataFrame, weights: DataFrame) -> DataFrame:
    joined = totals.join(weights, "movieid")
    return joined.agg(_mean(F.sum(F.col("rating_sum") * F.col("links")),
                            F.sum(F.col("rated") * F.col("links"))).alias("average"))


def avg_rating_in_genre(ratings: DataFrame, genres: DataFrame, hasagenre: DataFrame,
                        genre: str = "Comedy") -> DataFrame:
    """One mean over all ratings of a genre's movies, weighted by link count."""
    return _weighted_mean(rating_totals(ratings), link_multiplicity(hasagenre, genres, genre))


def avg_rating_both_genres(ratings: DataFrame, genres: DataFrame, hasagenre: DataFrame,
                           a: str = "Comedy", b: str = "Romance") -> DataFrame:
    """One mean over movies linked to both genres; the two link counts multiply."""
    weights = (link_multiplicity(hasagenre, genres, a).withColumnRenamed("links", "la")
               .join(link_multiplicity(hasagenre, genres, b), "movieid")
               .select("movieid", (F.col("la") * F.col("links")).alias("links")))
    return _weighted_mean(rating_totals(ratings), weights)


def avg_rating_genre_except(ratings: DataFrame, genres: DataFrame, hasagenre: DataFrame,
                            keep: str = "Romance", drop: str = "Comedy") -> DataFrame:
    """One mean over movies linked to ``keep`` and never to ``drop``.

    Equivalent to the ``NOT IN`` form because link movie ids are never NULL.
    """
    weights = link_multiplicity(hasagenre, genres, keep).join(
        genre_links(hasagenre, genres, drop).select("movieid"), "movieid", "left_anti")
    return _weighted_mean(rating_totals(ratings), weights)


def user_ratings(ratings: DataFrame, userid: int = 7) -> DataFrame:
    """All ratings rows of one user, as stored."""
    return ratings.where(F.col("userid") == F.lit(userid)).select("movieid", "rating")


def genre_report(genres: DataFrame, movies: DataFrame, hasagenre: DataFrame,
                 ratings: DataFrame) -> DataFrame:
    """Per genre row: links to known movies, distinct movies, joined ratings and their mean."""
    links = hasagenre.select("movieid", "genreid").join(movies.select("movieid"), "movieid", "left_semi")
    per_link = links.join(rating_totals(ratings), "movieid", "left")
    stats = per_link.groupBy("genreid").agg(
        F.count(F.lit(1)).alias("movie_links"),
        F.countDistinct("movieid").alias("distinct_movies"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rating_rows"),
        _mean(F.sum("rating_sum"), F.coalesce(F.sum("rated"), F.lit(0))).alias("avg_rating"))
    return (genres.select("genreid", "name").join(stats, "genreid", "left")
            .select("genreid", "name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                      for c in ("movie_links", "distinct_movies", "rating_rows")],
                    "avg_rating"))


def top_movies_per_genre(genres: DataFrame, movies: DataFrame, hasagenre: DataFrame,
                         ratings: DataFrame, k: int = 10, min_ratings: int = 10) -> DataFrame:
    """Best-rated movies of each genre among movies with at least ``min_ratings``
    valid ratings, ranked by mean, then count, then movie id.

    The ``row_number() <= k`` filter lets Spark keep only the top k per genre in
    each task before the shuffle, so a large genre never lands whole in one task.
    """
    valid = ratings.where(F.col("rating").isNotNull() & (F.col("rating") > 0) & (F.col("rating") <= 5))
    per_movie = (rating_totals(valid).where(F.col("rated") >= min_ratings)
                 .select("movieid", _mean(F.col("rating_sum"), F.col("rated")).alias("avg_rating"),
                         F.col("rated").alias("ratings")))
    members = (hasagenre.select("movieid", "genreid").distinct()
               .join(movies.select("movieid", "title"), "movieid")
               .join(genres.select("genreid", "name"), "genreid"))
    ranked = members.join(per_movie, "movieid").withColumn(
        "rank", F.row_number().over(Window.partitionBy("genreid").orderBy(
            F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("movieid").asc())))
    return (ranked.where(F.col("rank") <= k)
            .select("genreid", F.col("rank").cast("int"), "name", "movieid", "title",
                    "avg_rating", "ratings"))


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies that no ratings row refers to."""
    referenced = ratings.where(F.col("movieid").isNotNull()).select("movieid")
    return movies.select("movieid", "title").join(referenced, "movieid", "left_anti")


def user_genre_profile(users: DataFrame, genres: DataFrame, hasagenre: DataFrame,
                       ratings: DataFrame) -> DataFrame:
    """Per (user, genre): joined rating rows, mean rating and the user's share in the genre.

    The share's denominator is a per-user window over at most one row per genre.
    """
    known = ratings.join(users.select("userid").where(F.col("userid").isNotNull()), "userid", "left_semi")
    joined = known.join(genre_links(hasagenre, genres), "movieid")
    profile = joined.groupBy("userid", "genreid").agg(
        F.count(F.lit(1)).alias("rating_rows"), _mean(F.sum("rating"), F.count("rating")).alias("avg_rating"))
    user_total = F.sum("rating_rows").over(Window.partitionBy("userid"))
    return profile.withColumn("share", F.col("rating_rows") / user_total)


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NULL included) and their share of the table."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("row_count"))
    total = ratings.count()
    return counts.withColumn("share", F.col("row_count") / F.lit(float(total)) if total else F.lit(None).cast("double"))


def normalized_tag(content: Column) -> Column:
    """Tag text with outer white space removed and lower-cased."""
    return F.lower(F.regexp_replace(content, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def tag_popularity(tags: DataFrame, taginfo: DataFrame) -> DataFrame:
    """Uses, distinct users and distinct movies per normalised tag text."""
    joined = tags.join(taginfo.select("tagid", normalized_tag(F.col("content")).alias("tag")), "tagid")
    return joined.groupBy("tag").agg(
        F.count(F.lit(1)).alias("uses"), F.countDistinct("userid").alias("users"),
        F.countDistinct("movieid").alias("movies"))


def ratings_by_year(ratings: DataFrame) -> DataFrame:
    """Rating activity per UTC calendar year of the epoch-second timestamp.

    The year comes from the day number, so it does not depend on the session time zone.
    """
    return ratings.groupBy(utc_year(F.col("timestamp")).alias("year")).agg(
        F.count(F.lit(1)).alias("rating_rows"), F.countDistinct("userid").alias("raters"),
        F.countDistinct("movieid").alias("rated_movies"),
        _mean(F.sum("rating"), F.count("rating")).alias("avg_rating"))


def utc_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of epoch seconds, independent of the session time zone."""
    return F.year(F.date_from_unix_date(F.floor(epoch_seconds / 86400).cast("int"))).cast("int")


def rating_drift_per_movie(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC year: valid ratings, their mean and the change of the mean
    since the movie's previous year with ratings (NULL for its first year).

    The per-movie window holds one row per year, so no movie's ratings meet in
    one task; they are reduced per (movie, year) first.
    """
    valid = ratings.where(F.col("movieid").isNotNull() & (F.col("rating") > 0) & (F.col("rating") <= 5))
    yearly = (valid.groupBy("movieid", utc_year(F.col("timestamp")).alias("year"))
              .agg(F.count(F.lit(1)).alias("rating_rows"), _mean(F.sum("rating"), F.count("rating")).alias("avg_rating")))
    previous = F.lag("avg_rating").over(Window.partitionBy("movieid").orderBy("year"))
    return yearly.withColumn("drift", F.col("avg_rating") - previous)


def movie_tag_summary(tags: DataFrame, taginfo: DataFrame, movies: DataFrame) -> DataFrame:
    """Per tagged movie: tag uses, distinct normalised tags and its most used tag
    (ties to the smallest text)."""
    joined = (tags.select("movieid", "tagid")
              .join(taginfo.select("tagid", normalized_tag(F.col("content")).alias("tag")), "tagid")
              .join(movies.select("movieid"), "movieid"))
    per_tag = joined.groupBy("movieid", "tag").agg(F.count(F.lit(1)).alias("uses"))
    per_movie = per_tag.groupBy("movieid").agg(
        F.sum("uses").cast("long").alias("tag_uses"), F.count(F.lit(1)).alias("distinct_tags"),
        F.min(F.struct((-F.col("uses")).alias("neg"), F.col("tag").alias("tag"))).alias("best"))
    return (per_movie.join(movies.select("movieid", "title"), "movieid")
            .select("movieid", "title", "tag_uses", "distinct_tags", F.col("best.tag").alias("top_tag")))


def approx_distinct_raters_per_genre(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame,
                                     lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct raters per genre name.

    One HyperLogLog sketch of user ids is built per movie, then the sketches
    (not the rating rows) are joined to the genre links and unioned per genre.
    """
    sketches = (ratings.where(F.col("movieid").isNotNull() & F.col("userid").isNotNull())
                .groupBy("movieid").agg(F.hll_sketch_agg("userid", lg_config_k).alias("sketch")))
    joined = sketches.join(genre_links(hasagenre, genres), "movieid")
    return (joined.groupBy("name")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("raters")))


def approx_rating_quantiles_per_genre(genres: DataFrame, hasagenre: DataFrame, ratings: DataFrame,
                                      accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of the joined (bag) ratings per genre.

    ``percentile_approx`` merges per-task summaries, so no genre is gathered in
    one place; its rank error is at most 1/accuracy of the genre's rows.
    """
    joined = (ratings.where(F.col("rating").isNotNull() & F.col("movieid").isNotNull())
              .select("movieid", F.col("rating").cast("double").alias("r"))
              .join(genre_links(hasagenre, genres), "movieid"))
    q = F.percentile_approx("r", [0.5, 0.9], accuracy)
    return (joined.groupBy("name").agg(q.alias("q"))
            .select("name", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90")))
