"""Incremental jobs that merge arriving batches into stored, keyed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import fragments as FR
from tessera.operators import spatial
from tessera.operators.integrity import latest_per_key, load_ratings
from tessera.operators.movies import genre_links
from tessera.plans.common import output_folder
from tessera.session import materialize
from tessera.sources import batches
from tessera.sources.tables import read_table
from tessera.sources.trips import load_trips
from tessera.sources.zones import load_zones
from tessera.storage import commits

RATINGS_SCHEMA = "userid BIGINT, movieid BIGINT, rating DECIMAL(38,18), timestamp BIGINT"
ZONE_COUNT_SCHEMA = "rectangle STRING, num_points BIGINT"
LOG_SCHEMA = "seq BIGINT, userid BIGINT, movieid BIGINT, rating DOUBLE, timestamp BIGINT"


def upsert_ratings(batch: DataFrame, store_dir: str, batch_id: str) -> bool:
    """Merge a ratings batch into the stored keyed table: per (userid, movieid) the
    row with the greatest timestamp wins, then the greatest rating (NULL lowest).

    Rows without a movie id are skipped. Returns False when the batch was already
    merged. Batches may arrive in any order.
    """
    rows = (batch.where(F.col("movieid").isNotNull())
            .select("userid", "movieid", F.col("rating").cast("decimal(38,18)"), "timestamp"))
    return batches.merge_batch(rows, store_dir, batch_id, RATINGS_SCHEMA,
                               lambda table, new: latest_per_key(table.unionByName(new)))


def read_ratings_store(spark: SparkSession, store_dir: str) -> DataFrame:
    return batches.read_merged(spark, store_dir, RATINGS_SCHEMA)


GENRE_CHANGES = "name STRING, rating_rows BIGINT, total DECIMAL(38,18)"


def refresh_genre_ratings(batch: DataFrame, tables: dict[str, DataFrame], store_dir: str, batch_id: str) -> None:
    """Bring the stored ratings and the genre totals up to date with a batch of new and changed ratings.

    ``tables`` holds the loaded users, movies, genres and hasagenre. Each rating that the batch adds counts for the genres of its
    movie, once per link; a rating that it replaces is taken off. Only the batch's keys are looked up, and
    only changes per genre are stored. Rejected rows go to ``<store>/quarantine``.

    The changes are stored before the ratings. If the job stops between the two, running the batch again
    finishes it; a finished batch changes nothing.
    """
    spark = batch.sparkSession
    if batches.has_batch(spark, f"{store_dir}/ratings", batch_id):
        return
    valid, rejected = load_ratings(batch, tables["users"], tables["movies"])
    valid = materialize(valid, "valid-ratings")
    batches.append_batch(rejected, f"{store_dir}/quarantine", batch_id)
    if not batches.has_batch(spark, f"{store_dir}/changes", batch_id):
        stored = read_ratings_store(spark, f"{store_dir}/ratings").select(
            "userid", "movieid", F.struct("timestamp", "rating").alias("old"))
        changed = valid.select("userid", "movieid", F.struct("timestamp", "rating").alias("new")).join(
            stored, ["userid", "movieid"], "left").where(F.col("old").isNull() | (F.col("new") > F.col("old")))
        per_movie = changed.groupBy("movieid").agg(
            F.count_if(F.col("old").isNull()).alias("rows"),
            F.sum(F.col("new.rating") - F.coalesce("old.rating", F.lit(0))).cast("decimal(38,18)").alias("total"))
        links = genre_links(tables["hasagenre"], tables["genres"]).groupBy("movieid", "name").agg(F.count(F.lit(1)).alias("links"))
        changes = per_movie.join(links, "movieid").groupBy("name").agg(
            F.sum(F.col("rows") * F.col("links")).alias("rating_rows"),
            F.sum(F.col("total") * F.col("links")).cast("decimal(38,18)").alias("total"))
        batches.append_batch(changes, f"{store_dir}/changes", batch_id)
    upsert_ratings(valid, f"{store_dir}/ratings", batch_id)


def read_genre_ratings(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Per genre name with a linked movie: its links, rating rows and mean rating, from the stored changes."""
    movies = genre_links(tables["hasagenre"], tables["genres"]).groupBy("name").agg(F.count(F.lit(1)).alias("moviecount"))
    totals = batches.read_appended(spark, f"{store_dir}/changes", GENRE_CHANGES).groupBy("name").agg(
        F.sum("rating_rows").alias("rating_rows"), F.sum("total").alias("total"))
    rows = F.coalesce("rating_rows", F.lit(0)).cast("long")
    mean = F.try_divide(F.col("total").cast("double"), F.col("rating_rows").cast("double"))
    return movies.join(totals, "name", "left").select("name", "moviecount", rows.alias("rating_rows"), mean.alias("rating"))


def merge_zone_counts(batch_counts: DataFrame, store_dir: str, batch_id: str) -> bool:
    """Upsert one batch of per-zone counts: an existing zone adds the batch count,
    a new zone is inserted. A batch id already merged adds nothing."""
    return batches.merge_batch(batch_counts, store_dir, batch_id, ZONE_COUNT_SCHEMA, batches.add_by_key("rectangle"))


def read_zone_counts(spark: SparkSession, store_dir: str) -> DataFrame:
    return batches.read_merged(spark, store_dir, ZONE_COUNT_SCHEMA)


def batch_zone_counts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Per-zone pickup counts of one batch of raw trips."""
    return spatial.zone_counts(load_trips(trips).rows, load_zones(zones).rows)


def incremental_zone_counts_merge(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Merge each day's zone counts into the stored table, oldest day first, and return the table.

    Days that the store already has are left out, so the job takes up where it stopped and running it
    again adds nothing. All open days are counted in one pass over the trips.
    """
    store = output_folder(spark, store_dir, "zone-counts")
    pickups = load_trips(read_table(spark, tables_dir, "trips")).rows.withColumn("pickup_date", F.to_date("pickup_ts"))
    merged = [commit.batch_id.removeprefix("date-") for commit in commits(spark, store)]
    pickups = pickups.where(~F.col("pickup_date").cast("string").isin(merged)) if merged else pickups
    zones = load_zones(read_table(spark, tables_dir, "zones")).rows
    daily = materialize(spatial.zone_counts(pickups, zones, extra_keys=("pickup_date",)), "daily-zone-counts")
    for day in sorted(r[0] for r in daily.select("pickup_date").distinct().collect()):
        merge_zone_counts(daily.where(F.col("pickup_date") == F.lit(day)), store, f"date-{day.isoformat()}")
    return read_zone_counts(spark, store)


def insert_ratings(batch: DataFrame, base_dir: str, layouts: dict[str, str], batch_id: str) -> None:
    """Append a batch of parsed ratings to the base table and to every layout.

    Each target records its own commit, so a rerun after a stop finishes the
    targets that are missing and leaves the others untouched.
    """
    batches.append_batch(batch.select("seq", "userid", "movieid", "rating", "timestamp"), base_dir, batch_id)
    if FR.RANGE in layouts:
        FR.range_insert(batch.drop("seq"), layouts[FR.RANGE], batch_id)
    if FR.ROUND_ROBIN in layouts:
        FR.round_robin_insert(batch, layouts[FR.ROUND_ROBIN], batch_id)


def read_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return batches.read_appended(spark, base_dir, LOG_SCHEMA)
