"""Declared constraints of the movie schema, checked as data-quality jobs.

Parquet tables do not enforce NOT NULL, keys or CHECK constraints, so each
constraint becomes a DataFrame of violations, and a strict load keeps only rows
that satisfy all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

# Declared columns and types of the seven tables (every column is NOT NULL).
MOVIE_SCHEMA: dict[str, list[tuple[str, str]]] = {
    "users": [("userid", "bigint"), ("name", "string")],
    "movies": [("movieid", "bigint"), ("title", "string")],
    "genres": [("genreid", "bigint"), ("name", "string")],
    "taginfo": [("tagid", "bigint"), ("content", "string")],
    "ratings": [("userid", "bigint"), ("movieid", "bigint"), ("rating", "decimal(38,18)"),
                ("timestamp", "bigint")],
    "tags": [("userid", "bigint"), ("movieid", "bigint"), ("tagid", "bigint"), ("timestamp", "bigint")],
    "hasagenre": [("movieid", "bigint"), ("genreid", "bigint")],
}

# Primary keys; tags and hasagenre have none.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "users": ("userid",), "movies": ("movieid",), "genres": ("genreid",),
    "taginfo": ("tagid",), "ratings": ("userid", "movieid"),
}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("ratings", "userid", "users", "userid"),
    ("ratings", "movieid", "movies", "movieid"),
    ("tags", "userid", "users", "userid"),
    ("tags", "movieid", "movies", "movieid"),
    ("tags", "tagid", "taginfo", "tagid"),
    ("hasagenre", "movieid", "movies", "movieid"),
    ("hasagenre", "genreid", "genres", "genreid"),
]

TABLE_ORDER = ("users", "movies", "genres", "taginfo", "ratings", "tags", "hasagenre")


def rating_in_domain(rating: Column) -> Column:
    """The ratings CHECK: 0 < rating <= 5 (NULL passes, as in SQL)."""
    return (rating > 0) & (rating <= 5)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """NULL count of every declared column, zeros included: one scan per table."""
    frames = []
    for table in TABLE_ORDER:
        cols = [c for c, _ in MOVIE_SCHEMA[table]]
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        frames.append(counts.unpivot([], cols, "column_name", "null_count")
                      .select(F.lit(table).alias("table_name"), "column_name", "null_count"))
    return _union_all(frames)


def _key_text(cols: tuple[str, ...]) -> Column:
    return F.concat_ws(",", *[F.col(c).cast("string") for c in cols])


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more rows (rows with a NULL key part are ignored)."""
    frames = []
    for table, key in PRIMARY_KEYS.items():
        nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
        dup = (tables[table].where(nonnull).groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))
        frames.append(dup.select(F.lit(table).alias("table_name"), _key_text(key).alias("key_value"),
                                 "occurrences"))
    return _union_all(frames)


def check_domain(ratings: DataFrame) -> DataFrame:
    """Ratings rows whose non-null rating lies outside (0, 5]."""
    return ratings.where(F.col("rating").isNotNull() & ~rating_in_domain(F.col("rating")))


def orphan_values(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Non-null child values absent from the parent key, with their row counts.

    Child rows are counted per value first, so only distinct values meet the
    parent keys in the anti join.
    """
    counts = (child.where(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("row_count")))
    keys = parent.select(F.col(parent_column).alias(column))
    return counts.join(keys, column, "left_anti")


def check_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan values along every declared foreign key."""
    frames = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        orphans = orphan_values(tables[child], column, tables[parent], parent_column)
        frames.append(orphans.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                     F.col(column).cast("long").alias("value"), "row_count"))
    return _union_all(frames)


def flag_orphans(child: DataFrame, table: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Add ``orphan``: true when some non-null foreign key value of the row has no parent."""
    flagged = child
    flags = []
    for i, (c_table, column, parent, parent_column) in enumerate(FOREIGN_KEYS):
        if c_table != table:
            continue
        flag = f"_has_parent_{i}"
        keys = (tables[parent].select(F.col(parent_column).alias(column)).distinct()
                .withColumn(flag, F.lit(True)))
        flagged = flagged.join(keys, column, "left")
        flags.append(F.col(column).isNotNull() & F.col(flag).isNull())
    orphan = reduce(lambda a, b: a | b, flags) if flags else F.lit(False)
    return flagged.withColumn("orphan", orphan).drop(*[c for c in flagged.columns if c.startswith("_has_parent_")])


def integrity_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Violation counts per table and rule (not_null, primary_key, domain, foreign_key)."""
    frames = []
    for table in TABLE_ORDER:
        df = tables[table]
        cols = [c for c, _ in MOVIE_SCHEMA[table]]
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        frames.append(df.agg(F.count_if(any_null).alias("violations"))
                      .select(F.lit(table).alias("table_name"), F.lit("not_null").alias("rule"), "violations"))
        if table in PRIMARY_KEYS:
            key = PRIMARY_KEYS[table]
            nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key])
            dup_rows = (df.where(nonnull).groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0))
                             .cast("long").alias("violations")))
            frames.append(dup_rows.select(F.lit(table).alias("table_name"),
                                          F.lit("primary_key").alias("rule"), "violations"))
        if table == "ratings":
            frames.append(check_domain(df).agg(F.count(F.lit(1)).alias("violations"))
                          .select(F.lit(table).alias("table_name"), F.lit("domain").alias("rule"),
                                  "violations"))
        if any(fk[0] == table for fk in FOREIGN_KEYS):
            frames.append(flag_orphans(df, table, tables).agg(F.count_if("orphan").alias("violations"))
                          .select(F.lit(table).alias("table_name"), F.lit("foreign_key").alias("rule"),
                                  "violations"))
    return _union_all(frames)


def _drop_keys(df: DataFrame, column: str, ids) -> DataFrame:
    """Rows whose ``column`` is not one of ``ids`` (a list or a one-column DataFrame).

    NULL values stay, as a NULL never matches a deleted key.
    """
    if isinstance(ids, DataFrame):
        keys = ids.select(F.col(ids.columns[0]).alias(column)).distinct()
        return df.join(keys, column, "left_anti")
    return df.where(F.col(column).isNull() | ~F.col(column).isin(list(ids)))


def cascade_delete(tables: dict[str, DataFrame], parent: str, ids) -> dict[str, DataFrame]:
    """Delete parent rows by key and every row referring to them, one level deep."""
    key = PRIMARY_KEYS[parent][0]
    result = dict(tables)
    result[parent] = _drop_keys(tables[parent], key, ids)
    for child, column, p_table, _ in FOREIGN_KEYS:
        if p_table == parent:
            result[child] = _drop_keys(result[child], column, ids)
    return result


def latest_per_key(ratings: DataFrame, key: tuple[str, ...] = ("userid", "movieid")) -> DataFrame:
    """One row per key: greatest timestamp, then greatest rating (NULL lowest).

    A max over a (timestamp, rating) struct is a partially aggregated reduction,
    so a key holding many rows is combined map-side rather than in one task.
    """
    best = F.max(F.struct("timestamp", "rating")).alias("best")
    return (ratings.groupBy(*key).agg(best)
            .select(*key, F.col("best.rating").alias("rating"), F.col("best.timestamp").alias("timestamp")))


def compare_ratings(log: DataFrame, table: DataFrame) -> DataFrame:
    """The latest rating of each (user, movie) in two sources, side by side, and whether they agree.

    Both are reduced together, so the data is shuffled once and a key with many rows is combined where it is read.
    ``status`` is ``log_only``, ``table_only``, ``same`` or ``different``; only the ratings are compared, and a null one differs.
    """
    held = F.struct(F.col("timestamp"), F.col("rating").cast("double").alias("rating"))
    none = F.lit(None).cast("struct<timestamp: bigint, rating: double>")
    both = log.select("userid", "movieid", held.alias("log"), none.alias("tab")).unionAll(
        table.where("movieid IS NOT NULL").select("userid", "movieid", none.alias("log"), held.alias("tab")))
    latest = both.groupBy("userid", "movieid").agg(F.max("log").alias("log"), F.max("tab").alias("tab"))
    status = (F.when(F.col("tab").isNull(), "log_only").when(F.col("log").isNull(), "table_only")
              .when(F.col("log.rating") == F.col("tab.rating"), "same").otherwise("different"))
    return latest.select("userid", "movieid", F.col("log.rating").alias("log_rating"), F.col("log.timestamp").alias("log_timestamp"),
                         F.col("tab.rating").alias("table_rating"), F.col("tab.timestamp").alias("table_timestamp"),
                         status.alias("status"))


def _replaced(ratings: DataFrame) -> DataFrame:
    """The rows that :func:`latest_per_key` leaves out, further copies of the kept rows included.

    Each key's rows are counted per value first; only keys with more than one row are looked at again.
    """
    columns = [c for c, _ in MOVIE_SCHEMA["ratings"]]
    values = ratings.groupBy("userid", "movieid", "timestamp", "rating").agg(F.count(F.lit(1)).alias("copies"))
    per_key = values.groupBy("userid", "movieid").agg(
        F.sum("copies").alias("rows"), F.max(F.struct("timestamp", "rating")).alias("best")).where(F.col("rows") > 1).drop("rows")
    lost = values.join(per_key, ["userid", "movieid"]).withColumn(
        "lost", F.col("copies") - F.when(F.struct("timestamp", "rating") == F.col("best"), 1).otherwise(0)).where("lost > 0")
    return lost.select(*columns, F.explode(F.sequence(F.lit(1), F.col("lost").cast("int")))).select(*columns)


def cast_to_schema(df: DataFrame, table: str) -> DataFrame:
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in MOVIE_SCHEMA[table]])


def movie_tables(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The seven tables cast to their declared column types, in declared order."""
    return {name: cast_to_schema(tables[name], name) for name in TABLE_ORDER}


def schema_load(tables: dict[str, DataFrame], keep=None) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Apply every declared constraint: returns (loaded tables, rejected rows with ``rule``).

    Order: NOT NULL; unique keys (every row of a repeated key is rejected);
    the rating domain; one surviving row per ratings key (latest wins); then
    foreign keys against the surviving parents. ``keep``, when given, stores
    each table's surviving rows before the foreign-key step (for example as a
    written table), so the parents are computed once for all their children.
    """
    loaded: dict[str, DataFrame] = {}
    rejected: dict[str, list[DataFrame]] = {t: [] for t in TABLE_ORDER}
    stage: dict[str, DataFrame] = {}
    for table in TABLE_ORDER:
        df = cast_to_schema(tables[table], table)
        cols = df.columns
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        rejected[table].append(df.where(any_null).withColumn("rule", F.lit("not_null")))
        df = df.where(~any_null)
        if table in PRIMARY_KEYS and table != "ratings":
            key = PRIMARY_KEYS[table]
            repeated = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*key)
            rejected[table].append(df.join(repeated, list(key), "left_semi")
                                   .withColumn("rule", F.lit("primary_key")))
            df = df.join(repeated, list(key), "left_anti")
        if table == "ratings":
            rejected[table].append(df.where(~rating_in_domain(F.col("rating")))
                                   .withColumn("rule", F.lit("domain")))
            df = df.where(rating_in_domain(F.col("rating")))
            kept = latest_per_key(df).select(*cols)
            rejected[table].append(_replaced(df).withColumn("rule", F.lit("primary_key")))
            df = kept
        stage[table] = keep(df) if keep is not None else df
    for table in TABLE_ORDER:
        df = stage[table]
        if any(fk[0] == table for fk in FOREIGN_KEYS):
            flagged = flag_orphans(df, table, stage)
            rejected[table].append(flagged.where("orphan").drop("orphan").withColumn("rule", F.lit("foreign_key")))
            df = flagged.where(~F.col("orphan")).drop("orphan")
        loaded[table] = df.select(*[c for c, _ in MOVIE_SCHEMA[table]])
    return loaded, {t: _union_all(frames) for t, frames in rejected.items()}


def load_ratings(batch: DataFrame, users: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the constraints of ``ratings`` to a batch: (latest valid row per key, rejected rows with ``rule``).

    ``users`` and ``movies`` are loaded tables. Rows that a later one of the same key replaces are rejected as ``primary_key``.
    """
    rows = cast_to_schema(batch, "ratings")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rows.columns])
    checked = (rows.join(users.select("userid", F.lit(True).alias("_user")), "userid", "left")
               .join(movies.select("movieid", F.lit(True).alias("_movie")), "movieid", "left"))
    rule = (F.when(any_null, F.lit("not_null")).when(~rating_in_domain(F.col("rating")), F.lit("domain"))
            .when(F.col("_user").isNull() | F.col("_movie").isNull(), F.lit("foreign_key")))
    columns = [c for c, _ in MOVIE_SCHEMA["ratings"]]
    checked = materialize(checked.select(*columns, rule.alias("rule")), "checked-ratings")
    valid = checked.where("rule IS NULL").select(*columns)
    best = latest_per_key(valid).select(*columns)
    return best, checked.where("rule IS NOT NULL").unionByName(_replaced(valid).withColumn("rule", F.lit("primary_key")))
