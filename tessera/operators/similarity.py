"""The most similar users by genre profile, without comparing all pairs.

Users are sorted several times, each time by other random directions through the space of
profiles, and compared with the users next to them. Alike profiles are neighbours in most
orders. The users with the largest share of a genre are candidates for everyone, so that a
user with rare genres finds all who have any of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Sort orders; more of them find more of the true neighbours.
ORDERS = 12
#: Users compared with each other at a time.
BLOCK_USERS = 512
#: Width of the steps in which the first two directions of an order are rounded.
STEP = 0.2
#: Rows that one task sorts and compares. More users give more tasks, not larger ones.
TASK_ROWS = 50_000

PAIR_SCHEMA = "userid bigint, similar_userid bigint, similarity double"


def profile_vectors(profile: DataFrame) -> DataFrame:
    """``userid, vector`` from ``profile(userid, genreid, rating_rows)``: unit vectors over all genre ids in use.

    There is one dimension per genre, so the list of genres is small.
    """
    genres = [r[0] for r in profile.select("genreid").distinct().orderBy("genreid").collect()]
    if not genres:
        return profile.select("userid", F.lit(None).cast("array<double>").alias("vector"))
    rows = profile.groupBy("userid").agg(*[
        F.sum(F.when(F.col("genreid") == g, F.col("rating_rows")).otherwise(0)).cast("double").alias(f"g{k}")
        for k, g in enumerate(genres)])
    parts = [F.col(f"g{k}") for k in range(len(genres))]
    length = F.sqrt(sum((p * p for p in parts[1:]), parts[0] * parts[0]))
    return rows.select("userid", F.array(*[p / length for p in parts]).alias("vector"))


def _best(ids: np.ndarray, vectors: np.ndarray, others: np.ndarray, other_vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """Each user's ``k`` most similar users of ``others``, itself and users without a common genre left out."""
    similarity = vectors @ other_vectors.T
    similarity[ids[:, None] == others[None, :]] = 0
    k = min(k, len(others))
    top = np.argpartition(-similarity, k - 1, axis=1)[:, :k]
    values = np.take_along_axis(similarity, top, axis=1)
    keep = values > 0
    return pa.record_batch([pa.array(np.repeat(ids, k)[keep.ravel()]), pa.array(others[top][keep]), pa.array(np.minimum(values[keep], 1.0))],
                           names=["userid", "similar_userid", "similarity"])


def _foremost(k: int):
    """The ``k`` users with the largest share of each genre, for each batch of users."""
    def foremost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ids = batch.column("userid").to_numpy()
            shares = batch.column("vector").flatten().to_numpy().reshape(len(ids), -1)
            for genre, share in enumerate(shares.T):
                top = np.lexsort((ids, -share))[:k]
                top = top[share[top] > 0]
                yield pa.record_batch([pa.array(np.full(len(top), genre)), pa.array(share[top]), *(c.take(pa.array(top)) for c in (
                    batch.column("userid"), batch.column("vector")))], names=["genre", "share", "userid", "vector"])
    return foremost


def _compare(k: int, famous: np.ndarray, famous_vectors: np.ndarray):
    """Compare users that follow each other, and all users of the first order with the famous ones."""
    dims = famous_vectors.shape[1]

    def block(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        orders = rows.column("order").to_numpy()
        ids = rows.column("userid").to_numpy()
        vectors = rows.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, dims)
        for order in np.unique(orders):
            same = orders == order
            yield _best(ids[same], vectors[same], ids[same], vectors[same], k)
            if order == 0:
                yield _best(ids[same], vectors[same], famous, famous_vectors, k)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            rows = pa.Table.from_batches(waiting)
            while rows.num_rows >= 2 * BLOCK_USERS:  # the last block is never a small rest
                yield from block(rows.slice(0, BLOCK_USERS))
                rows = rows.slice(BLOCK_USERS)
            waiting = rows.to_batches()
        if waiting:
            yield from block(pa.Table.from_batches(waiting))
    return compare


def similar_users(profile: DataFrame, k: int = 10, orders: int = ORDERS, seed: int = 1) -> DataFrame:
    """For each user the ``k`` users with the most similar profile: ``userid, rank, similar_userid, similarity``.

    ``profile(userid, genreid, rating_rows)`` has one row per user and genre. Similarity is the cosine
    of two users' rows over all genres; it is exact, while the choice of users may miss some
    that are slightly more similar. A user has fewer than ``k`` rows only if fewer users share a genre with it.
    """
    users = materialize(profile_vectors(profile.where("rating_rows > 0")), "profiles")
    first = users.first()
    if first is None:
        return users.sparkSession.createDataFrame([], "userid bigint, rank int, similar_userid bigint, similarity double")
    dims = len(first.vector)
    # k + 1 users per genre: no more come back.
    most = Window.partitionBy("genre").orderBy(F.desc("share"), "userid")
    foremost = users.select("userid", "vector").mapInArrow(_foremost(k + 1), "genre bigint, share double, userid bigint, vector array<double>")
    famous = {r.userid: r.vector for r in foremost.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= k + 1)
              .select("userid", "vector").collect()}
    rng = np.random.default_rng(seed)

    def along(direction: np.ndarray) -> Column:
        return F.aggregate(F.zip_with("vector", F.array(*map(F.lit, direction.tolist())), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    keys = []
    for order in range(orders):
        a, b, c = np.linalg.qr(rng.normal(size=(max(dims, 3), 3)))[0][:dims].T
        keys.append(F.struct(F.lit(order).alias("order"), F.floor(along(a) / STEP).alias("a"), F.floor(along(b) / STEP).alias("b"),
                             along(c).alias("c")))
    sort = ["order", "a", "b", "c", "userid"]
    placed = users.select("userid", "vector", F.inline(F.array(*keys)))
    tasks = -(-users.count() * orders // TASK_ROWS)
    pairs = placed.repartitionByRange(tasks, *sort).sortWithinPartitions(*sort).select("order", "userid", "vector").mapInArrow(
        _compare(k, np.array(list(famous), dtype=np.int64), np.array(list(famous.values()))), PAIR_SCHEMA)
    best = Window.partitionBy("userid").orderBy(F.desc("similarity"), "similar_userid")
    distinct = pairs.repartition(tasks, "userid").groupBy("userid", "similar_userid").agg(F.max("similarity").alias("similarity"))
    return distinct.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "userid", F.col("rank").cast("int"), "similar_userid", "similarity")
