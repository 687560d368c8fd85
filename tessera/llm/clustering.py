"""Exact k-means over vectors of integers, with subvector dictionaries.

Vectors are cut into blocks of dimensions. A chunk of vectors keeps each distinct subvector of a block once and one code
per vector and block, so nothing is lost. A round measures the distinct subvectors against the centroids once and adds up
a vector's partial distances by its codes; vectors that occur again and again cost one entry. Chunks stay where they are:
only sums per cluster and dimension are shuffled, and only those reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Vector components are multiplied by this and rounded down.
SCALE = 1024
#: Dimensions in a block; the last block may be narrower.
BLOCK_DIMS = 8

CHUNKS = "ids array<bigint>, codes array<int>, entries array<bigint>, sizes array<int>"
COUNT, INERTIA = -1, -2


@dataclass(frozen=True)
class Clustering:
    """``assigned`` holds (vec_id, cluster, distance); ``centroids`` and ``inertia`` have one entry per cluster."""

    assigned: DataFrame
    centroids: list[list[int]]
    inertia: list[int]

    def digests(self) -> list[str]:
        """SHA-256 of each centroid, written as decimal integers joined by commas."""
        return [sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in self.centroids]


def measurable(vector: Column, dims: int) -> Column:
    """Whether a vector has ``dims`` finite components whose squared distances fit 64 bits."""
    limit = isqrt((2**63 - 1) // dims) // 2 // SCALE
    small = F.forall(vector, lambda x: F.coalesce(F.abs(x) < limit, F.lit(False)))  # NaN is greater than any number
    return F.coalesce((F.size(vector) == dims) & small, F.lit(False))


def _blocks(dims: int) -> list[slice]:
    return [slice(a, min(a + BLOCK_DIMS, dims)) for a in range(0, dims, BLOCK_DIMS)]


def _encode(dims: int):
    """Batches of vectors to one chunk each: ids, codes and entries block after block, and entries per block."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            flat = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            vectors = np.floor(flat * SCALE).astype(np.int64).reshape(-1, dims)
            codes, entries, sizes = [], [], []
            for block in _blocks(dims):
                part = np.ascontiguousarray(vectors[:, block])
                _, first, code = np.unique(part.view(np.dtype((np.void, part.itemsize * part.shape[1]))).ravel(),
                                           return_index=True, return_inverse=True)
                codes.append(code.ravel().astype(np.int32))
                entries.append(part[first].ravel())
                sizes.append(len(first))
            yield pa.record_batch([pa.array([batch.column(0).to_pylist()], pa.list_(pa.int64())),
                                   pa.array([np.concatenate(codes)], pa.list_(pa.int32())),
                                   pa.array([np.concatenate(entries)], pa.list_(pa.int64())),
                                   pa.array([sizes], pa.list_(pa.int32()))], names=["ids", "codes", "entries", "sizes"])
    return encode


def _chunks(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Each chunk's ids, nearest clusters, distances and dictionaries (codes, entries) by block."""
    dims = centroids.shape[1]
    for batch in batches:
        for ids, codes, entries, sizes in zip(*(batch.column(name) for name in ("ids", "codes", "entries", "sizes"))):
            codes = codes.values.to_numpy().reshape(len(sizes), -1)
            flat, at, dictionaries = entries.values.to_numpy(), 0, []
            total = np.zeros((codes.shape[1], len(centroids)), dtype=np.int64)
            for block, code, size in zip(_blocks(dims), codes, sizes.as_py()):
                width = block.stop - block.start
                entry = flat[at:at + size * width].reshape(size, width)
                at += size * width
                partial = np.stack([((entry - centroid[block]) ** 2).sum(axis=1) for centroid in centroids], axis=1)
                total += partial[code]
                dictionaries.append((code, entry))
            nearest = total.argmin(axis=1)
            yield ids.values, nearest, total[np.arange(len(nearest)), nearest], dictionaries


def _sums(centroids: np.ndarray):
    """Per task: the sum of each cluster and dimension, its vectors and its inertia."""
    k, dims = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, nearest, distance, dictionaries in _chunks(batches, centroids):
            total = np.zeros((k, dims + 2), dtype=np.int64)
            for block, (code, entry) in zip(_blocks(dims), dictionaries):
                uses = np.bincount(code * k + nearest, minlength=len(entry) * k).reshape(-1, k)
                total[:, block] = uses.T @ entry
            total[:, COUNT] = np.bincount(nearest, minlength=k)
            np.add.at(total[:, INERTIA], nearest, distance)
            yield pa.record_batch([pa.array(np.repeat(np.arange(k, dtype=np.int32), dims + 2)),
                                   pa.array(np.tile(np.arange(dims + 2, dtype=np.int32), k)), pa.array(total.ravel())],
                                  names=["cluster", "dim", "total"])
    return sums


def _assign(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, nearest, distance, _ in _chunks(batches, centroids):
            yield pa.record_batch([ids, pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                  names=["vec_id", "cluster", "distance"])
    return assign


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, seed: str = "3",
                    id_col: str = "vec_id", vector_col: str = "embedding") -> Clustering:
    """Group vectors around ``k`` centroids.

    Components become integers, ``floor(1024 * x)``. The first centroids are the vectors whose ``<seed>:<id>`` has the
    smallest SHA-256. A round assigns each vector to the nearest centroid (of equally near ones, the first) and moves every
    centroid to the mean of its vectors, rounded down; a centroid without vectors stays. All arithmetic is exact.

    Vectors of another length, with null, NaN or infinite components, or too long for distances of 64 bits are left out.
    Repeated rows count each time. With fewer than ``k`` vectors each of them is a centroid; without any the result is
    empty. A null id sorts last among the first centroids. Other columns are ignored.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector")).where(
        measurable(F.col("vector"), dims))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "vector").limit(k).collect()
    if not first:
        return Clustering(spark.createDataFrame([], "vec_id bigint, cluster int, distance bigint"), [], [])
    centroids = np.floor(np.array([row.vector for row in first], dtype=np.float64) * SCALE).astype(np.int64)
    chunks = materialize(kept.mapInArrow(_encode(dims), CHUNKS), "vector-chunks")

    def measure() -> np.ndarray:
        sums = (chunks.mapInArrow(_sums(centroids), "cluster int, dim int, total bigint").groupBy("cluster", "dim")
                .agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect())
        out = np.zeros((len(centroids), dims + 2), dtype=object)
        for row in sums:
            out[row.cluster, row.dim] = int(row.total)
        return out

    sums = measure()
    for _ in range(rounds):
        moved = np.array([[total // row[COUNT] for total in row[:dims]] if row[COUNT] else list(old)
                          for row, old in zip(sums, centroids)], dtype=np.int64)
        if (moved == centroids).all():
            break  # later rounds would change nothing either
        centroids = moved
        sums = measure()
    return Clustering(chunks.mapInArrow(_assign(centroids), "vec_id bigint, cluster int, distance bigint"),
                      centroids.tolist(), [int(row[INERTIA]) for row in sums])
