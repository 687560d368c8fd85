"""Exact duplicates across loads, looked up in a minimal perfect hash of known texts.

The index holds every distinct SHA-256 digest of the texts loaded so far. It is cut into
buckets of bounded size, one row each. Within a bucket a minimal perfect hash gives
each digest its own slot, with the full digest, the id of the text's winner and the
number of rows. A later load is looked up bucket by bucket. The hash sends unknown
digests to some slot too, so the slot's digest is compared byte by byte; texts
that are not in the index form groups of their own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import mix
from tessera.session import materialize

#: Distinct digests that a bucket of the index holds on average.
BUCKET_DIGESTS = 50_000

INDEX_SCHEMA = "bucket int, levels array<binary>, digests binary, winners binary, sizes binary"
GROUP_SCHEMA = "digest binary, keep_id long, group_size long, known boolean"


def _words(digests: pa.ChunkedArray | bytes) -> np.ndarray:
    """Digests as rows of four 64-bit words."""
    flat = digests if isinstance(digests, bytes) else b"".join(digests.to_pylist())
    return np.frombuffer(flat, dtype=np.uint64).reshape(-1, 4)


def _positions(words: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(words[:, level % 4] + np.uint64(level + 1)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests, and the digests in slot order.

    On each level, digests that are alone at their position get a slot there; the
    others try the next level.
    """
    levels, order, left = [], [], np.arange(len(words))
    while len(left):
        size = 16 * (len(left) // 8 + 1)
        at = _positions(words[left], len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        order.append(left[placed][np.argsort(at[placed])])
        levels.append(np.packbits(alone).tobytes())
        left = left[~placed]
    return levels, np.concatenate(order) if order else left


def slots(levels: list[bytes], words: np.ndarray) -> np.ndarray:
    """The slot that the hash gives each digest, -1 where no level has one."""
    out = np.full(len(words), -1, dtype=np.int64)
    left, base = np.arange(len(words)), 0
    for level, packed in enumerate(levels):
        bits = np.unpackbits(np.frombuffer(packed, dtype=np.uint8))
        at = _positions(words[left], level, len(bits))
        hit = bits[at] == 1
        out[left[hit]] = base + np.cumsum(bits, dtype=np.int64)[at[hit]] - 1
        base += int(bits.sum())
        left = left[~hit]
    return out


def _index_bucket(group: pa.Table) -> pa.Table:
    levels, order = perfect_hash(_words(group.column("digest")))
    digests = _words(group.column("digest"))[order]
    ids = group.column("keep_id").fill_null(np.iinfo(np.int64).min).to_numpy()[order]
    return pa.table({"bucket": group.column("bucket").slice(0, 1), "levels": pa.array([levels], pa.list_(pa.binary())),
                     "digests": [digests.tobytes()], "winners": [ids.tobytes()],
                     "sizes": [group.column("group_size").to_numpy()[order].tobytes()]})


def _match_bucket(index: pa.Table, load: pa.Table) -> pa.Table:
    """Add a load's groups to the slots of their texts; keep unknown texts apart."""
    none = np.iinfo(np.int64).min
    digests, winners, sizes = np.zeros((0, 4), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = _words(load.column("digest"))
    ids = load.column("keep_id").fill_null(none).to_numpy()
    counts = load.column("group_size").to_numpy()
    known = np.zeros(len(new), dtype=bool)
    if len(index):
        row = index.to_pylist()[0]
        digests = _words(row["digests"])
        winners, sizes = (np.frombuffer(row[c], dtype=np.int64).copy() for c in ("winners", "sizes"))
        slot = slots(row["levels"], new)
        known = (slot >= 0) & (digests[slot] == new).all(axis=1)
        winners[slot[known]] = np.maximum(winners[slot[known]], ids[known])
        sizes[slot[known]] += counts[known]
    keep = np.concatenate([winners, ids[~known]])
    everything = np.concatenate([digests, new[~known]])
    return pa.table({
        "digest": pa.array([row.tobytes() for row in everything], pa.binary()),
        "keep_id": pa.array(keep, mask=keep == none),
        "group_size": np.concatenate([sizes, counts[~known]]),
        "known": np.arange(len(keep)) < len(winners)})


def _grouped(rows: DataFrame, buckets: int) -> DataFrame:
    return (rows.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int")))


def build_index(rows: DataFrame, buckets: int) -> DataFrame:
    """The index over the texts of ``rows(doc_id, digest)``, one row per bucket."""
    return _grouped(rows, buckets).groupBy("bucket").applyInArrow(_index_bucket, INDEX_SCHEMA)


def look_up(rows: DataFrame, index: DataFrame, buckets: int) -> DataFrame:
    """Groups of equal texts over an index and a later load of ``rows(doc_id, digest)``.

    The load is grouped by text first, so a text with any number of copies is one lookup.
    """
    return index.groupBy("bucket").cogroup(_grouped(rows, buckets).groupBy("bucket")).applyInArrow(
        _match_bucket, GROUP_SCHEMA)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    The lower half of the id range is indexed as the history; the upper half is then looked up as
    the latest load. Returns ``doc_id, keep_id, group_size, kept, text_sha256``:
    the row with the largest id of its group stays. A null text equals an empty one. Rows
    without an id stay only where no row of their group has one; rows that repeat an id
    share its fate. Other columns are ignored. An empty table gives an empty result.
    """
    rows = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.unhex(F.sha2(
        F.coalesce(F.col(text_col), F.lit("")).cast("binary"), 256)).alias("digest")), "digests")
    low, high, count = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    buckets = count // BUCKET_DIGESTS + 1
    middle = None if low is None else (low + high) // 2
    recent = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(False))
    index = materialize(build_index(rows.where(~recent), buckets), "text-index")
    groups = look_up(rows.where(recent), index, buckets)
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
