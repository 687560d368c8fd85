"""Near-duplicate texts: MinHash bands, sequential Bayesian pruning, exact verification.

Two texts are linked when their sets of five-word shingles have a Jaccard
similarity of at least ``min_similarity``. The steps:

1. Each text gets 192 MinHash values in 32 bands of six. A pair misses every band
   with a probability of 6 in 100,000 at similarity 0.8 and below one in a million
   at 0.85. Texts with equal shingle sets are one node from here on.
2. Among texts that share a band, shingles that no other such text has are
   counted. They bound a text's similarity to any other text, so a text with too
   many of them is out without a comparison. The bound is exact.
3. Each band group is compared with its cleanest member (the smallest share of own
   shingles). Groups of near copies then become one component from as many
   comparisons as they have members.
4. Members that are still in different components of a group are compared in
   blocks of bounded size, so no task holds a whole group. A pair that shares several bands
   is compared in the first one, and a block returns only links that join components,
   so it returns fewer links than it has members.

A comparison reads the signatures in batches and stops as soon as the posterior
probability of reaching the wanted similarity falls below ``miss_probability``.
Pairs that get through are decided on their full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.words import SPACED, distinct_per_text, mix, shingle_hashes, text_blocks, word_hashes
from tessera.session import materialize

BANDS, ROWS = 32, 6
HASHES = BANDS * ROWS
BATCH = 32
#: Members of a band group that one task compares with as many others.
GROUP_BLOCK = 1024
#: Shingles of these members, on average.
BLOCK_SHINGLES = 1 << 21
#: Up to so many bytes of ids, a semi-join sends the ids to the texts; beyond it, both sides are shuffled.
BROADCAST_BYTES = 64 << 20

_rng = np.random.default_rng(7)
_MULTIPLIERS = _rng.integers(0, 1 << 31, HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_ADDENDS = _rng.integers(0, 1 << 32, HASHES).astype(np.uint32)


def least_matches(similarity: float, miss_probability: float) -> list[int]:
    """After each batch, the fewest equal values that keep a pair in the running.

    With a uniform prior, ``m`` of ``n`` equal values give the posterior
    Beta(m + 1, n - m + 1); its mass above ``similarity`` is a binomial sum.
    """
    bounds = []
    for n in range(BATCH, HASHES + 1, BATCH):
        mass, m = 0.0, -1
        while mass < miss_probability:
            m += 1
            mass += math.comb(n + 1, m) * similarity ** m * (1 - similarity) ** (n + 1 - m)
        bounds.append(m)
    return bounds


def still_possible(left: np.ndarray, right: np.ndarray, bounds: list[int]) -> np.ndarray:
    """Positions of signature pairs that no batch rules out."""
    alive = np.arange(len(left))
    matches = np.zeros(len(left), dtype=np.int64)
    for batch, least in enumerate(bounds):
        part = slice(batch * BATCH, (batch + 1) * BATCH)
        matches = matches + (left[alive, part] == right[alive, part]).sum(axis=1)
        keep = matches >= least
        alive, matches = alive[keep], matches[keep]
    return alive


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, utf8, offsets in text_blocks(batch.column(1)):
            shingles, bounds = distinct_per_text(*shingle_hashes(*word_hashes(utf8, offsets, SPACED)))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            least = np.zeros((end - first, HASHES), dtype=np.uint32)
            digest = np.zeros((2, end - first), dtype=np.uint64)
            if len(full):
                starts = bounds[:-1][full]
                low = (shingles >> np.uint64(32)).astype(np.uint32)
                for k in range(HASHES):
                    least[full, k] = np.minimum.reduceat(low * _MULTIPLIERS[k] + _ADDENDS[k], starts)
                for k in range(2):
                    digest[k, full] = np.add.reduceat(mix(shingles + np.uint64(k + 1)), starts)
            signature = np.ascontiguousarray(least.astype(np.uint8))
            bands, number = np.zeros((end - first, BANDS), dtype=np.uint64), np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                bands = mix(bands + signature[:, k::ROWS] + number)
            bands = bands // np.uint64(BANDS) * np.uint64(BANDS) + number
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, end - first),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.array(sizes.astype(np.int64)),
                pa.Array.from_buffers(pa.binary(), end - first, [None, pa.py_buffer(
                    (np.arange(end - first + 1) * HASHES).astype(np.int32)), pa.py_buffer(signature)]),
                pa.ListArray.from_arrays(pa.array((np.arange(end - first + 1) * BANDS).astype(np.int32)),
                                         pa.array(bands.ravel().view(np.int64))),
            ], names=["doc_id", "digest_a", "digest_b", "n_shingles", "signature", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, end, utf8, offsets in text_blocks(batch.column(1)):
            shingles, bounds = distinct_per_text(*shingle_hashes(*word_hashes(utf8, offsets, SPACED)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, end - first),
                pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64))),
            ], names=["node", "shingles"])


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.cast(pa.large_binary())
    _, _, data = column.buffers()
    flat = np.frombuffer(data, dtype=np.uint8) if len(column) else np.zeros(0, dtype=np.uint8)
    return flat[column.offset * HASHES:(column.offset + len(column)) * HASHES].reshape(-1, HASHES)


def _lists(column: pa.Array) -> Iterator[np.ndarray]:
    # Sets are sorted as unsigned values, which Spark's long columns hold bit by bit.
    values, offsets = column.values.to_numpy().view(np.uint64), column.offsets.to_numpy()
    return (values[a:b] for a, b in zip(offsets[:-1], offsets[1:]))


def _possible_pairs(bounds: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alive = still_possible(_matrix(batch.column(2)), _matrix(batch.column(3)), bounds)
            yield batch.select(["a", "b"]).take(pa.array(alive))
    return run


def _similar(left: np.ndarray, right: np.ndarray, similarity: Fraction) -> bool:
    """Whether two sorted shingle sets reach the similarity, in whole-number arithmetic."""
    small, large = (left, right) if len(left) < len(right) else (right, left)
    common = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return common * similarity.denominator >= (len(left) + len(right) - common) * similarity.numerator


def _verified(similarity: Fraction):
    """Keep pairs whose full shingle sets reach the similarity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [row for row, (left, right) in enumerate(zip(_lists(batch.column(2)), _lists(batch.column(3))))
                    if _similar(left, right, similarity)]
            yield batch.select(["a", "b"]).take(pa.array(keep, type=pa.int64()))
    return run


def _group_links(bounds: list[int], similarity: Fraction):
    """Compare two blocks of one band group; return the links that join components."""
    def run(group: pa.Table) -> pa.Table:
        node, n, own, side = (group.column(c).to_numpy() for c in ("node", "n", "own", "side"))
        component = group.column("component").to_numpy().copy()
        signature = np.vstack([_matrix(c) for c in group.column("signature").chunks])
        shingles = [values for chunk in group.column("shingles").chunks for values in _lists(chunk)]
        band = group.column("band")[0].as_py() % BANDS
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
        found = []
        for i in left:
            others = right[component[right] != component[i]]
            if side[i] == 2:  # a block compared with itself
                others = others[others > i]
            most = np.minimum(n[others] - own[others], n[i] - own[i])
            others = others[most >= float(similarity) * (n[others] + n[i] - most) - 1e-6]
            if not len(others):
                continue
            others = others[still_possible(np.broadcast_to(signature[i], (len(others), HASHES)), signature[others], bounds)]
            shared = (signature[others] == signature[i]).reshape(-1, BANDS, ROWS).all(axis=2)
            for j in others[shared.argmax(axis=1) == band]:
                if component[j] != component[i] and _similar(shingles[i], shingles[j], similarity):
                    found.append((node[i], node[j]))
                    component[component == component[j]] = component[i]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, type=pa.int64()), "b": pa.array(b, type=pa.int64())})
    return run


def _semi(docs: DataFrame, ids: DataFrame, count: int) -> DataFrame:
    ids = F.broadcast(ids) if count * 32 <= BROADCAST_BYTES else ids
    return docs.join(ids, "doc_id", "left_semi")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    min_similarity: float = 0.8, miss_probability: float = 1e-6) -> DataFrame:
    """One row per document with its number of shingles and its component.

    Returns ``doc_id, n_shingles, component_id, kept``: ``component_id`` is the
    smallest id reachable over links and ``kept`` marks the document that bears it.
    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text of
    one to four words has one shingle, its whole sequence. Null, empty and blank
    texts have none and link with nothing. Ids must be whole numbers; a row without
    an id links with nothing (its component is null) and is kept. Rows that repeat an
    id count as one document that links where any of its texts does. Other columns
    are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    bounds = least_matches(min_similarity, miss_probability)
    exact = Fraction(str(min_similarity))
    signed = materialize(docs.mapInArrow(
        _signatures, "doc_id long, digest_a long, digest_b long, n_shingles long, signature binary, bands array<long>"),
        "signatures")
    sets = ["digest_a", "digest_b"]
    classes = signed.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*sets).agg(F.min("doc_id").alias("node"))
    members = materialize(signed.select("doc_id", "n_shingles", *sets).join(
        classes, sets, "left").select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("node"))
                                      .alias("node")), "members")
    nodes = members.where("doc_id = node").select("doc_id").distinct()

    banded = signed.join(nodes, "doc_id", "left_semi").select(
        F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("lo"), F.max("node").alias("hi")).where("lo < hi")
    groups = materialize(banded.join(shared.select("band"), "band").distinct(), "band-groups")
    candidates = materialize(groups.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    count = candidates.count()

    shingled = materialize(_semi(docs, candidates, count).mapInArrow(_shingle_sets, "node long, shingles array<long>"),
                           "shingle-sets")
    own = (shingled.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle")
           .agg(F.min("node").alias("node"), F.max("node").alias("other")).where("node = other")
           .groupBy("node").agg(F.count(F.lit(1)).alias("own")))
    # A text can reach a similarity of (n - own) / n at most.
    able = materialize(shingled.select("node", F.size("shingles").cast("long").alias("n")).join(own, "node", "left")
                       .select("node", "n", F.coalesce("own", F.lit(0)).alias("own"))
                       .where((F.col("n") - F.col("own")) >= min_similarity * F.col("n") - 1e-6), "able")
    signatures = _semi(signed.select("doc_id", "signature"), able.select(F.col("node").alias("doc_id")), count)
    signatures = materialize(signatures.withColumnRenamed("doc_id", "node"), "able-signatures")

    grouped = groups.join(able, "node")
    rank = F.struct((F.col("own") / F.col("n")).alias("share"), F.col("node"))
    centres = grouped.groupBy("band").agg(F.min(rank)["node"].alias("a"))
    stars = grouped.join(centres, "band").where("a <> node").select("a", F.col("node").alias("b")).distinct()
    signed_pairs = (stars.join(signatures.toDF("b", "right"), "b").join(signatures.toDF("a", "left"), "a")
                    .select("a", "b", "left", "right"))
    possible = materialize(signed_pairs.mapInArrow(_possible_pairs(bounds), "a long, b long"), "star-pairs")
    links = materialize(possible.join(shingled.toDF("b", "right"), "b").join(shingled.toDF("a", "left"), "a")
                        .select("a", "b", "left", "right").mapInArrow(_verified(exact), "a long, b long"), "star-links")
    components = connected_components(links)

    labelled = materialize(grouped.join(components, "node", "left").select(
        "band", "node", "n", "own", F.coalesce("component", "node").alias("component")), "labelled")
    open_groups = (labelled.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi"),
                                                F.greatest(F.count(F.lit(1)) / GROUP_BLOCK, F.sum("n") / BLOCK_SHINGLES)
                                                .alias("size")).where("lo < hi")
                   .select("band", F.ceil("size").cast("int").alias("blocks")))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    blocked = (labelled.join(open_groups, "band").join(signatures, "node").join(shingled, "node").withColumn("block", block)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
                       "node", "component", "n", "own", "signature", "shingles",
                       F.when(F.col("block") == F.col("other"), 2).when(F.col("block") < F.col("other"), 0)
                       .otherwise(1).alias("side")))
    rest = materialize(blocked.groupBy("band", "i", "j").applyInArrow(
        _group_links(bounds, exact), "a long, b long"), "group-links")
    components = connected_components(links.union(rest))
    return (members.join(components, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_similarity: float = 0.8) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows that repeat both id and text count as copies, and one of them stays. Rows that share an id but not the text
    are documents of their own; in a group they come after those whose id is theirs alone. Rows without an id stay.
    """
    names = docs.columns
    rows = docs.toDF(*(str(k) for k in range(len(names))))
    key, text = str(names.index(id_col)), str(names.index(text_col))
    repeated = materialize(rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated-ids")

    def near(ids: DataFrame) -> DataFrame:
        return F.broadcast(ids) if ids.count() * 32 <= BROADCAST_BYTES else ids
    # Rows of a repeated id get one of their own, above all usual ones, from their id and text.
    own = F.shiftrightunsigned(F.xxhash64(key, text), 2) + F.lit(1 << 62)
    named = rows.join(near(repeated.withColumn("again", F.lit(True))), key, "left").withColumn(
        "own", F.when(F.col("again"), own).otherwise(F.col(key).cast("long")))
    found = near_duplicates(named.select("own", F.col(text).alias("text")), "own", "text", min_similarity)
    dropped = materialize(found.where("NOT kept").select(F.col("doc_id").alias("own")).distinct(), "near-duplicates")
    left = named.join(near(dropped), "own", "left_anti")
    columns = [str(k) for k in range(len(names))]
    return left.where("again IS NULL").select(*columns).union(
        left.where("again").dropDuplicates(["own"]).select(*columns)).toDF(*names)
