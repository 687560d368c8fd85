"""Benchmark passages in training texts.

Every benchmark item is compared with windows of its own length in words. Windows and items
get 128-bit SimHash fingerprints over their five-word shingles, cut into eight blocks. If two fingerprints
differ in at most ``RADIUS`` bits, some block differs in at most three. The index lists each item under its blocks and
their variants with one changed bit; lookups change up to two more, so they meet every item within the
radius. Those items are then decided by their exact weighted similarity.

Rare shingles weigh more than those that many items share. Weights come from the whole benchmark and
fingerprints from a text alone, so neither depends on the order of items or on how many are compared at a time.

Only windows that can reach the wanted similarity are fingerprinted: enough of their
shingles must occur in items of that length. This bound loses nothing.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import ALPHANUMERIC, SHINGLE_WORDS, mix, shingle_hashes, text_blocks, word_hashes
from tessera.session import materialize

#: Benchmark items, and distinct shingles of them, that one pass over the texts compares; larger benchmarks take more passes.
PASS_ITEMS, PASS_SHINGLES = 4_000, 1_000_000
BLOCKS, BLOCK_BITS, RADIUS = 8, 16, 31
#: Windows start within so many words where they are fingerprinted together, and so many are looked up together.
STRETCH, LOOKUPS = 4096, 256


def fingerprints(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the windows of ``size`` shingles at ascending ``starts``: one row of blocks per window.

    Each bit is the majority among the shingles' bits.
    """
    part = shingles[starts[0]:starts[-1] + size]
    halves = np.stack([mix(part), mix(part ^ np.uint64(0xA0761D6478BD642F))], axis=1)
    bits = np.unpackbits(halves.view(np.uint8), axis=1)
    held = np.zeros((len(part) + 1, BLOCKS * BLOCK_BITS), dtype=np.int32)
    np.cumsum(bits, axis=0, out=held[1:])
    at = starts - starts[0]
    return np.packbits(2 * (held[at + size] - held[at]) > size, axis=1).view(np.uint16)


def _masks(least: int, most: int) -> np.ndarray:
    """All ways to change so many bits of a block."""
    return np.array([sum(1 << b for b in bits) for flips in range(least, most + 1)
                     for bits in itertools.combinations(range(BLOCK_BITS), flips)], dtype=np.int64)


_LISTED, _ASKED = _masks(0, 1), _masks(0, 2)


def block_keys(prints: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """The blocks of each fingerprint, told apart by block and length of text."""
    place = np.reshape(lengths, (-1, 1)) * BLOCKS + np.arange(BLOCKS)
    return (place.astype(np.int64) << BLOCK_BITS) + prints


@dataclass
class Item:
    """A benchmark item: its distinct shingles in ascending order, how often it holds them and what they weigh."""

    item_id: int | None
    n_words: int
    print: np.ndarray
    shingles: np.ndarray
    times: np.ndarray
    weights: np.ndarray


class ItemIndex:
    """Finds benchmark items in texts. ``rare`` is the weight of shingles that an item lacks."""

    def __init__(self, items: list[Item], rare: float, min_similarity: float):
        self.items, self.rare, self.min_similarity = items, rare, min_similarity
        # Which lengths of items each shingle occurs in.
        pairs = np.unique(np.stack([np.concatenate([i.shingles for i in items]),
                                    np.concatenate([np.full(len(i.shingles), i.n_words, dtype=np.uint64) for i in items])]), axis=1)
        self.known, first = np.unique(pairs[0], return_index=True)
        self.first, self.length_of = np.append(first, pairs.shape[1]), pairs[1].astype(np.int64)
        self.prints = np.stack([i.print for i in items])
        keys = np.bitwise_xor.outer(block_keys(self.prints, np.array([i.n_words for i in items])), _LISTED).reshape(len(items), -1)
        order = np.argsort(keys, axis=None, kind="stable")
        self.keys, self.listed = keys.ravel()[order], order // keys.shape[1]

    def near(self, prints: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Windows and items of ``n_words`` words whose fingerprints differ in at most ``RADIUS`` bits, as positions."""
        keys = np.bitwise_xor.outer(block_keys(prints, n_words), _ASKED).reshape(len(prints), -1)
        first = np.searchsorted(self.keys, keys.ravel())
        met = np.flatnonzero(self.keys[np.minimum(first, len(self.keys) - 1)] == keys.ravel())
        first, asked = first[met], keys.ravel()[met]
        count = np.searchsorted(self.keys, asked, side="right") - first
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        pairs = np.unique(np.repeat(met // keys.shape[1], count) * len(self.items) + self.listed[at])
        window, item = np.divmod(pairs, len(self.items))
        close = np.bitwise_count(prints[window] ^ self.prints[item]).sum(axis=1) <= RADIUS
        return window[close], item[close]

    def similarity(self, window: np.ndarray, item: Item) -> float:
        """Weighted Jaccard similarity of the bags of shingles of a window and an item."""
        values, times = np.unique(window, return_counts=True)
        at = np.minimum(np.searchsorted(values, item.shingles), len(values) - 1)
        held = np.where(values[at] == item.shingles, times[at], 0)
        other = len(window) - held.sum()
        return float((item.weights * np.minimum(held, item.times)).sum()
                     / ((item.weights * np.maximum(held, item.times)).sum() + self.rare * other))

    def _windows(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """``(n_words, size, starts)`` of the windows that hold enough shingles of items of their length."""
        at = np.minimum(np.searchsorted(self.known, shingles), len(self.known) - 1)
        places = np.flatnonzero(self.known[at] == shingles)
        first, end = self.first[at[places]], self.first[at[places] + 1]
        count = end - first
        lengths = self.length_of[np.arange(count.sum()) + np.repeat(end - np.cumsum(count), count)]
        places = np.repeat(places, count)
        for n_words, found in zip(*np.unique(lengths, return_counts=True)):
            whole = int(n_words) - SHINGLE_WORDS + 1
            size = min(whole, len(shingles))
            # Each shingle that no item holds adds the greatest weight to the union and nothing to what is shared.
            enough = size - (1 / self.min_similarity - 1) * whole - 1e-9
            if found >= enough:
                held = np.zeros(len(shingles) + 1, dtype=np.int64)
                held[places[lengths == n_words] + 1] = 1
                np.cumsum(held, out=held)
                yield int(n_words), size, np.flatnonzero(held[size:] - held[:-size] >= max(enough, 1))

    def matches(self, shingles: np.ndarray) -> list[tuple[int | None, int, float]]:
        """``(item_id, first word, similarity)`` of the best window for each item found in a text."""
        best: dict[int, tuple[float, int]] = {}
        for n_words, size, starts in self._windows(shingles):
            for part in np.split(starts, np.flatnonzero(np.diff(starts // STRETCH)) + 1) if len(starts) else []:
                prints = fingerprints(shingles, part, size)
                for low in range(0, len(part), LOOKUPS):
                    for window, k in zip(*self.near(prints[low:low + LOOKUPS], n_words)):
                        start = int(part[low + window])
                        similarity = self.similarity(shingles[start:start + size], self.items[k])
                        if similarity >= self.min_similarity:
                            best[k] = max(best.get(k, (0.0, 0)), (similarity, -start))
        return [(self.items[k].item_id, -start, similarity) for k, (similarity, start) in sorted(best.items())]


def _found(index: ItemIndex, column: pa.Array) -> Iterator[tuple[int, int | None, int, float]]:
    """``(row, item_id, first word, similarity)`` for a column of texts."""
    for first, _, utf8, offsets in text_blocks(column):
        shingles, bounds = shingle_hashes(*word_hashes(utf8, offsets, ALPHANUMERIC))
        seen = np.concatenate([[0], np.cumsum(np.isin(shingles, index.known))])
        for k in np.flatnonzero(seen[bounds[1:]] > seen[bounds[:-1]]).tolist():
            for match in index.matches(shingles[bounds[k]:bounds[k + 1]]):
                yield first + k, *match


def _leaks(items: list[Item], rare: float, min_similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, rare, min_similarity)
        for batch in batches:
            rows = list(_found(index, batch.column(1)))
            where, item, word, similarity = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(where, pa.int64())), pa.array(item, pa.int64()),
                 pa.array(word, pa.int64()), pa.array(similarity, pa.float64())],
                names=["doc_id", "item_id", "first_word", "similarity"])
    return run


def _clean(items: list[Item], rare: float, min_similarity: float, text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = ItemIndex(items, rare, min_similarity)
        for batch in batches:
            keep = np.ones(batch.num_rows, dtype=bool)
            keep[np.array([row for row, *_ in _found(index, batch.column(text_at))], dtype=np.int64)] = False
            yield batch.filter(pa.array(keep))
    return run


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per distinct shingle of each item that has five words or more."""
    for batch in batches:
        for first, _, utf8, offsets in text_blocks(batch.column(2)):
            words, word_at = word_hashes(utf8, offsets, ALPHANUMERIC)
            shingles, at = shingle_hashes(words, word_at)
            for k in np.flatnonzero(np.diff(word_at) >= SHINGLE_WORDS).tolist():
                own = shingles[at[k]:at[k + 1]]
                values, times = np.unique(own, return_counts=True)
                item = [pa.array([value] * len(values), kind) for value, kind in (
                    (batch.column(0)[first + k].as_py(), pa.int64()), (batch.column(1)[first + k].as_py(), pa.int64()),
                    (int(word_at[k + 1] - word_at[k]), pa.int64()),
                    (fingerprints(own, np.zeros(1, dtype=np.int64), len(own)).tobytes(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*item, pa.array(values.view(np.int64)), pa.array(times, pa.int64())],
                                                 names=["item_id", "digest", "n_words", "print", "shingle", "times"])


def _passes(benchmark: DataFrame, id_col: str, text_col: str) -> tuple[float, int, Iterator[list[Item]]]:
    """The weight of unknown shingles, the number of passes at most, and the items in groups of bounded size.

    Shingles are counted over the whole benchmark in Spark. Only one group at a time is on the driver.
    """
    texts = benchmark.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).cast("string").alias("text")).distinct()
    parts = materialize(texts.where("text IS NOT NULL").select("item_id", F.xxhash64("text").alias("digest"), "text").mapInArrow(
        _item_shingles, "item_id long, digest long, n_words long, print binary, shingle long, times long"), "item-shingles")
    keys = ["item_id", "digest", "n_words", "print"]
    frequency = parts.groupBy("shingle").agg(F.count(F.lit(1)).alias("items"))
    items = materialize(parts.join(frequency, "shingle").groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("shingle", "times", "items"))).alias("held")).select(
        *keys, *(F.col(f"held.{c}").alias(c) for c in ("shingle", "times", "items"))), "items")
    total, entries = items.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("shingle")), F.lit(0))).first()

    def groups() -> Iterator[list[Item]]:
        group, size = [], 0
        for row in items.toLocalIterator():
            shingles = np.array(row["shingle"], dtype=np.int64).view(np.uint64)
            order = np.argsort(shingles)
            weights = np.log1p(total / np.array(row["items"], dtype=np.float64))
            group.append(Item(row["item_id"], row["n_words"], np.frombuffer(row["print"], dtype=np.uint16), shingles[order],
                              np.array(row["times"])[order], weights[order]))
            size += len(shingles)
            if size >= PASS_SHINGLES or len(group) == PASS_ITEMS:
                yield group
                group, size = [], 0
        if group:
            yield group
    return math.log1p(total), 1 + total // PASS_ITEMS + entries // PASS_SHINGLES, groups()


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, with the item and the place.

    Returns ``doc_id, item_id, first_word, similarity``: one row per document and item found, for
    the window that is most similar. Words are runs of ASCII letters and digits and
    non-ASCII characters, A-Z lower-cased. Items and documents with fewer than five words
    match nothing. Null texts are empty. Repeated documents are reported as often as they occur, those without an
    id with a null id; repeated items count once. Other columns are ignored. The benchmark is a query set: it is
    read in groups of bounded size, each compared with all texts.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, item_id long, first_word long, similarity double"
    rare, passes, groups = _passes(benchmark, item_col, item_text_col)
    found = docs.sparkSession.createDataFrame([], schema)
    for items in groups:
        part = rows.mapInArrow(_leaks(items, rare, min_similarity), schema)
        # With several groups each is compared before the next one is read, so that the driver holds one.
        found = part if passes == 1 else found.union(materialize(part, "leaks"))
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, min_similarity: float = 0.8, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in which ``find_leaks`` finds nothing, with all their columns."""
    names = docs.columns
    rows = docs.toDF(*(str(k) for k in range(len(names))))
    rare, passes, groups = _passes(benchmark, item_col, item_text_col)
    for items in groups:
        rows = rows.mapInArrow(_clean(items, rare, min_similarity, names.index(text_col)), rows.schema)
        rows = rows if passes == 1 else materialize(rows, "without-leaks")
    return rows.toDF(*names)
