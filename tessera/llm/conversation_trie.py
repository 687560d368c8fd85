"""The tree of shared conversation prefixes, which shows what prompt caching can save.

Most prefixes belong to one conversation. A count-min sketch over the digests of all prefixes never estimates too low, so
an estimate of one proves that a prefix is not shared: its node is complete where it is read. Only the other prefixes are
shuffled and grouped exactly. The sketch has a fixed size; where it is too small for the data, more prefixes are grouped,
with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

#: Size of the sketch: rows of counters, and counters in a row (a power of two). Counters stop at 2.
SKETCH_ROWS = 4
SKETCH_BITS = 20
SKETCH_BLOCK = 4096

#: A conversation's turns: its id, the number of the turn from 1, the digests of the prefix up to it and of the one before,
#: the words of the turn and the number of turns of the conversation.
PATH = "conv_id bigint, depth bigint, a bigint, b bigint, parent_a bigint, parent_b bigint, words bigint, length bigint"
NODE = ["depth", "a", "b"]

#: Ids whose upper bits agree are joined to one text before a digest over all of them is taken.
PIECE_BITS = 16


def _paths(turns: DataFrame) -> DataFrame:
    """One row per turn. A prefix's digest combines a hash of each turn's number, role and text.

    Texts are hashed before the shuffle, so only numbers move.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    slim = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    order = Window.partitionBy("conv_id").orderBy("turn", "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = slim.withColumn("depth", F.row_number().over(order).cast("bigint")).withColumns(
        {"own_a": F.xxhash64("depth", "x", "y"), "own_b": F.xxhash64("y", "depth", "x")})
    return numbered.withColumns({
        "a": F.bit_xor("own_a").over(so_far), "b": F.bit_xor("own_b").over(so_far),
        "length": F.count(F.lit(1)).over(Window.partitionBy("conv_id"))}).select(
        "conv_id", "depth", "a", "b", F.col("a").bitwiseXOR(F.col("own_a")).alias("parent_a"),
        F.col("b").bitwiseXOR(F.col("own_b")).alias("parent_b"), "words", "length")


def _cells(a: pa.Array, b: pa.Array, bits: int) -> np.ndarray:
    """The counters of each digest, one per row of the sketch, numbered through."""
    x, y = (side.to_numpy(zero_copy_only=False).view(np.uint64) for side in (a, b))
    return np.stack([((x + np.uint64(r) * y) >> np.uint64(64 - bits)).astype(np.int64) + (r << bits) for r in range(SKETCH_ROWS)])


def _count(bits: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros(SKETCH_ROWS << bits, dtype=np.uint8)
        for batch in batches:
            for cells in _cells(batch.column("a"), batch.column("b"), bits):
                cell, uses = np.unique(cells, return_counts=True)
                sketch[cell] = np.minimum(sketch[cell] + np.minimum(uses, 2), 2)
        yield from _used_blocks(dict(enumerate(sketch.reshape(-1, min(SKETCH_BLOCK, 1 << bits)))))
    return count


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the blocks that a task receives, one row at a time."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counters in zip(batch.column("block").to_pylist(), batch.column("counters")):
            counters = np.frombuffer(counters.as_buffer(), dtype=np.uint8)
            total[block] = np.minimum(total[block] + counters, 2) if block in total else counters
    yield from _used_blocks(total)


def _used_blocks(blocks: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    used = [(block, counters.tobytes()) for block, counters in blocks.items() if counters.any()]
    yield pa.record_batch([pa.array([k for k, _ in used], pa.int32()), pa.array([c for _, c in used], pa.binary())],
                          names=["block", "counters"])


def _sketch(paths: DataFrame, bits: int) -> np.ndarray:
    """The merged sketch. No more than its fixed size reaches the driver."""
    schema = "block int, counters binary"
    parts = paths.select("a", "b").mapInArrow(_count(bits), schema).repartition("block").mapInArrow(_add, schema).collect()
    sketch = np.zeros(SKETCH_ROWS << bits, dtype=np.uint8)
    size = min(SKETCH_BLOCK, 1 << bits)
    for block, counters in parts:
        sketch[block * size:(block + 1) * size] = np.frombuffer(counters, dtype=np.uint8)
    return sketch


def _screen(paths: DataFrame, bits: int) -> DataFrame:
    """Add whether a prefix, and the one before it, may be shared."""
    sketch = paths.sparkSession.sparkContext.broadcast(_sketch(paths, bits))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = sketch.value[_cells(batch.column("a"), batch.column("b"), bits)].min(axis=0) > 1
            before = sketch.value[_cells(batch.column("parent_a"), batch.column("parent_b"), bits)].min(axis=0) > 1
            before |= batch.column("depth").to_numpy() == 1  # all conversations share the root
            yield pa.record_batch([*batch.columns, pa.array(shared), pa.array(before)],
                                  names=[*batch.schema.names, "shared", "parent_shared"])
    return paths.mapInArrow(screen, PATH + ", shared boolean, parent_shared boolean")


def _ends(shared: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of the ids of the conversations that end there, ascending and joined by commas.

    Ids are sorted and joined in pieces of bounded size; a task then reads a node's pieces in order, one at a time.
    """
    pieces = shared.where("depth = length").groupBy(*NODE, F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, sha256()

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([v], pa.int64()) for v in current] + [pa.array([state.hexdigest()])], names=[*NODE, "ends"])
        for batch in batches:
            for *node, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
                if node == current:
                    state.update(b",")
                elif current is not None:
                    yield row()
                    state = sha256()
                current = node
                state.update(ids.encode())
        if current is not None:
            yield row()
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").mapInArrow(
        digest, "depth bigint, a bigint, b bigint, ends string")


def _subtree_sums(shared: DataFrame, nodes: DataFrame, single: DataFrame) -> DataFrame:
    """Children, leaves and saved words of each node that may be shared.

    A node's leaf and savings are credited to its first conversation. That conversation passes them to all nodes on its
    path above, where they are added up; each path is walked once, from its end.
    """
    gain = "conv_id bigint, depth bigint, a bigint, b bigint, leaf bigint, saved bigint".split(", ")
    nothing = F.lit(0).cast("bigint")
    no_node = F.lit(None).cast("bigint")
    steps = shared.select("conv_id", *NODE, nothing, nothing).union(
        nodes.select("conv_id", "depth", no_node, no_node, (F.col("longest") == F.col("depth")).cast("bigint"),
                     (F.col("n_convs") - 1) * F.col("words"))).union(
        single.where("depth = length").select("conv_id", "depth", no_node, no_node, F.lit(1).cast("bigint"), nothing))
    steps = steps.toDF(*(column.split()[0] for column in gain))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    passed = steps.select("conv_id", *NODE, F.sum("leaf").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved")).where(
        "a IS NOT NULL").select(*NODE, nothing.alias("children"), "leaves", "saved")
    children = nodes.where("depth > 0").select("depth", "parent_a", "parent_b").union(
        single.where("parent_shared").select("depth", "parent_a", "parent_b")).select(
        F.col("depth") - 1, "parent_a", "parent_b", F.lit(1).cast("bigint"), nothing, nothing)
    return passed.union(children).groupBy(*NODE).agg(*(F.sum(c).alias(c) for c in ("children", "leaves", "saved")))


def _with_parents(children: DataFrame, parents: DataFrame, most: int) -> DataFrame:
    """Add the first conversation of each node's parent.

    Nodes with more than ``most`` children are sent to all tasks, so that no task receives all children of one node.
    There are fewer of them than turns divided by ``most``.
    """
    keys = parents.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
                          F.col("conv_id").alias("parent_conv_id"), "children")
    on = ["depth", "parent_a", "parent_b"]
    large = keys.where(F.col("children") > most).select(*on, F.col("parent_conv_id").alias("known"))
    found = children.join(F.broadcast(large), on, "left")
    # Rows whose parent is known match nothing further; their own id spreads them over the tasks.
    spread = found.withColumn("side", F.when(F.col("known").isNull(), F.col("parent_a")).otherwise(F.col("conv_id"))).withColumn(
        "level", F.when(F.col("known").isNull(), F.col("depth")).otherwise(-1))
    small = keys.where(F.col("children") <= most).select(
        F.col("depth").alias("level"), F.col("parent_a").alias("side"), "parent_b", "parent_conv_id")
    return spread.join(small, ["level", "side", "parent_b"], "left").withColumn("parent_conv_id", F.coalesce("known", "parent_conv_id"))


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """One row per distinct sequence of first turns (role and text) of ``turns(conv_id, turn, role, text)``.

    ``conv_id`` is the smallest conversation that starts with the sequence and ``depth`` its number of turns; together they
    name the node. Join them with the turns, numbered from 1, for the texts. ``parent_conv_id`` names the node one turn
    shorter. ``n_convs`` conversations start with the sequence, ``n_children`` sequences are one turn longer, ``n_leaves``
    longest ones start with it. ``saved_tokens`` are the words that need not be read again when this sequence and those that
    start with it are kept: for each, its last turn's words times its conversations less one. ``ends_sha256`` is the digest
    of the conversations that end there.

    Turns are taken in order of ``turn``, nulls first; equal numbers in an order that depends on role and text only. A null
    role or text is empty. Turns without a conversation are left out. ``conversations(conv_id)`` may name conversations
    without turns; they belong to the root, at depth 0, only. Without any conversation the result is empty. Repeated rows
    are repeated turns. Other columns are ignored.
    """
    paths = materialize(_paths(turns), "prefixes")
    ids = paths.where("depth = 1").select("conv_id", "length")
    if conversations is not None:
        named = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint"), F.lit(0).cast("bigint"))
        ids = ids.union(named).groupBy("conv_id").agg(F.max("length").alias("length"))
    screened = materialize(_screen(paths, sketch_bits), "screened-prefixes")
    single = screened.where("NOT shared")
    zero = F.lit(0).cast("bigint")
    columns = [column.split()[0] for column in PATH.split(", ")]
    shared = screened.where("shared").select(*columns).union(
        ids.select("conv_id", zero, zero, zero, F.lit(None).cast("bigint"), F.lit(None).cast("bigint"), zero, "length"))
    nodes = materialize(shared.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("words").alias("words"),
        F.max("length").alias("longest"), F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b")), "prefix-nodes")
    exact = materialize(nodes.join(_subtree_sums(shared, nodes, single), NODE).join(_ends(shared), NODE, "left"), "prefix-sums")
    nobody = F.sha2(F.lit(""), 256)
    one = F.lit(1).cast("bigint")
    alone = single.select(
        *NODE, "conv_id", "parent_a", "parent_b", one.alias("n_convs"), (F.col("depth") < F.col("length")).cast("bigint").alias("children"),
        one.alias("leaves"), zero.alias("saved"),
        F.when(F.col("depth") == F.col("length"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nobody).alias("ends"),
        "parent_shared")
    inner = alone.where("NOT parent_shared").withColumn("parent_conv_id", F.col("conv_id"))
    outer = alone.where("parent_shared").drop("parent_shared").unionByName(
        exact.select(*NODE, "conv_id", "parent_a", "parent_b", "n_convs", "children", "leaves", "saved", "ends"))
    outer = _with_parents(outer, exact, max(1, paths.count() // 1000))
    result = ["conv_id", "depth", "parent_conv_id", "n_convs", F.col("children").alias("n_children"), F.col("leaves").alias("n_leaves"),
              F.col("saved").alias("saved_tokens"), F.coalesce("ends", nobody).alias("ends_sha256")]
    return inner.select(*result).union(outer.select(*result))
