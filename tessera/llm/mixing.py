"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled, strung together and cut into blocks of equal
numbers of words. A schedule of slots decides which source comes next: slot ``i`` is
mapped to the point ``i * golden ratio`` modulo 1, and the point falls into one source's part of
the cumulative weights. The k-th slot of a source takes its k-th block; when a source is
used up, it starts over. Sources are thus evenly interleaved at every stretch of the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize

BLOCK_WORDS = 1024
#: A source is taken this many times at most.
MAX_REPEATS = 3
#: Slots and documents that are ranked together; ranks go on from the totals of earlier chunks.
CHUNK = 1 << 13
#: Cells of the unit interval through which points find their source.
CELLS = 4096
#: The golden ratio's fraction in units of 2**-31. Products stay within 64 bits.
GOLDEN = 1327217885


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target`` from ``sizes(source, size)``.

    In code-point order, null last, the sources weigh 1, 2, 3 and so on, repeating. They share the size of
    the whole corpus by weight; a source stops at ``MAX_REPEATS`` times its size, and the excess goes to the
    others by weight. The level that spends everything is the largest that any set of stopped sources implies.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = sources.withColumn("weight", (number - 1) % 3 + 1).withColumn("cap", MAX_REPEATS * F.col("source_size"))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    steps = weighed.select("*", F.sum("source_size").over(everything).alias("all_size"),
                           F.sum("weight").over(everything).alias("all_weight"),
                           F.coalesce(F.sum("cap").over(by_cap), F.lit(0)).alias("stopped"),
                           F.coalesce(F.sum("weight").over(by_cap), F.lit(0)).alias("stopped_weight"))
    level = F.max((F.col("all_size") - F.col("stopped")) / (F.col("all_weight") - F.col("stopped_weight"))).over(everything)
    return steps.withColumn("level", level).select(
        "source", "source_size", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")).alias("target"))


def _running(df: DataFrame, by: list[str], chunk: str, order: list[str], value: Column, out: str) -> DataFrame:
    """Add the sum of ``value`` over all earlier rows of ``by``, in the order ``chunk, *order``.

    Only a chunk's rows are sorted together; earlier chunks enter by their totals.
    """
    keys = [*by, chunk]
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*by).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(totals, keys)
            .withColumn(out, F.col("_base") + F.col("_inside")).drop("_base", "_inside"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan a mix. Returns ``(documents, plan)``.

    ``documents`` has one row per document: ``doc_id, size, source_size, target, row``. ``plan`` has one row
    for each piece of a document in a slot: ``slot, row, doc_id, first_word, words``. Ordered by slot
    it is the mix. The words taken from a source are its rounded target, and no part of a document is taken more than
    ``MAX_REPEATS`` times. The order is fixed by hashes of ids, so reruns agree. Null texts have no words
    and are never taken. Rows that repeat an id are separate documents, told apart by ``row``. A null source is a source of its own.
    Other columns are ignored. An empty table gives empty results.
    """
    sized = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    sized = materialize(sized.select("*", F.xxhash64("doc_id").alias("shuffle")), "sizes")
    targets = materialize(source_targets(sized).withColumn("sid", F.xxhash64(
        F.col("source").isNull(), F.col("source"))), "targets")
    count = sized.count()
    chunks = F.lit(count // CHUNK + 1)
    placed = (sized.withColumn("sid", F.xxhash64(F.col("source").isNull(), F.col("source")))
              .withColumn("chunk", F.pmod("shuffle", chunks)))
    order = ["shuffle", "doc_id", "size"]
    # Copies of one row are told apart by their place among equals.
    placed = placed.withColumn("copy", F.row_number().over(Window.partitionBy("sid", "chunk").orderBy(*order)))
    placed = _running(placed, ["sid"], "chunk", ["copy"], F.col("size"), "start")
    placed = placed.join(targets.select("sid", "source_size", "target"), "sid")
    documents = materialize(placed.select(
        "doc_id", "size", "source_size", "target", "sid", "start",
        F.xxhash64("sid", "chunk", "copy").alias("row")), "mix-documents")

    # Blocks that a source gives: whole passes, then the start of one more.
    quota = F.round("target").cast("long")
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    needs = targets.where("source_size > 0").select(
        "sid", "source_size", quota.alias("quota"), blocks.alias("blocks"),
        (F.floor(quota / F.col("source_size")) * blocks
         + F.ceil((quota % F.col("source_size")) / BLOCK_WORDS)).alias("slots")).where("slots > 0")
    total = needs.agg(F.sum("slots")).first()[0] or 0
    share = F.sum("slots").over(Window.orderBy("sid")) / F.lit(max(total, 1))
    parts = needs.select("sid", (share - F.col("slots") / F.lit(max(total, 1))).alias("low"), share.alias("high"))
    cells = parts.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("low") * CELLS), F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1).cast("long")))))
    point = F.pmod(F.col("id") % (1 << 31) * GOLDEN, F.lit(1 << 31)) / F.lit(float(1 << 31))
    points = docs.sparkSession.range(total).select(F.col("id").alias("slot"), point.alias("point"))
    drawn = (points.withColumn("cell", F.floor(F.col("point") * CELLS)).join(cells, "cell")
             .where("point >= low AND point < high").select("sid", "slot", F.floor(F.col("slot") / CHUNK).alias("chunk")))
    ranked = _running(drawn, ["sid"], "chunk", ["slot"], F.lit(1), "rank").select("sid", "rank", "slot")
    # Every source needs ranks 0, 1, ... below its slots: a range over all slots is cut into one stretch per source.
    stretches = needs.withColumn("first", F.sum("slots").over(Window.orderBy("sid")) - F.col("slots"))
    width = total // CELLS + 1
    stretches = stretches.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col("first") / width), F.floor((F.col("first") + F.col("slots") - 1) / width))))
    ranks = docs.sparkSession.range(total).withColumn("cell", F.floor(F.col("id") / width))
    wanted = (ranks.join(stretches, "cell").where("id >= first AND id < first + slots")
              .withColumn("rank", F.col("id") - F.col("first")).drop("id", "cell", "first"))
    # A source that was drawn a little too seldom gives its last blocks at the end of the mix.
    slots = wanted.join(ranked, ["sid", "rank"], "left").select(
        "sid", F.coalesce("slot", F.lit(total) + F.col("rank")).alias("slot"),
        (F.col("rank") % F.col("blocks")).alias("block"),
        # Words of the source taken before this slot, and so what is left of its quota.
        (F.col("quota") - F.floor(F.col("rank") / F.col("blocks")) * F.col("source_size")
         - F.col("rank") % F.col("blocks") * BLOCK_WORDS).alias("left"))
    pieces = documents.where("size > 0").withColumn("block", F.explode(F.sequence(
        F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS))))
    block_start = F.col("block") * BLOCK_WORDS
    first = F.greatest("start", block_start)
    end = F.least(F.col("start") + F.col("size"), block_start + F.least(F.lit(BLOCK_WORDS).cast("long"), F.col("left")))
    plan = pieces.join(slots, ["sid", "block"]).select(
        "slot", "row", "doc_id", (first - F.col("start")).alias("first_word"), (end - first).alias("words")).where("words > 0")
    return documents.select("doc_id", "size", "source_size", "target", "row"), plan


def words_taken(docs: DataFrame, plan_dir: str | None = None, **columns: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row: the words the mix takes of it, repeats counted.

    With ``plan_dir`` the plan of the mix is written there as Parquet.
    """
    documents, plan = mix_sources(docs, **columns)
    if plan_dir:
        plan.write.parquet(plan_dir)
        plan = docs.sparkSession.read.parquet(plan_dir)
    taken = plan.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))


def apply_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
              plan_dir: str | None = None) -> DataFrame:
    """The mix as whole documents: each row as often as the mix takes its text, rounded.

    All columns stay. Documents without words cost nothing and stay once. Rows that repeat an id share the
    number of times their id's texts are taken on average. The order of the mix is in the plan, which is
    written to ``plan_dir`` if given: read by slot, it tells which words of which document come next.
    """
    names = docs.columns
    rows = docs.toDF(*(str(k) for k in range(len(names))))
    taken = words_taken(docs, plan_dir, id_col=id_col, text_col=text_col, source_col=source_col)
    times = taken.groupBy("doc_id").agg(F.when(F.sum("size") == 0, 1).otherwise(
        F.round(F.sum("taken") / F.sum("size"))).cast("int").alias("times")).where("times > 0")
    repeated = rows.join(times, F.col(str(names.index(id_col))).eqNullSafe(F.col("doc_id"))).withColumn(
        "time", F.explode(F.sequence(F.lit(1), F.col("times"))))
    return repeated.select(*rows.columns).toDF(*names)
