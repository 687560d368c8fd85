"""Tokenised corpora in ORC files.

``write_tokens`` encodes texts and writes one row per document in ascending id
order. ORC stores the ids with integer run-length encoding, keeps minima and maxima per
stripe and row group, and gets a Bloom filter on the document ids. Readers can therefore
process stripes in parallel, and ``read_documents`` skips all stripes and row
groups that cannot hold a wanted document.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from array import array
from collections.abc import Iterator
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.words import text_blocks

#: Words a worker remembers with their ids; beyond it, it starts afresh.
KNOWN_WORDS = 3 << 18
#: Marks that may close a word. Not "'", which starts endings like 's, nor brackets that special tokens use.
CLOSING = b"!\"#$%&()*+,-./:;=?@[\\]^_`{|}~"
SCHEMA = "doc_id long, part int, offset long, n_tokens long, ids array<int>"
ORC_OPTIONS = {"orc.bloom.filter.columns": "doc_id", "orc.bloom.filter.fpp": "0.01", "orc.create.index": "true",
               "orc.row.index.stride": "1000", "orc.stripe.size": str(16 << 20)}


def _stem(word: bytes) -> bytes:
    """The word without closing punctuation, if a letter comes before that.

    It must still be one in normal form and lower case, where some letters become a letter and a mark.
    """
    stem = word.rstrip(CLOSING)
    letter = stem[-1:].isalpha() or (stem and normalize("NFC", stem.decode()[-1]).lower()[-1].isalpha())
    return stem if letter else word


class Encoder:
    """Encodes texts with a tokenizer of the ``tokenizers`` library.

    Where the tokenizer treats white space, and the step from a letter to closing
    punctuation, as mere boundaries, each distinct word is encoded once per worker and
    texts are put together from the results. Other tokenizers get whole texts.
    """

    _made: dict[str, "Encoder"] = {}

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words: dict[bytes, bytes] = {}
        # Ids that end a piece, where the vocabulary tells; null where it doesn't.
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith(suffix)
                              for i in range(self.tokenizer.get_vocab_size())]) if suffix else None
        probes = ["ab cd", "Ab\ncd", "a  b\t c1", " ab. 'S x ", "é\r\n̈ b"]
        self.by_word = all(self._ids([p])[0] == b"".join(self._ids(p.split())) for p in probes) and all(
            self._ids(["ab" + mark])[0] == b"".join(self._ids(["ab", mark])) for mark in CLOSING.decode())

    @classmethod
    def of(cls, definition: str) -> "Encoder":
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls._made:
            cls._made[key] = cls(definition)
        return cls._made[key]

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        """Add the ids of ``words``; the parts before closing punctuation are encoded once."""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        stems = {w: stem for w in words if w[-1] in CLOSING and len(stem := _stem(w)) < len(w)}
        parts = {p for w, stem in stems.items() for p in (stem, w[len(stem):])}
        missing = [*(words - stems.keys()), *(p for p in parts - words if p not in self.words)]
        for start in range(0, len(missing), 4096):
            part = missing[start:start + 4096]
            self.words.update(zip(part, self._pieces([w.decode() for w in part])))
        self.words.update({w: self.words[stem] + self.words[w[len(stem):]] for w, stem in stems.items()})

    def _pieces(self, words: list[str]) -> list[bytes]:
        """Ids of each word. Words that make one piece each are encoded as one text, which is cut after each piece."""
        letters = [w for w in words if w.isalpha()] if self.ends is not None else []
        ids = np.frombuffer(self._ids([" ".join(letters)])[0], dtype=np.uint32)
        cuts = (np.flatnonzero(self.ends[ids]) + 1).tolist() if letters else []
        if not letters or len(cuts) != len(letters):
            return self._ids(words)
        flat = ids.tobytes()
        known = dict(zip(letters, (flat[4 * a:4 * b] for a, b in zip([0, *cuts], cuts))))
        others = [w for w in words if w not in known]
        known.update(zip(others, self._ids(others)))
        return [known[w] for w in words]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Ids of each UTF-8 text as little-endian 32-bit integers."""
        if not self.by_word:
            return [self._ids([t.decode()])[0] for t in texts]
        split = [t.split() for t in texts]
        found = [list(map(self.words.get, words)) for words in split]
        new = {w for words, ids in zip(split, found) if None in ids for w, i in zip(words, ids) if i is None}
        if new:
            self._learn(new)
            for k, ids in enumerate(found):
                if None in ids:
                    found[k] = [self.words[w] if i is None else i for w, i in zip(split[k], ids)]
        return list(map(b"".join, found))


def _encoded(definition: str, end_id: int):
    end = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = Encoder.of(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, stop, utf8, offsets in text_blocks(batch.column(1)):
                flat = utf8.tobytes()
                ids = [x + end for x in encoder.encode([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])])]
                bounds = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, stop - first),
                    pa.array(np.full(stop - first, part, dtype=np.int32)), pa.array(written + bounds[:-1]),
                    pa.array(np.diff(bounds)),
                    pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                             pa.array(np.frombuffer(b"".join(ids), dtype=np.int32))),
                ], names=["doc_id", "part", "offset", "n_tokens", "ids"])
                written += int(bounds[-1])
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids under ``path`` in ascending id order.

    ``tokenizer_file`` is read on the driver and sent to the tasks. A null text is
    empty and has the end id only. Rows without an id come first; rows that repeat an
    id are all written, in the order of their texts. Other columns are ignored. An
    existing path is an error.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    tie = F.xxhash64("text")
    (rows.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie, "text")
     .mapInArrow(_encoded(definition, end_id), SCHEMA).write.options(**ORC_OPTIONS).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows: id, part and offset (the place in the corpus), number of tokens and ids."""
    return spark.read.schema(SCHEMA).orc(path)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The stored rows of some documents; other stripes and row groups are skipped by their metadata."""
    return read_tokens(spark, path).where(F.col("doc_id").isin(doc_ids))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column(4)
        values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
        sums = [zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(k) for k in range(3)), pa.array(np.diff(bounds).astype(np.int64)),
             pa.array(sums, type=pa.int64())], names=["doc_id", "part", "offset", "n_tokens", "ids_crc32"])


def token_catalogue(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it. It is the offset within the
    document's part plus the sizes of the parts before, one number for each part.
    """
    stored = read_tokens(spark, path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return (stored.mapInArrow(_checksums, "doc_id long, part int, offset long, n_tokens long, ids_crc32 long")
            .join(parts, "part").select("doc_id", (F.col("base") + F.col("offset")).alias("start"),
                                        "n_tokens", "ids_crc32"))
