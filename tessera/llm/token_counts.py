"""Token counts under a byte-level BPE vocabulary, without the tokens.

Texts are cut into pre-tokens as the tokenizer does. Pre-tokens that a worker has not met
yet are merged together as one ragged array of symbols: in every pass each of them
applies its pair of lowest rank, at all places at once, until none has a known
pair left. The surviving symbols are its tokens.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_blocks

#: Stretches of text a worker remembers with their counts; beyond it, it starts afresh.
KNOWN_STRETCHES = 1 << 18

#: The split pattern of byte-level BPE vocabularies of this family.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: A space after a visible character always starts a pre-token.
STRETCH = re.compile(r"(?<=\S) ")


def _byte_letters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in printable else next(rest)) for b in range(256)]


class TokenCounter:
    _made: dict[str, "TokenCounter"] = {}

    def __init__(self, definition: str):
        model = json.loads(definition)
        vocabulary, merges = model["model"]["vocab"], model["model"]["merges"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        self.size = np.int64(max(vocabulary.values()) + 1)
        codes = np.array([vocabulary[a] * int(self.size) + vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(codes, kind="stable")
        self.codes, self.ranks = codes[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)[order]
        self.symbols = np.array([vocabulary[c] for c in _byte_letters()], dtype=np.int64)
        special = sorted((t["content"] for t in model["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.first: dict[str, int] = {}
        self.later: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    @classmethod
    def of(cls, definition: str) -> "TokenCounter":
        key = hashlib.sha256(definition.encode()).hexdigest()
        if key not in cls._made:
            cls._made[key] = cls(definition)
        return cls._made[key]

    def surviving(self, pieces: list[bytes]) -> np.ndarray:
        """Number of symbols left of each non-empty byte string after all merges."""
        out = np.zeros(len(pieces), dtype=np.int64)
        symbol = self.symbols[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), [len(p) for p in pieces])
        while len(symbol):
            code = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
            known = (self.codes[at] == code) & (piece[:-1] == piece[1:])
            rank = np.where(known, self.ranks[at], len(self.codes))
            least = np.full(len(pieces), len(self.codes))
            np.minimum.at(least, piece[:-1], rank)
            apply = known & (rank == least[piece[:-1]])
            # Of overlapping places (a a a), every second one from the left applies.
            places = np.flatnonzero(apply)
            starts = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            within = np.arange(len(places)) - np.repeat(starts, np.diff(starts, append=len(places)))
            places = places[within % 2 == 0]
            symbol[places] = self.merged[at[places]]
            keep = np.ones(len(symbol), dtype=bool)
            keep[places + 1] = False
            done = (least == len(self.codes))[piece]
            out += np.bincount(piece[done], minlength=len(pieces))
            keep &= ~done
            symbol, piece = symbol[keep], piece[keep]
        return out

    def _learn(self, known: dict[str, int], stretches: set[str], lead: str) -> None:
        new = stretches.difference(known)
        pieces = [[lead + s] if s.isalpha() else PRE_TOKEN.findall(lead + s) for s in new]
        distinct = list({p for ps in pieces for p in ps}.difference(self.pieces))
        self.pieces.update(zip(distinct, self.surviving([p.encode() for p in distinct]).tolist()))
        known.update((s, sum(map(self.pieces.__getitem__, ps))) for s, ps in zip(new, pieces))

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Special tokens inside a text count as one, as the library has it by default."""
        parts, owner, out = [], [], [0] * len(texts)
        for k, text in enumerate(texts):
            spans = self.special.split(text) if self.special else [text]
            out[k] = len(spans) - 1
            parts += [STRETCH.split(s) for s in spans if s]
            owner += [k] * (len(parts) - len(owner))
        for known in (self.first, self.later, self.pieces):
            if len(known) > KNOWN_STRETCHES:
                known.clear()
        self._learn(self.first, {p[0] for p in parts}, "")
        self._learn(self.later, set().union(*(p[1:] for p in parts)), " ")
        for k, (first, *later) in zip(owner, parts):
            out[k] += self.first[first] + sum(map(self.later.__getitem__, later))
        return out


def _counted(definition: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter.of(definition)
        for batch in batches:
            for first, end, utf8, offsets in text_blocks(batch.column(1)):
                flat = utf8.tobytes()
                counts = counter.count([flat[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(offsets)),
                     pa.array(counts, type=pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row.

    ``tokenizer_file`` is a byte-level BPE definition of the ``tokenizers`` library, read on the driver
    and sent to the tasks. No begin or end token is counted and nothing is
    truncated. A null text is empty and has no tokens. Rows without an id and rows that
    repeat one are counted like any other. Other columns are ignored. An empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_counted(definition), f"doc_id {kind}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
