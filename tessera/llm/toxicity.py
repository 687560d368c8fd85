"""Toxicity of texts from a weighted lexicon that is learned from labelled rows.

Texts are folded first: look-alike letters of other scripts, accents and digits that
stand for letters become plain lower-case letters, so disguised words meet their lexicon
entries. The lexicon holds words and beginnings of words that are far more frequent in toxic texts
than in clean ones. An Aho-Corasick pass finds them in whole texts; places inside exception
phrases don't count, and the sum of weights is divided by the number of words.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.llm.words import text_blocks
from tessera.session import materialize

#: Phrases in which a lexicon word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown", "sore loser rule")

#: Letters of other scripts and signs that look like Latin letters, and digits used for letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ι": "i", "ν": "v", "ρ": "p", "τ": "t", "κ": "k",
    "ı": "i", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
}
#: Signs count as letters only inside a word.
_SIGNS = "@$!"
_SEPARATORS = re.compile(r"[\W_]+")

SHORTEST_WORD, SHORTEST_STEM, LONGEST_STEM = 3, 4, 12
#: Entries that a task counts before it hands them on.
HELD_ENTRIES = 1 << 17
#: Entries below the least weight are left out; the most caps what one word can add.
LEAST_WEIGHT, MOST_WEIGHT = 1.4, 2.5


def folding() -> tuple[str, str]:
    """Characters and what they fold to, for ``translate`` in Spark and in Python."""
    source, target = [], []
    for code in [*range(0xC0, 0x250), *range(0x370, 0x460), *range(0xFF01, 0xFF5F)]:
        plain = unicodedata.normalize("NFKD", chr(code).lower())[0]
        if plain != chr(code) and (plain.isalnum() or code > 0xFF00):
            source.append(chr(code))
            target.append(LOOK_ALIKES.get(plain, plain))
    for sign, letter in LOOK_ALIKES.items():
        for form in {sign, sign.upper()}:
            if len(form) == 1 and form not in source and sign not in _SIGNS:
                source.append(form)
                target.append(letter)
    return "".join(source), "".join(target)


_FROM, _TO = folding()
_TABLE = str.maketrans(_FROM, _TO)
_WORD_SIGNS = {s: LOOK_ALIKES[s] for s in _SIGNS}


def fold(text: str) -> str:
    """Lower-case a text and replace disguises by plain letters; its length stays the same or shrinks."""
    text = text.lower().translate(_TABLE)
    for sign, letter in _WORD_SIGNS.items():
        if sign in text:
            parts = text.split(sign)
            out = [parts[0]]
            for part in parts[1:]:
                inside = out[-1][-1:].isalpha() and part[:1].isalpha()
                out += [letter if inside else sign, part]
            text = "".join(out)
    return text


def _words(text: str) -> list[str]:
    return _SEPARATORS.sub(" ", fold(text)).split()


def _entries(word: str) -> list[str]:
    """A word as lexicon entries: itself and its beginnings, which are marked by an asterisk."""
    if len(word) < SHORTEST_WORD:
        return []
    return [word, *(word[:k] + "*" for k in range(SHORTEST_STEM, min(len(word), LONGEST_STEM) + 1))]


def _counted(counts: dict[str, list[int]]) -> pa.RecordBatch:
    columns = zip(*counts.values()) if counts else [()] * 4
    return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), *(pa.array(c, pa.int64()) for c in columns)],
                                      names=["entry", "clean", "toxic", "clean_texts", "toxic_texts"])


def _labelled_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words that fit an entry, and texts that hold some, by label; the empty entry counts all words.

    Each text's distinct words count, so that a word repeated over and over in one text doesn't stand out.
    """
    counts: dict[str, list[int]] = {}
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1)):
            words, toxic = set(_words(text.as_py() or "")), bool(toxic.as_py())
            held = Counter(entry for word in words for entry in _entries(word))
            held[""] = len(words)
            for entry, times in held.items():
                row = counts.setdefault(entry, [0, 0, 0, 0])
                row[toxic] += times
                row[2 + toxic] += 1
            if len(counts) > HELD_ENTRIES:
                yield _counted(counts)
                counts = {}
    yield _counted(counts)


def learn_lexicon(docs: DataFrame, labels: DataFrame, training_rows: int = 50_000) -> dict[str, float]:
    """Words and word beginnings (``idiot``, ``moron*``) with weights, from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    About ``training_rows`` labelled ids are used at most, chosen by a hash, so their labels are small enough to be sent to the
    texts. An id with several labels is toxic if one says so; null labels and ids are left out. An entry's weight is the
    logarithm of how much more frequent it is in toxic texts, less two standard errors, so that
    chance finds weigh little. Of entries that contain each other the one with most evidence stays.
    All entries above the least weight are kept; the bound on training rows bounds their number, too.
    """
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = labels.count()
    if total > training_rows:
        share = int(1_000_000 * training_rows / total)
        labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    labelled = docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
    counts = labelled.select("text", "toxic").mapInArrow(
        _labelled_entries, "entry string, clean long, toxic long, clean_texts long, toxic_texts long").groupBy("entry").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic", "clean_texts", "toxic_texts")))
    counts = materialize(counts.where("toxic_texts > 2 OR entry = ''"), "lexicon-counts")
    words = counts.where("entry = ''").first()
    if not words or not words["clean"] or not words["toxic"]:
        return {}
    weight = (F.log((F.col("toxic") / words["toxic"]) / ((F.col("clean") + 0.5) / words["clean"]))
              - 2 * F.sqrt(1 / F.col("toxic_texts") + 1 / (F.col("clean_texts") + 1)))
    found = (counts.where("entry <> ''").select("entry", weight.alias("weight"), (F.col("toxic_texts") * weight).alias("evidence"))
             .where(F.col("weight") >= LEAST_WEIGHT)
             .orderBy(F.desc("evidence"), F.col("entry").endswith("*"), F.desc(F.length("entry")), "entry").collect())
    lexicon: dict[str, float] = {}
    beginnings: set[str] = set()
    for entry, weight, _ in found:
        stem = entry.rstrip("*")
        if stem not in beginnings and not any(stem[:k] + "*" in lexicon for k in range(SHORTEST_STEM, len(stem) + 1)):
            lexicon[entry] = min(weight, MOST_WEIGHT)
            beginnings.update(stem[:k] for k in range(1, len(stem) + 1))
    return lexicon


class ToxicityScorer:
    """Scores texts between 0 and 1."""

    #: The weight per word at which the score is one half, and how fast it rises there.
    MIDDLE, SLOPE = 0.019, 5.0
    #: Words added to each text's length, so that one word doesn't decide alone in a very short text.
    EXTRA_WORDS = 20

    def __init__(self, lexicon: dict[str, float], exceptions: tuple[str, ...]):
        self.words = ahocorasick.Automaton()
        for entry, weight in lexicon.items():
            form = f" {entry[:-1]}" if entry.endswith("*") else f" {entry} "
            self.words.add_word(form, (len(form), weight))
        for phrase in exceptions:
            form = f" {' '.join(_words(phrase))} "
            self.words.add_word(form, (len(form), None))
        if len(self.words):
            self.words.make_automaton()

    def score(self, text: str) -> float:
        words = _words(text)
        joined = f" {' '.join(words)} "
        found, harmless = [], set()
        for end, (size, weight) in self.words.iter(joined) if len(self.words) else ():
            start = end + 1 - size
            if weight is None:
                harmless.update(range(start, end))
            else:
                found.append((start, weight))
        level = sum(weight for start, weight in found if start not in harmless) / (len(words) + self.EXTRA_WORDS)
        return 1 / (1 + (self.MIDDLE / level) ** self.SLOPE) if level > 0 else 0.0


def _scores(lexicon: dict[str, float], exceptions: tuple[str, ...], text_at: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = ToxicityScorer(lexicon, exceptions)
        for batch in batches:
            for first, end, utf8, offsets in text_blocks(batch.column(text_at)):
                flat = utf8.tobytes()
                scores = [scorer.score(flat[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:])]
                rows = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(scores, pa.float64())],
                                                 names=[str(k) for k in range(len(rows.columns) + 1)])
    return run


def score_toxicity(docs: DataFrame, lexicon: dict[str, float], text_col: str = "text",
                   score_col: str = "score", exceptions: tuple[str, ...] = EXCEPTIONS) -> DataFrame:
    """Add ``score_col``, 0 to 1, to every row; higher means likelier toxic.

    Only the text decides. Null and empty texts score 0. All rows and columns stay,
    repeated ones too; a column that bears the score's name is replaced. An empty lexicon scores
    every text 0.
    """
    docs = docs.drop(score_col)
    names = docs.columns
    plain = docs.toDF(*(str(k) for k in range(len(names))))
    schema = StructType([*plain.schema.fields, StructField(str(len(names)), DoubleType())])
    return plain.mapInArrow(_scores(lexicon, exceptions, names.index(text_col)), schema).toDF(*names, score_col)
