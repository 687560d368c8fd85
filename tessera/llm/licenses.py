"""Licence statements in texts: tags, notice phrases and what they permit.

One Aho-Corasick pass per text finds all notice phrases as runs of whole words, and the
identifier tag. The expression after a tag is read with a shunting-yard parser
and evaluated to how freely the text may be reused: ``AND`` takes the stricter side, ``OR``
the freer one, ``WITH`` adds an exception that eases the licence before it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import text_blocks

#: Phrases that are counted as places, with their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Further notices that only add labels.
NOTICES = {
    "apache license version 2 0": "apache-2.0",
    "mit license": "mit",
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "creative commons attribution": "cc-by",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "public domain": "public-domain",
    "cc0": "cc0",
}

#: How freely a text may be reused, by the start of a licence's label: 1 is free, 0 is not at all.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by-nc": 0.2,
    "cc-by-nd": 0.2, "cc-by-sa": 0.6, "cc-by": 0.8, "mpl": 0.6, "lgpl": 0.5, "gpl": 0.4, "agpl": 0.3, "reserved": 0.0,
}
UNKNOWN = 0.5
#: What an exception adds to the freedom of its licence.
EXCEPTION = 0.1

TAG = b"spdx-license-identifier:"
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_EXPRESSION_END = re.compile(rb"[\r\n]|\*/|-->")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() or b >= 128 else 32 for b in range(256))


def freedom(label: str) -> float:
    known = [start for start in FREEDOM if label.startswith(start)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences named by an expression and the freedom it grants; None if it is malformed."""
    output: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = output.pop(), output.pop()
        if operator == "with":
            output.append((left[0], min(1.0, left[1] + EXCEPTION)))
        else:
            output.append((left[0] | right[0], (min if operator == "and" else max)(left[1], right[1])))

    operand_next = True
    for symbol in _SYMBOL.findall(expression):
        word = symbol.lower()
        if (word == "(" or word not in _PRECEDENCE and word != ")") != operand_next:
            return None
        if word == "(":
            waiting.append(word)
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif word in _PRECEDENCE:
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        else:
            output.append(({word}, freedom(word)))
            operand_next = False
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply(waiting.pop())
    return output[0]


def _tagged(text: bytes) -> Iterator[tuple[set[str], float]]:
    """Evaluate the longest well-formed start of what follows each tag, up to the next tag or the end of its line."""
    lowered = text.lower()
    following = lowered.find(TAG)
    while following >= 0:
        start = following + len(TAG)
        following = lowered.find(TAG, start)
        stop = following if following >= 0 else len(text)
        end = _EXPRESSION_END.search(text, start, stop)
        line = text[start:end.start() if end else stop].decode("utf-8", "replace")
        symbols = re.match(r"(?:\s*(?:[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*))*", line)[0]
        ends = [m.end() for m in _SYMBOL.finditer(symbols)]
        best = evaluate(symbols)
        if best is None:  # prose after the expression
            words = re.match(r"\s*\(?\s*[A-Za-z0-9][A-Za-z0-9.+:-]*(?:[\s()]+(?:(?i:and|or|with)[\s()]+)"
                             r"[A-Za-z0-9][A-Za-z0-9.+:-]*)*[\s)]*", symbols) if ends else None
            best = evaluate(words[0]) if words else None
        if best:
            yield best


class Scanner:
    def __init__(self, base: dict[str, str], notices: dict[str, str]):
        self.automaton = ahocorasick.Automaton()
        for phrase in {**notices, **base}:
            self.automaton.add_word(f" {phrase} ", (len(phrase) + 1, base.get(phrase), notices.get(phrase)))
        self.automaton.add_word(" " + " ".join(re.findall(r"\w+", TAG.decode())) + " ", (0, None, None))
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[int, int, int | None, int | None, str, str, float]:
        words = text.translate(_TO_WORDS).split()
        # Latin-1 keeps one character per byte; the phrases are ASCII.
        joined = f" {b' '.join(words).decode('latin-1')} "
        starts, base, found, scores, tagged = [], set(), set(), [], False
        for end, (back, base_label, label) in self.automaton.iter(joined):
            tagged |= not back
            if base_label:
                starts.append(end - back)
                base.add(base_label)
            found |= {x for x in (base_label, label) if x}
        for licences, score in _tagged(text) if tagged else ():
            found |= licences
            scores.append(score)
        first = joined.count(" ", 0, min(starts)) if starts else None
        last = joined.count(" ", 0, max(starts)) if starts else None
        # Notices that narrow a wider one replace it in the score: cc-by-nc stands for cc-by.
        narrow = {x for x in found if not any(y != x and y.startswith(x + "-") for y in found)}
        scores += [freedom(x) for x in narrow] if not scores else []
        return (len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(found)),
                min(scores, default=UNKNOWN))


def _scanned(base: dict[str, str], notices: dict[str, str]):
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(base, notices)
        for batch in batches:
            for first, end, utf8, offsets in text_blocks(batch.column(1)):
                flat = utf8.tobytes()
                rows = [scanner.scan(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first),
                     *(pa.array(values, type=kind) for values, kind in zip(zip(*rows), kinds))],
                    names=["doc_id", *columns])
    return run


def scan_licenses(docs: DataFrame, base: dict[str, str] | None = None, notices: dict[str, str] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence statements of every text.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased. Returns ``doc_id``,
    ``n_words``; ``n_base``, the number of places where a base phrase stands;
    ``first_word`` and ``last_word``, where the first and the last of them start (null without any);
    ``base_labels`` and ``labels``, sorted and joined by commas, the latter with
    those of notices and tags; and ``score``, how freely the text may be reused: the
    strictest statement counts, tags before notices, and 0.5 stands for no statement.
    Phrases are given in lower case, their words joined by single spaces. A null text is
    empty. Rows without an id and repeated rows are scanned like others; further columns are
    ignored. An empty table gives an empty result.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        _scanned(BASE_PHRASES if base is None else base, NOTICES if notices is None else notices),
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double")
