"""Vectorised word and shingle hashing over Arrow string columns.

Texts are handled as one flat UTF-8 buffer per block, so a task runs a few numpy
passes per block instead of a Python loop per word. Blocks hold whole texts and
about ``BLOCK_BYTES`` of them, which bounds a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SHINGLE_WORDS = 5

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_class(separators: bytes) -> np.ndarray:
    """A 256-entry table that is True for bytes belonging to words."""
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


#: Words end at ASCII white space only.
SPACED = byte_class(b" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, digits and all non-ASCII characters.
ALPHANUMERIC = byte_class(bytes(b for b in range(128) if not chr(b).isalnum()))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks ``(first_row, end_row, utf8, offsets)``.

    ``offsets`` has one entry more than the block has rows; a null text is empty.
    Memory that earlier batches used goes back to the system first, as a task's worker lives on in later stages.
    """
    pa.default_memory_pool().release_unused()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, raw_offsets, data = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, end, flat[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def _powers(n: int) -> np.ndarray:
    """The first ``n`` powers of the hash base."""
    out = np.full(n, _ODD, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def word_hashes(utf8: np.ndarray, offsets: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of a block, with A-Z lower-cased.

    Returns the hashes in text order and, per text, the offsets of its words.
    """
    n = len(utf8)
    if not n:
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    inside = classes[utf8]
    before = np.empty(n, dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    before[offsets[:-1][offsets[:-1] < n]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    sizes = np.diff(starts, append=n)
    place = np.arange(starts[0], n, dtype=np.int32)
    place -= np.repeat(starts.astype(np.int32), sizes)
    lowered = utf8[starts[0]:] + np.where((utf8[starts[0]:] >= 65) & (utf8[starts[0]:] <= 90), np.uint8(32), np.uint8(0))
    terms = _powers(int(sizes.max()))[place]
    terms *= lowered.astype(np.uint64) + np.uint64(1)
    terms[~inside[starts[0]:]] = 0
    hashes = mix(np.add.reduceat(terms, starts - starts[0]))
    return hashes, np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of five words of each text, repeats included.

    A text with one to four words gives one shingle, its whole sequence; a text
    without words gives none. Returns hashes and, per text, their offsets.
    """
    counts = np.diff(bounds)
    sizes = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate([[0], np.cumsum(sizes)])
    out = np.empty(out_bounds[-1], dtype=np.uint64)
    if len(words) >= SHINGLE_WORDS:
        m = len(words) - SHINGLE_WORDS + 1
        runs = words[:m].copy()
        for k in range(1, SHINGLE_WORDS):
            runs *= _STEP
            runs += words[k:k + m]
        text_of = np.repeat(np.arange(len(counts)), counts)
        whole = text_of[:m] == text_of[SHINGLE_WORDS - 1:]
        long_text = np.repeat(counts >= SHINGLE_WORDS, sizes)
        out[long_text] = runs[whole]
    for text in np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS)):
        value = np.uint64(counts[text])
        with np.errstate(over="ignore"):
            for word in words[bounds[text]:bounds[text + 1]]:
                value = value * _STEP + word
        out[out_bounds[text]] = value
    return mix(out), out_bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort each text's values and drop repeats."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.fromiter((len(p) for p in parts), dtype=np.int64, count=len(parts))
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)])
