"""Benchmark passages: against a comparison of every window with every item, and the recall of the index."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tessera.llm import decontamination
from tessera.llm.decontamination import RADIUS, drop_leaks, find_leaks, fingerprints
from tessera.llm.words import SHINGLE_WORDS


def _shingles(text):
    words = re.findall(r"[0-9a-z\u0080-\U0010FFFF]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [tuple(words[k:k + SHINGLE_WORDS]) for k in range(len(words) - SHINGLE_WORDS + 1)]


def _by_hand(texts, items, least):
    """Compare all windows with all items."""
    bags = {k: Counter(_shingles(text)) for k, text in items.items() if _shingles(text)}
    frequency = Counter(s for bag in bags.values() for s in bag)
    weight = {s: math.log1p(len(bags) / n) for s, n in frequency.items()}
    found = {}
    for doc_id, text in texts.items():
        shingles = _shingles(text)
        for item_id, bag in bags.items():
            size = min(bag.total(), len(shingles))
            for start in range(len(shingles) - size + 1) if size else []:
                window = Counter(shingles[start:start + size])
                if not window & bag:
                    continue
                price = {s: weight[s] if s in bag else math.log1p(len(bags)) for s in window | bag}
                similarity = (sum(price[s] * n for s, n in (window & bag).items())
                              / sum(price[s] * n for s, n in (window | bag).items()))
                if similarity >= least and similarity > found.get((doc_id, item_id), (0, 0))[1] + 1e-12:
                    found[doc_id, item_id] = (start, similarity)
    return found


@pytest.fixture(scope="module")
def made_up(words):
    """Made-up items, some with a shared opening, and texts that hold them whole, altered, cut or not at all."""
    rng = random.Random(17)
    opening = " ".join(rng.choices(words, k=9))
    items = {k: (f"{opening} " if k % 3 == 0 else "") + " ".join(rng.choices(words, k=rng.randint(5, 60))) for k in range(40)}
    items |= {40: "too short", 41: None, 42: "", 43: "again " * 30}
    texts = {100: None, 101: "", 102: "again " * 500, 103: opening}
    for k in range(100):
        own = (items[k % 40] + " " + items[(k * 7) % 40] if k % 4 == 3 else items[k % 40]).split()
        for _ in range(k % 5 // 2):
            own[rng.randrange(len(own))] = rng.choice(words)
        before, after = (" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(2))
        texts[200 + k] = f"{before} {' '.join(own[k % 7 // 6:])} {after}"
    return texts, items


def test_same_as_comparing_everything(spark, made_up, monkeypatch):
    texts, items = made_up
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = _by_hand(texts, items, 0.8)
    assert len(expected) > 60
    for group, order in ((4_000, 1), (7, -1)):  # in one group, and in reversed order in many
        monkeypatch.setattr(decontamination, "PASS_ITEMS", group)
        benchmark = spark.createDataFrame(list(items.items())[::order] + [(3, items[3])], "item_id long, text string")
        found = {(r.doc_id, r.item_id): (r.first_word, r.similarity) for r in find_leaks(docs, benchmark).collect()}
        assert found.keys() == expected.keys()
        assert all(found[k] == pytest.approx(expected[k]) for k in expected)
        clean = {r.doc_id for r in drop_leaks(docs, benchmark).collect()}
        assert clean == texts.keys() - {doc_id for doc_id, _ in expected}


def test_recall_of_the_radius():
    """Passages altered down to a similarity just above 0.8 stay within the radius; other texts hardly ever do."""
    rng = np.random.default_rng(5)
    near = far = 0
    for _ in range(2_000):
        size = int(rng.integers(20, 200))
        item = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        altered = item.copy()
        altered[:size // 9] = rng.integers(0, 1 << 63, size // 9, dtype=np.uint64)
        other = rng.integers(0, 1 << 63, size, dtype=np.uint64)
        one, two, three = (fingerprints(x, np.zeros(1, dtype=np.int64), size)[0] for x in (item, altered, other))
        near += np.bitwise_count(one ^ two).sum() <= RADIUS
        far += np.bitwise_count(one ^ three).sum() <= RADIUS
    assert near >= 0.995 * 2_000 and far == 0


def test_no_documents(spark, no_docs):
    benchmark = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert find_leaks(no_docs, benchmark).count() == 0 and drop_leaks(no_docs, benchmark).count() == 0
    assert drop_leaks(no_docs, benchmark.where("false")).columns == no_docs.columns
