import hashlib
import itertools
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import remove_near_copies
from tessera.llm.components import connected_components
from tessera.llm.exact_dedup import exact_duplicates, perfect_hash, slots
from tessera.llm.near_dedup import drop_near_duplicates, least_matches, near_duplicates


def shingles(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return frozenset([tuple(w)] if 0 < len(w) < 5 else [tuple(w[k:k + 5]) for k in range(len(w) - 4)])


def components(nodes, links):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_match_all_pairs(odd_docs, percent):
    rows = [r for r in odd_docs.collect() if r.doc_id is not None]
    sets = {r.doc_id: shingles(r.text) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    expected = components(sets, links)
    assert len(set(expected.values())) < len(expected)
    found = near_duplicates(odd_docs, min_similarity=percent / 100).collect()
    assert len(found) == odd_docs.count()
    for r in found:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), expected[r.doc_id])
            assert r.kept == (r.doc_id == r.component_id)


def test_drop_near_duplicates_keeps_columns_and_one_of_repeated_rows(odd_docs):
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    wanted = {r.doc_id for r in near_duplicates(odd_docs).where("kept").collect()}
    assert set(ids) == wanted and ids.count(5) == 1 and ids.count(None) == 2


def test_corpus_keeps_one_of_two_texts_at_082(spark):
    words = [f"w{k}" for k in range(104)]
    texts = [" ".join(words), " ".join(words[:94] + [f"x{k}" for k in range(10)]), " ".join(f"y{k}" for k in range(104))]
    a, b = map(shingles, texts[:2])
    assert round(len(a & b) / len(a | b), 2) == 0.82
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in remove_near_copies(spark, docs, "").collect()} == {0, 2}


def test_chains_form_one_component(spark):
    n = 300
    links = spark.range(n - 1).select((F.col("id") * 7919 % 10007).alias("a"), ((F.col("id") + 1) * 7919 % 10007).alias("b"))
    found = connected_components(links).collect()
    assert len(found) == n and {r.component for r in found} == {0}


def test_bounds_never_drop_what_is_likely():
    assert least_matches(0.85, 1e-6)[-1] < 0.85 * 192
    assert least_matches(0.85, 1e-3)[-1] > least_matches(0.85, 1e-9)[-1]


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.frombuffer(b"".join(hashlib.sha256(str(k).encode()).digest() for k in range(5000)), np.uint64).reshape(-1, 4)
    levels, order = perfect_hash(digests)
    found = slots(levels, digests)
    assert sorted(found) == list(range(5000)) and (order[found] == np.arange(5000)).all()
    assert perfect_hash(digests[:0])[0] == []


def test_exact_duplicates(odd_docs):
    groups = defaultdict(list)
    rows = odd_docs.collect()
    for r in rows:
        groups[hashlib.sha256((r.text or "").encode()).hexdigest()].append(r.doc_id)
    found = exact_duplicates(odd_docs).collect()
    assert len(found) == len(rows)
    for r in found:
        ids = groups[r.text_sha256]
        winner = max((i for i in ids if i is not None), default=None)
        assert r.doc_id in ids
        assert (r.keep_id, r.group_size, r.kept) == (winner, len(ids), r.doc_id == winner)


@pytest.mark.parametrize("job", [near_duplicates, exact_duplicates, drop_near_duplicates])
def test_empty_table(no_docs, job):
    assert job(no_docs).count() == 0


def test_texts_of_a_repeated_id_are_kept_apart(spark, words):
    rng = random.Random(21)
    first, second, third = (" ".join(rng.choices(words, k=40)) for _ in range(3))
    rows = [(1, first), (5, first), (5, second), (5, second), (6, third), (6, third), (None, third), (7, None), (7, "")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == sorted([(1, first), (5, second), (6, third), (0, third), (7, ""), (7, "")])
