"""Shards and mixes."""

import re
import zlib
from collections import defaultdict

import pytest

from tessera.llm.mixing import apply_mix, mix_sources, words_taken
from tessera.llm.sharding import assign_shards


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_shards_are_balanced_and_gapless(odd_docs, shards):
    docs = odd_docs.where("doc_id IS NULL OR doc_id <> 307")
    rows, found = docs.collect(), assign_shards(docs, shards).collect()
    assert sorted((str(r.doc_id), r.size, r.text_crc32) for r in found) == sorted(
        (str(r.doc_id), len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in rows)
    slots, homes, sizes = defaultdict(list), defaultdict(set), defaultdict(int)
    copies = defaultdict(int)
    for r in found:
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r.size].add(r.shard)
        copies[r.text_crc32] += r.size
        sizes[r.shard] += r.size
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(h) == 1 for h in homes.values())
    target = sum(sizes.values()) / shards
    assert max(sizes.values()) <= max(target, max(copies.values())) * 1.25


def targets(sizes):
    """Share by weight; stop sources above three times their size and share again until none is."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: k % 3 + 1 for k, s in enumerate(order)}
    out, open_ = {}, set(order)
    while True:
        rest, all_weight = sum(sizes.values()) - sum(out.values()), sum(weight[s] for s in open_)
        above = {s for s in open_ if rest * weight[s] / all_weight > 3 * sizes[s]}
        if not above:
            return out | {s: rest * weight[s] / all_weight for s in open_}
        out |= {s: 3 * sizes[s] for s in above}
        open_ -= above


def test_mix_meets_its_targets(spark, odd_docs):
    docs = odd_docs.where("doc_id IS NULL OR doc_id <> 307")
    size = lambda t: len(re.findall(r"[^\x20\x09-\x0D]+", t or ""))
    source_of, sizes = {}, defaultdict(int)
    for r in docs.collect():
        sizes[r.source] += size(r.text)
        source_of[r.doc_id] = r.source
    expected = targets(sizes)
    found = words_taken(docs).collect()
    assert len(found) == docs.count()
    taken = defaultdict(int)
    for r in found:
        if r.doc_id is not None:
            source = source_of[r.doc_id]
            assert r.source_size == sizes[source] and r.target == pytest.approx(expected[source])
        assert r.taken <= 3 * r.size
        taken[r.source_size] += r.taken
    assert dict(taken) == {sizes[s]: int(t + 0.5) for s, t in expected.items()}
    key = lambda r: (str(r.doc_id), r.size, r.taken)
    assert sorted(map(key, words_taken(docs.repartition(3)).collect())) == sorted(map(key, found))


def test_mix_interleaves_sources(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "repeat('w ', 1000) AS text", "cast(id % 2 AS string) AS source")
    _, plan = mix_sources(docs)
    half = plan.selectExpr("doc_id % 2 AS source", "slot < 1950 AS early", "words").groupBy("source", "early").sum("words")
    shares = {(r[0], r[1]): r[2] for r in half.collect()}
    assert shares[1, True] / shares[0, True] == pytest.approx(2, rel=0.02)


def test_applied_mix_keeps_columns(odd_docs):
    mixed = apply_mix(odd_docs)
    assert mixed.columns == odd_docs.columns and mixed.where("text = ''").count() == 1


def test_empty_table(no_docs):
    assert assign_shards(no_docs).count() == 0
    assert words_taken(no_docs).count() == 0
    assert apply_mix(no_docs).count() == 0
