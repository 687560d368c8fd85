"""The prefix tree against a plain one built turn by turn."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tessera.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, a string"


def plain_trie(conversations):
    """``{(first conversation, depth): (parent, conversations, children, leaves, saved words, digest)}``."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    out = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below), len(leaves),
            sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n), sha256(",".join(map(str, ends)).encode()).hexdigest())
    return out


def made_up_chats():
    """Made-up chats with shared openings, copies, empty and long ones."""
    rng = random.Random(1)
    words = ["hi there", "one two three", "", "ok", "x " * 5000]
    chats = {}
    for conv_id in range(-5, 150):
        chats[conv_id * 40_000] = [(rng.choice(["user", "bot"]), rng.choice(words)) for _ in range(rng.randint(0, 6))]
    chats |= {10**9 + k: [("user", "hello"), ("bot", "what is it?")] for k in range(60)}
    chats[7] = [("user", f"turn {k % 3}") for k in range(300)]
    chats[8] = chats[7][:200] + [("bot", "another end")]
    return chats


@pytest.mark.parametrize("sketch_bits", [20, 4])
def test_against_plain_trie(spark, sketch_bits):
    chats = made_up_chats()
    rows = [(c, t if t else None, r, x if x else None, "extra", "extra") for c, turns in chats.items() for t, (r, x) in enumerate(turns)]
    random.Random(2).shuffle(rows)
    rows.append((None, 1, "user", "in no conversation", "", ""))
    table = spark.createDataFrame(rows, SCHEMA).repartition(7)
    names = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    found = conversation_trie(table, names, sketch_bits).collect()
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in found} == plain_trie(chats)
    assert len(found) == len(plain_trie(chats))


def test_no_conversations(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(nothing).count() == 0
    alone = conversation_trie(nothing, spark.createDataFrame([(3,)], "conv_id bigint")).collect()
    assert [tuple(r) for r in alone] == [(3, 0, None, 1, 0, 1, 0, sha256(b"3").hexdigest())]


def test_repeated_turns_and_numbers(spark):
    # Equal turn numbers are put in an order that depends on the turns only, so both conversations read alike.
    rows = [(1, 1, "a", "x"), (1, 1, "a", "x"), (1, 1, "b", "y"), (2, 1, "b", "y"), (2, 1, "a", "x"), (2, 1, "a", "x")]
    found = conversation_trie(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [(r.conv_id, r.n_convs) for r in found] == [(1, 2)] * 4
