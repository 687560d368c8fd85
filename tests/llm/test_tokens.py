import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm.token_counts import count_tokens
from tessera.llm.token_store import Encoder, read_documents, token_catalogue, write_tokens

FOLDER = os.environ["TOKENIZER_DIR"]


def library(name):
    return Tokenizer.from_file(os.path.join(FOLDER, name))


def test_counts_equal_the_library(odd_docs):
    tokenizer = library("byte_bpe_50k.json")
    expected = sorted((str(r.doc_id), len((r.text or "").encode()),
                       len(tokenizer.encode(r.text or "", add_special_tokens=False).ids)) for r in odd_docs.collect())
    found = count_tokens(odd_docs, os.path.join(FOLDER, "byte_bpe_50k.json")).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found) == expected
    assert all(r.over_limit == (r.n_tokens > 1024) for r in found)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_store_round_trip(spark, odd_docs, workdir, name):
    tokenizer = library(name)
    rows = sorted(((r.doc_id, r.text or "") for r in odd_docs.collect() if r.doc_id is not None))
    ids = {i: np.array(tokenizer.encode(t, add_special_tokens=False).ids + [1], dtype="<u4") for i, t in rows}
    path = f"{workdir}/tokens"
    write_tokens(odd_docs.where("doc_id IS NOT NULL"), path, os.path.join(FOLDER, name))
    found = sorted(token_catalogue(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [i for i, _ in rows]
    start = 0
    for r in found:
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids[r.doc_id]), zlib.crc32(ids[r.doc_id].tobytes()))
        start += r.n_tokens
    one = read_documents(spark, path, [303]).collect()
    assert [list(r.ids) for r in one] == [ids[303].tolist()]


def test_rows_without_id_come_first(spark, odd_docs, workdir):
    write_tokens(odd_docs, f"{workdir}/tokens", os.path.join(FOLDER, "word_bpe_49k.json"))
    found = sorted(token_catalogue(spark, f"{workdir}/tokens").collect(), key=lambda r: r.start)
    assert len(found) == odd_docs.count() and [r.doc_id for r in found[:3]] == [None, None, 0]


def test_empty_table(spark, no_docs, workdir):
    assert count_tokens(no_docs, os.path.join(FOLDER, "byte_bpe_50k.json")).count() == 0
    write_tokens(no_docs, f"{workdir}/none", os.path.join(FOLDER, "word_bpe_49k.json"))
    assert token_catalogue(spark, f"{workdir}/none").count() == 0


def test_random_texts_equal_the_library(spark):
    """Odd letters, marks and special tokens in any order, also letters that change in lower case or normal form."""
    rng = random.Random(9)
    odd = ["a", "B", " ", ".", ",", "'s", "'", "&", "*", "_", "-", "1", "½", "é", "é", "İ", "ſ", "Σ", "क़", "中", "\x85", "\n", "<|endoftext|>"]
    texts = ["".join(rng.choices(odd, k=rng.randrange(25))) for _ in range(20_000)]
    texts += ["".join(chr(rng.randrange(0xD7FF)) + rng.choice(["", " ", "."]) for _ in range(rng.randrange(10))) for _ in range(20_000)]
    with open(os.path.join(FOLDER, "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = Encoder.of(file.read())
    expected = library("word_bpe_49k.json").encode_batch(texts, add_special_tokens=False)
    for start in range(0, len(texts), 500):
        found = encoder.encode([text.encode() for text in texts[start:start + 500]])
        assert found == [np.array(e.ids, dtype="<u4").tobytes() for e in expected[start:start + 500]]
