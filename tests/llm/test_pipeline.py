"""The whole way from raw documents to token files, on small made-up tables."""

import random

import corpus_pipeline
from tests.llm.conftest import SCHEMA, row


def _tables(spark, folder, rows, labels, items):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_from_documents_to_tokens(spark, words, workdir):
    rng = random.Random(23)
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    clean = {k: text() for k in range(40)}
    toxic = {100 + k: f"{text(12)} zorgh {text(3)} zorghed zorgh" for k in range(40)}  # an invented insult
    passage = text(25)
    rows = [row(k, t) for k, t in (clean | toxic).items()]
    rows += [row(200, clean[0]), row(201, clean[1] + " more"), row(202, f"{text()} {passage} {text()}"), row(203, None), row(204, ""),
             row(5, text()), row(5, clean[5]), row(None, text()), row(205, text(30_000))]
    labels = [(k, 1, int(k in toxic)) for k in clean | toxic] + [(None, None, None), (3, None, None)]
    _tables(spark, f"{workdir}/some", rows, labels, [(1, passage), (2, None), (3, "short")])
    found = corpus_pipeline.run(spark, f"{workdir}/some").collect()
    ids = [r.doc_id for r in found]
    # One of each group of near copies stays, the smallest id; a repeated id keeps its own texts.
    assert sorted(ids, key=str) == sorted([*clean, 5, None, 203, 204, 205], key=str)
    assert all(r.n_tokens >= 1 for r in found) and sum(r.n_tokens for r in found if r.doc_id in (203, 204)) == 2

    _tables(spark, f"{workdir}/none", [], [], [])
    assert corpus_pipeline.run(spark, f"{workdir}/none").count() == 0


def test_stages_keep_the_columns_of_documents(spark, odd_docs, workdir):
    odd_docs.write.parquet(f"{workdir}/documents.parquet")
    _tables(spark, f"{workdir}/other", [], [(1, 1, 0)], [(1, None)])
    spark.read.parquet(f"{workdir}/other/labels.parquet").write.parquet(f"{workdir}/labels.parquet")
    spark.read.parquet(f"{workdir}/other/benchmark.parquet").write.parquet(f"{workdir}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_docs, workdir).columns == odd_docs.columns
