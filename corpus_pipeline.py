"""From raw documents to a tokenised training corpus.

Toxic documents, near-duplicates and documents with benchmark passages are removed; the rest is mixed by
source weights and written as token ids. Each stage takes the documents that the one before
it returned and the folder of raw tables, which holds labels and the benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import drop_leaks
from tessera.llm.jobs import TOXIC_FROM, tokenizer_file, toxic_lexicon
from tessera.llm.mixing import apply_mix
from tessera.llm.near_dedup import drop_near_duplicates
from tessera.llm.token_store import token_catalogue, write_tokens
from tessera.llm.toxicity import score_toxicity
from tessera.session import new_work_dir
from tessera.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below the toxic limit."""
    score = "score"
    while score in docs.columns:
        score += "_"
    return score_toxicity(docs, toxic_lexicon(spark, tables_dir), score_col=score).where(
        F.col(score) < TOXIC_FROM).drop(score)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def remove_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return drop_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the source weights ask for; their order in the mix is written to a table of its own."""
    return apply_mix(docs, plan_dir=new_work_dir(spark, "mix-plan"))


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the corpus as token ids; return what the files hold of each document."""
    path = new_work_dir(spark, "corpus-tokens")
    write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"))
    return token_catalogue(spark, path)


STAGES = [
    ("toxicity", remove_toxic),
    ("near-duplicates", remove_near_copies),
    ("decontamination", remove_leaks),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each written as Parquet and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
