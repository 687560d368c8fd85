"""Corpus jobs over the tables of a data folder: ``job(spark, tables_dir)`` returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.clustering import cluster_vectors
from tessera.llm.decontamination import find_leaks
from tessera.llm.exact_dedup import exact_duplicates
from tessera.llm.html_text import extract_text
from tessera.llm.licenses import scan_licenses
from tessera.llm.mixing import words_taken
from tessera.llm.near_dedup import near_duplicates
from tessera.llm.sharding import assign_shards
from tessera.llm.token_counts import count_tokens
from tessera.llm.token_store import token_catalogue, write_tokens
from tessera.llm.toxicity import learn_lexicon, score_toxicity
from tessera.llm.url_filter import judge_urls
from tessera.session import new_work_dir
from tessera.sources.tables import read_table

#: A text is toxic from this score on.
TOXIC_FROM = 0.7


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A tokenizer definition in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def toxic_lexicon(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    """Learn toxic words from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    texts = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return learn_lexicon(texts, labels.where(~held_out(F.col("doc_id"))))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents over 16 shards of equal size in bytes, equal texts together."""
    sharded = assign_shards(read_table(spark, tables_dir, "documents"), 16)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents with the learned lexicon."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_toxicity(docs, toxic_lexicon(spark, tables_dir)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def document_tokens(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids and list what the files hold."""
    path = output_dir or new_work_dir(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_catalogue(spark, path)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of all documents, and which exceed a context of 1,024."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes of each document."""
    return words_taken(read_table(spark, tables_dir, "documents"))


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and which document of each stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of texts with a similarity of 0.85 or more and which document of each stays."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), min_similarity=0.85)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all page urls; a labelled page is bad if its document is toxic or of low quality."""
    outcomes = read_table(spark, tables_dir, "labels").select(
        F.col("doc_id").alias("page_id"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    return judge_urls(read_table(spark, tables_dir, "pages"), outcomes)


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all embeddings around eight centroids; each row names its centroid's digest and the sums of distances."""
    found = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    per_cluster = F.array(*[F.struct(F.lit(inertia).cast("bigint").alias("inertia"), F.lit(digest).alias("digest"))
                            for inertia, digest in zip(found.inertia, found.digests())])
    if not found.centroids:
        per_cluster = F.lit(None).cast("array<struct<inertia bigint, digest string>>")
    own = F.get(per_cluster, F.col("cluster"))
    return found.assigned.select("vec_id", "cluster", "distance", own["inertia"].alias("cluster_inertia"),
                                 F.lit(sum(found.inertia)).cast("bigint").alias("inertia"), own["digest"].alias("centroid_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages."""
    return extract_text(read_table(spark, tables_dir, "pages"))
