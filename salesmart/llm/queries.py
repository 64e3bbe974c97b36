"""The text operators applied to whole tables: one function per job.

Each takes ``(spark, source_dir)`` and reads ``documents`` and what else it
needs from ``<source_dir>/<table>.parquet``.  Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import bpe, decontaminate, html_text, knn_quality, line_dedup, metric_tree, ngram_lm, quality_rules, sharding, simhash
from salesmart.llm.common import id_bucket
from salesmart.llm.token_counts import with_token_counts
from salesmart.sources.storage import TableStore

SHARDS = 40
SHARD_SEED = 1


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def byte_bpe_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document lies in passages of benchmark items, and of which items."""
    found = decontaminate.find_contamination(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the near-duplicate group it belongs to."""
    return simhash.near_duplicates(_table(spark, source_dir, "documents")).drop("is_first")


def documents_without_repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with passages of several lines that an earlier document holds removed."""
    return line_dedup.remove_repeated_lines(_table(spark, source_dir, "documents"), removed_col="n_removed")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents written to 40 shards in random order; where each lies, and would lie with one shard more."""
    store = TableStore.in_shared_folder(spark, "shards")
    written = sharding.write_shards(_table(spark, source_dir, "documents"), store, shards=SHARDS, seed=SHARD_SEED)
    return written.select(
        "doc_id",
        sharding.record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_of(F.col("doc_id"), SHARDS + 1, SHARD_SEED).alias("grown_shard"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other template parts."""
    return html_text.extract_text(_table(spark, source_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to tokens and decoded again, as digests that show both are exact."""
    return bpe.encode(_table(spark, source_dir, "documents"), byte_bpe_path(), decoded_col="text").select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of all their sequences of up to three words.

    It is trained on six sevenths of the documents.
    """
    docs = _table(spark, source_dir, "documents")
    held_out = id_bucket("doc_id", 7) == 2
    model = ngram_lm.train(docs.where(~held_out), order=3, min_count=1)
    return ngram_lm.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by the votes of similar labelled ones; a fifth of the labels is held out."""
    docs = _table(spark, source_dir, "documents")
    model = knn_quality.fit(docs, knn_quality.training_labels(_table(spark, source_dir, "labels")))
    return knn_quality.score(docs, model).select("doc_id", (id_bucket("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = with_token_counts(_table(spark, source_dir, "documents").select("doc_id", "text"), byte_bpe_path())
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts, distances from the language's make-up and the verdict of the quality rules for every document."""
    return quality_rules.judge(_table(spark, source_dir, "documents"))


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product, for every twentieth embedding, by vectors in steps of 1/64."""
    vectors = _table(spark, source_dir, "embeddings").select("vec_id", metric_tree.whole_numbers("embedding", 64).alias("vector"))
    found = metric_tree.largest_products(vectors, vectors.where("vec_id % 20 = 0"), 20, id_col="vec_id", vector_col="vector")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
