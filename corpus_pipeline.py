"""Cleaning a document corpus for training: rules, dedup, decontamination, tokens.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, source_dir)``
and returns what it keeps; all but the last return the columns of ``docs``.
``run`` applies them to the ``documents`` table.  Every stage is written to
the shared folder before the next one reads it, so a lost executor costs at
most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.llm import bpe, decontaminate, line_dedup, quality_rules, simhash
from salesmart.llm.queries import byte_bpe_path
from salesmart.sources.storage import TableStore, new_version


def keep_good(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with passages that repeat an earlier one removed."""
    return line_dedup.remove_repeated_lines(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document left, with the text that they decode to."""
    return bpe.encode(docs, byte_bpe_path(), decoded_col="text")


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``source_dir`` and return the result of the last."""
    store, version = TableStore.in_shared_folder(spark, "corpus"), new_version()
    docs = spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        store.write(f"stage_{number}", stage(spark, docs, source_dir), version)
        docs = store.read(f"stage_{number}", version)
    return docs
