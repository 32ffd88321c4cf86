"""Prepare a text corpus for training: filter, deduplicate, decontaminate and encode stored documents.

Each stage takes the session, the documents left so far and the folder of the stored tables. Its result is written to
the cluster's shared storage, and the next stage starts from there.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm import frames, language, near_duplicates, outliers, phrases, prefix_bpe, queries

#: Texts that go to a Python worker at once. Spark's own 10,000 take tens of MB, several times over, on either side.
TEXTS_AT_ONCE = 500
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage``, with few texts at a time in its Python steps; a smaller setting of the session's own is left alone.

    The session keeps the setting, since Spark reads it only when the result is written.
    """

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH_ROWS)) <= TEXTS_AT_ONCE:
            spark.conf.set(BATCH_ROWS, TEXTS_AT_ONCE)
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any text in a language; fill in missing languages."""
    return language.in_known_language(docs)


@in_small_batches
def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose statistics lie far from those of their language and source."""
    return outliers.without_outliers(docs)


@in_small_batches
def near_deduplication(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of copies and near copies."""
    return near_duplicates.one_of_each(docs)


@in_small_batches
def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return phrases.without_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


@in_small_batches
def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its very text."""
    coded = prefix_bpe.with_token_ids(docs, queries.tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    exact = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", "lang", "source", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), "token_ids", exact.alias("exact"))


STAGES = [
    ("language ID", known_language),
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_deduplication),
    ("benchmark decontamination", decontamination),
    ("token encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = frames.saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
