"""The corpus operators over the stored tables: documents, benchmark and labels, as Parquet in one folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.llm import collocations, frames, interpolation, language, near_duplicates, outliers, phrases, prefix_bpe, quality, search, sharding, token_counts
from quaywise.llm.statistics import COUNTS, measured

SHARDS = 16
TOKEN_LIMIT = 512
GOOD = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(of: int) -> F.Column:
    """The part of ``of`` that a document falls into, by its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(of))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of equal numbers of rows, uniformly shuffled."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    raw = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return sharding.shuffled(docs, SHARDS, stored=True).select(
        "doc_id", (F.length(raw) + 1).cast("bigint").alias("size"), F.crc32(raw).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of all documents and the bytes they decode to, as digests."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    coded = prefix_bpe.with_token_ids(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    return coded.select("doc_id", (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of all documents, and whether they pass the quality rules."""
    stats = frames.saved(outliers.document_statistics(table(spark, folder, "documents"), "doc_id"), "outlier-statistics")
    judged = outliers.judged(stats, outliers.fit(stats.select("lang", "source", "x")))
    counts = [F.col("counts")[i].alias(name) for i, name in enumerate(COUNTS)]
    return judged.select("doc_id", *counts, outliers.base_failed(F.col("counts")).alias("base_failed"), "kept", "distance")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is of good quality, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", measured("text")["shares"].alias("shares"), (fold(5) == 0).alias("held_out"))
    docs = frames.saved(docs, "quality-statistics")
    labels = table(spark, folder, "labels").where("quality is not null").select("doc_id", F.col("quality").alias("label"))
    model = quality.fit(frames.saved(docs.where("not held_out").join(labels, "doc_id").select("shares", "label"), "quality-labels"))
    scored = docs.select("doc_id", "held_out", quality.score(F.col("shares"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probabilities of all documents under an n-gram model of six sevenths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    # Which part a document is in follows from its id, which the operator hands back.
    return interpolation.scored(docs, fold(7) != 2).withColumn("held_out", fold(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def find_contaminated(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how much of them, and of which items."""
    index = phrases.index(table(spark, folder, "documents"))
    found = phrases.occurrences(index, table(spark, folder, "benchmark")).withColumn("n_hit", phrases.covered(F.col("spans")))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def predict_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from a sample of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", (fold(4) == 2).alias("held_out"))
    model = language.fit(docs.where("not held_out"))
    return language.with_language(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for one sequence."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("byte_bpe_50k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint")
    return counted.select("doc_id", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of copies and near copies of every document, named by its smallest id."""
    return near_duplicates.with_class(table(spark, folder, "documents"))


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(table(spark, folder, "documents"))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
