"""Operator classification against verifier allow-lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATE_OPERATOR = "PELINDO"
OTHER_OPERATOR = "NON PELINDO"
CATEGORIES = (STATE_OPERATOR, OTHER_OPERATOR)
SCRAPER_LIST = "scraper"
UPDATER_LIST = "updater"


def allow_list(verifier_lists: DataFrame, name: str) -> DataFrame:
    """Distinct verifier names of one allow-list."""
    return verifier_lists.where(F.col("list_name") == name).select("verifier").distinct()


def categorize(df: DataFrame, allowed: DataFrame, col: str = "verifier", out: str = "category") -> DataFrame:
    """Label each row by exact, case-sensitive membership of ``col`` in ``allowed``.

    Listed names get the state-operator label; everything else, blank and NULL
    included, gets the other label. Spark broadcasts the allow-list while it is
    smaller than ``spark.sql.autoBroadcastJoinThreshold``.
    """
    hits = allowed.select(F.col("verifier").alias("_allowed")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(hits, F.col(col) == F.col("_allowed"), "left")
    return joined.withColumn(out, category_of(F.col("_hit"))).drop("_allowed", "_hit")


def category_of(hit: Column) -> Column:
    return F.when(hit, F.lit(STATE_OPERATOR)).otherwise(F.lit(OTHER_OPERATOR))


def category_counts(df: DataFrame, col: str = "category") -> DataFrame:
    """Rows per category, both labels present even at zero."""
    labels = df.sparkSession.createDataFrame([(c,) for c in CATEGORIES], "category string")
    counts = df.groupBy(F.col(col).alias("category")).agg(F.count(F.lit(1)).alias("n_rows"))
    return labels.join(counts, "category", "left").select(
        "category", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")
    )
