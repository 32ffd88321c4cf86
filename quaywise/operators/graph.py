"""Graph algorithms as DataFrame jobs: weighted PageRank and connected components."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.session import run_dir, shared_dir

# Ship this module's functions to Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Rounds of power iteration between two written states.
ROUNDS_PER_WRITE = 12


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-9) -> DataFrame:
    """Weighted PageRank: (node, score), scores summing to 1.

    ``nodes`` has a ``node`` column, ``edges`` has ``src``, ``dst`` and ``w``
    (parallel edges add up). Mass of nodes without out-edges is spread evenly.
    Power iteration as joins, until the scores of two written states differ by
    less than ``tol`` in all; each round shrinks that by the damping factor, so
    the number of rounds does not depend on the graph. Only the change and the
    number of nodes reach the driver.
    """
    shared_dir(nodes.sparkSession)
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    weights = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = weights.join(out, "src").select("src", "dst", (F.col("w") / F.col("out_w")).alias("p")).checkpoint()
    # Spreading the mass of sinks evenly scales all scores alike, so it is left out here and made up for at the end.
    start = nodes.withColumn("score", F.lit(1.0 / max(n, 1)))
    ranks = start.checkpoint()
    while True:
        new = ranks
        for _ in range(ROUNDS_PER_WRITE):
            sent = new.join(links, F.col("node") == F.col("src")).select(F.col("dst").alias("node"), (damping * F.col("score") * F.col("p")).alias("score"))
            new = start.union(sent).groupBy("node").agg(F.sum("score").alias("score"))
        new = new.checkpoint()
        delta, total = new.join(ranks.withColumnRenamed("score", "old"), "node").agg(F.sum(F.abs(F.col("score") - F.col("old"))), F.sum("score")).first()
        ranks = new
        if not total or delta / total < tol:
            return ranks.withColumn("score", F.col("score") / F.lit(total))


def components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (a, b), with label the smallest node of its component.

    Large-star and small-star steps alternate: every node hands its larger
    (then its smaller) neighbours to the smallest one it knows. Paths shrink by
    a factor each time, so that chains of any length need few rounds; the loop
    ends when a round changes nothing. Every round is written to the shared
    folder, and only its number of edges and their hash reach the driver.
    """
    spark = edges.sparkSession
    nodes = run_dir(spark, "components")
    edges.select("a").union(edges.select("b")).where("a is not null").distinct().write.parquet(nodes)
    pairs = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, state = None, (0, 0)
    while state != before:
        both = pairs.union(pairs.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        path = run_dir(spark, "components")
        small.union(smallest.select("a", F.col("m").alias("b"))).distinct().write.parquet(path)
        pairs = spark.read.schema(pairs.schema).parquet(path)
        count, mark = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        before, state = state, (count, mark)
    roots = pairs.select(F.col("a").alias("node"), F.col("b").alias("label"))
    nodes = spark.read.parquet(nodes).select(F.col("a").alias("node"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def connected_components(links: DataFrame) -> DataFrame:
    """(item, label) with label the smallest item of its component.

    ``links`` holds (item, via) pairs; items sharing a ``via`` value are
    connected. Each ``via`` ties its items to the smallest of them.
    """
    links = links.select("item", "via").distinct()
    first = links.groupBy("via").agg(F.min("item").alias("b"))
    found = components(links.join(first, "via").select(F.col("item").alias("a"), "b"))
    return found.select(F.col("node").alias("item"), "label")
