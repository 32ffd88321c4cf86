"""Network views of calls: port importance and vessel identities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.ranking import global_row_number
from quaywise.functions.text import collapse_ws
from quaywise.operators.graph import connected_components, pagerank
from quaywise.operators import calls as C
from quaywise.plans import pages as P
from quaywise.plans.analytics import route_pairs_frame
from quaywise.session import saved
from quaywise.sources.stored import read_table

DAMPING = 0.85


def port_network_rank(spark: SparkSession, root: str) -> DataFrame:
    """Ports ranked by PageRank over calls weighted by declared stopovers.

    Edges go from the call's port to its stopover when the stopover is a known
    port and differs from it, weighted by the number of calls.
    """
    ports = read_table(spark, root, "ports").select(F.col("port").alias("node")).distinct()
    pairs = route_pairs_frame(spark, root)
    known = ports.select(F.col("node").alias("stopover"))
    edges = (
        pairs.where(F.col("port") != F.col("stopover"))
        .join(known, "stopover", "left_semi")
        .join(ports.select(F.col("node").alias("port")), "port", "left_semi")
        .select(F.col("port").alias("src"), F.col("stopover").alias("dst"), F.col("n_calls").alias("w"))
    )
    scores = pagerank(ports, edges, DAMPING).select(F.col("node").alias("port"), "score")
    ranked = global_row_number(scores, [F.col("score").desc(), F.col("port").asc()], "rank")
    return ranked.select("port", "score", "rank")


def vessel_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Vessel names grouped when their calls share an IMO number or call sign."""
    pages = read_table(spark, root, "detail_pages")
    df = C.extracted(P.stored(spark, root)).where(F.col("title").isNotNull())
    _, vessel = P.M.split_title(F.col("title"))
    calls = df.select(
        "page_id", "call_id",
        F.upper(collapse_ws(vessel)).alias("name"),
        *C.particulars_cols()[1:3],
    )
    # Names and what links them are read several times, the pages once.
    calls = saved(P.restrict_to_current(calls, pages).where(F.col("name") != ""), "vessel_names")
    links = calls.select("name", F.concat(F.lit("imo:"), "imo").alias("via")).where(F.col("imo") != "").unionByName(
        calls.select("name", F.concat(F.lit("cs:"), "call_sign").alias("via")).where(F.col("call_sign") != "")
    ).select(F.col("name").alias("item"), "via")
    labels = connected_components(links)
    names = calls.groupBy("name").agg(F.count_distinct("call_id").alias("n_calls"))
    grouped = names.join(labels.select(F.col("item").alias("name"), "label"), "name", "left").withColumn(
        "group_key", F.coalesce("label", "name")
    )
    sizes = grouped.groupBy("group_key").agg(F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sizes, "group_key").select("name", "group_key", "group_size", "n_calls")
