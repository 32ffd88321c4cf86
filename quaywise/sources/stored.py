"""Stored crawl responses: schemas, scans and response acceptance."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.session import table_path

LISTINGS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("port", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("scope", T.StringType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

DETAIL_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("port", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("html", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

SCHEMAS = {"listings": LISTINGS_SCHEMA, "detail_pages": DETAIL_PAGES_SCHEMA}

DEFAULT_SCOPES = ("dn", "ln")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; crawl tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def accepted(status: Column, body: Column) -> Column:
    """A usable response: HTTP 200 with a body that is not NULL or empty."""
    return (status == 200) & body.isNotNull() & (body != "")


def accept_responses(pages: DataFrame, body_col: str = "html") -> DataFrame:
    """Keep successful responses: status 200 and a non-empty body."""
    return pages.where(accepted(F.col("status"), F.col(body_col)))


def resolve_ports(ports, port_table: DataFrame) -> DataFrame:
    """Selected ports as a one-column DataFrame; 'all' means every known port."""
    if ports == "all" or (not isinstance(ports, str) and "all" in ports):
        return port_table.select("port").distinct()
    names = [ports] if isinstance(ports, str) else list(ports)
    # From an expression, so that Spark knows how few they are and can broadcast them.
    return port_table.sparkSession.range(1).select(F.explode(F.lit(names).cast("array<string>")).alias("port"))


def default_months(as_of: _dt.date):
    """January through the month of ``as_of``."""
    return list(range(1, as_of.month + 1))


def scan_listings(listings: DataFrame, port_sel: DataFrame, year: int, months, scopes=DEFAULT_SCOPES) -> DataFrame:
    """Stored listing fetches of the selected ports, year, months and scopes.

    Year, month and scope are plain predicates that reach the scan. Spark
    broadcasts the ports, of which there are never more than the port table has.
    """
    sel = listings.where(
        (F.col("year") == year) & F.col("month").isin(list(months)) & F.col("scope").isin(list(scopes))
    )
    return sel.join(port_sel.select("port").distinct(), "port", "left_semi")


def current_fetch_ids(pages: DataFrame) -> DataFrame:
    """(call_id, page_id) of each call's current page.

    The current page is the accepted fetch with the latest ``fetched_at``, ties
    to the larger ``page_id``. Only narrow key columns are shuffled; the
    aggregate is partial on the map side.
    """
    acc = accept_responses(pages).select("call_id", "page_id", "fetched_at")
    return acc.groupBy("call_id").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )


def current_pages(pages: DataFrame) -> DataFrame:
    """One row per call: its current accepted fetch with the page body."""
    acc = accept_responses(pages)
    return acc.groupBy("call_id").agg(
        F.max_by(F.struct("page_id", "port", "fetched_at", "html"), F.struct("fetched_at", "page_id")).alias("p")
    ).select("call_id", "p.page_id", "p.port", "p.fetched_at", "p.html")
