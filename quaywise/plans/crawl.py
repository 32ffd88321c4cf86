"""Crawl-side jobs: listing ingestion, the page store and crawl health.

Listing bodies are parsed on the JVM as VARIANT with explicit target types, so
an unparsable body is a NULL, never a failed job. A listing page yields ids
only when its body is a JSON object whose ``data`` member is an array.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.functions.text import collapse_ws
from quaywise.plans import pages as P
from quaywise.session import run_dir, standing_table
from quaywise.sources.sinks import write_partitioned
from quaywise.sources.stored import (
    DEFAULT_SCOPES,
    DETAIL_PAGES_SCHEMA,
    accept_responses,
    accepted,
    current_pages,
    default_months,
    read_table,
    resolve_ports,
    scan_listings,
)

PARTITION_COLS = ("port", "year", "month", "scope")
LISTING_KEYS = ("fetch_id", "port", "year", "month", "scope", "page_no")

LISTING_IDS_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("item_pos", T.IntegerType()),
    T.StructField("call_id", T.StringType()),
    T.StructField("port", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("scope", T.StringType()),
])
LISTING_IDS_COLUMNS = ("fetch_id", "port", "year", "month", "scope", "page_no", "item_pos", "call_id")


def _data_items(body: Column) -> Column:
    """The ``data`` array of a JSON-object body, NULL for anything else.

    The parser ignores text after a value; inside brackets such text is an
    error or a second element.
    """
    values = F.try_variant_get(_bracketed(body), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.try_variant_get(F.get(values, F.lit(0)), "$.data", "array<variant>"))


def _bracketed(body: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))


def _accept_repeated_keys(listings: DataFrame) -> DataFrame:
    """JSON objects may repeat a key (the last value counts), which Spark otherwise rejects."""
    listings.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return listings


def _string_member(item: Column, name: str) -> Column:
    """A string member of a JSON object item; NULL when absent or not a string."""
    raw = F.try_variant_get(item, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(raw) == "STRING", F.try_variant_get(item, f"$.{name}", "string"))


def listing_items(listings: DataFrame) -> DataFrame:
    """Every element of every usable listing body, with its 0-based position.

    call_id and vessel are NULL when the element lacks a string ``nomor_pkk``
    or ``nama_kapal``; such elements still hold their position.
    """
    ok = _accept_repeated_keys(listings).where(F.col("status") == 200).select(*LISTING_KEYS, _data_items(F.col("body")).alias("items"))
    return ok.select(*LISTING_KEYS, F.posexplode("items").alias("item_pos", "item")).select(
        *LISTING_KEYS,
        F.col("item_pos").cast("int"),
        _string_member(F.col("item"), "nomor_pkk").alias("call_id"),
        _string_member(F.col("item"), "nama_kapal").alias("vessel"),
    )


def listed_ids(listings: DataFrame) -> DataFrame:
    """One row per listed call id: non-empty ``nomor_pkk`` items, repeats kept."""
    items = listing_items(listings)
    return items.where(F.col("call_id").isNotNull() & (F.col("call_id") != "")).select(*LISTING_IDS_COLUMNS)


def quarantined_listings(listings: DataFrame) -> DataFrame:
    """Status-200 fetches whose body is not an object with a ``data`` array."""
    return _accept_repeated_keys(listings).where((F.col("status") == 200) & _data_items(F.col("body")).isNull()).withColumn(
        "reason",
        F.when(F.col("body").isNull() | (F.col("body") == ""), "empty body")
        .when(_bracketed(F.col("body")).isNull(), "not JSON")
        .otherwise("no data array"),
    )


def ingest_listing_ids(listings: DataFrame, ids_path: str, quarantine_path: str, mode: str = "overwrite") -> None:
    """Write listed ids partitioned by port, year, month, scope; set bad bodies apart."""
    write_partitioned(listed_ids(listings), ids_path, PARTITION_COLS, mode=mode)
    quarantined_listings(listings).write.mode(mode).parquet(quarantine_path)


def read_listing_ids(spark: SparkSession, ids_path: str) -> DataFrame:
    return spark.read.schema(LISTING_IDS_SCHEMA).parquet(ids_path).select(*LISTING_IDS_COLUMNS)


# ---------------------------------------------------------------- jobs


def accept_responses_job(spark: SparkSession, root: str) -> DataFrame:
    """Detail-page fetches that succeeded, every accepted fetch kept."""
    pages = read_table(spark, root, "detail_pages")
    return accept_responses(pages).select("page_id", "call_id", "port", "fetched_at")


def scan_listings_job(
    spark: SparkSession,
    root: str,
    ports="all",
    year: int = 2025,
    as_of: _dt.date = _dt.date(2025, 6, 30),
    scopes=DEFAULT_SCOPES,
) -> DataFrame:
    """Listing fetches of a selection of ports, one year, months up to ``as_of``."""
    listings = read_table(spark, root, "listings")
    port_sel = resolve_ports(ports, read_table(spark, root, "ports"))
    sel = scan_listings(listings, port_sel, year, default_months(as_of), scopes)
    return sel.select("fetch_id", "port", "year", "month", "scope", "page_no", "status")


def listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ingest listing bodies into the listed-id table, quarantining bad bodies."""
    out = run_dir(spark, "listing_ids")
    ids_path, quarantine_path = posixpath.join(out, "ids"), posixpath.join(out, "quarantine")
    listings = read_table(spark, root, "listings")
    ingest_listing_ids(listings, ids_path, quarantine_path)
    return read_listing_ids(spark, ids_path)


def listing_coverage(spark: SparkSession, root: str, years=(2024, 2025), months=range(1, 13), scopes=DEFAULT_SCOPES) -> DataFrame:
    """Listed ids and good fetches for every requested partition, zeros included.

    The grid is the port dimension expanded by small literal arrays (no cross
    join); both counts are partial aggregates joined to it on the partition key.
    """
    ports = read_table(spark, root, "ports").select("port")
    grid = ports.select(
        "port",
        F.explode(F.array(*[F.lit(y) for y in years])).alias("year"),
    ).select(
        "port", "year",
        F.explode(F.array(*[F.lit(m) for m in months])).alias("month"),
    ).select(
        "port", "year", "month",
        F.explode(F.array(*[F.lit(s) for s in scopes])).alias("scope"),
    )
    listings = read_table(spark, root, "listings")
    n_ids = listed_ids(listings).groupBy(*PARTITION_COLS).agg(F.count(F.lit(1)).alias("n_ids"))
    n_fetches = listings.where(F.col("status") == 200).groupBy(*PARTITION_COLS).agg(F.count(F.lit(1)).alias("n_fetches"))
    out = grid.join(n_ids, list(PARTITION_COLS), "left").join(n_fetches, list(PARTITION_COLS), "left")
    return out.select(
        "port", F.col("year").cast("int"), F.col("month").cast("int"), "scope",
        F.coalesce("n_ids", F.lit(0)).cast("long").alias("n_ids"),
        F.coalesce("n_fetches", F.lit(0)).cast("long").alias("n_fetches"),
    )


def merge_page_store(store: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge new fetches into a page store keyed by call id.

    Only accepted fetches enter; per call the latest ``fetched_at`` wins, ties
    to the larger ``page_id``. The result does not depend on how fetches are
    batched or ordered.
    """
    cols = ["call_id", "page_id", "port", "fetched_at", "html"]
    new = accept_responses(fetches).select(*cols)
    both = new if store is None else store.select(*cols).unionByName(new)
    return current_pages(both.withColumn("status", F.lit(200))).select(*cols)


def failed_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where(~F.coalesce(accepted(F.col("status"), F.col("html")), F.lit(False))).select(
        "page_id", "call_id", "port", "status", "fetched_at"
    )


STORE_COLUMNS = ("call_id", "page_id", "port", "fetched_at", "html")
STORE_SCHEMA = T.StructType([DETAIL_PAGES_SCHEMA[c] for c in STORE_COLUMNS])


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table that earlier runs may have written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _newest(fetches: DataFrame) -> DataFrame:
    """The newest (fetched_at, page_id) of each call, from narrow columns."""
    best = F.max(F.struct("fetched_at", "page_id")).alias("best")
    return fetches.groupBy("call_id").agg(best).select("call_id", "best.fetched_at", "best.page_id")


def read_page_store(spark: SparkSession, path: str) -> DataFrame:
    """The current page of each call; pages that newer ones have replaced stay in the table, unseen."""
    pages = _stored(spark, path, STORE_SCHEMA)
    return pages.join(_newest(pages), ["call_id", "fetched_at", "page_id"], "left_semi").select(*STORE_COLUMNS)


def upsert_page_store(spark: SparkSession, fetches: DataFrame, store_path: str, failed_path: str) -> DataFrame:
    """Merge fetches into the page store at ``store_path`` and record failed ones apart.

    Winners are chosen on narrow keys: a call's newest accepted fetch, if the store holds no newer one. Only their pages are
    read and appended, so a run costs what it changes, and running it again changes nothing. A failed fetch never replaces a
    page. One run at a time may extend a store.
    """
    held = _newest(_stored(spark, store_path, STORE_SCHEMA)).select("call_id", F.struct("fetched_at", "page_id").alias("held"))
    best = _newest(accept_responses(fetches)).join(held, "call_id", "left")
    winners = best.where(F.col("held").isNull() | (F.struct("fetched_at", "page_id") > F.col("held"))).drop("held")
    keys = ["call_id", "fetched_at", "page_id"]
    pages = accept_responses(fetches).select(*STORE_COLUMNS).join(winners, keys, "left_semi").dropDuplicates(keys)
    pages.write.mode("append").parquet(store_path)
    failed = failed_fetches(fetches)
    failed.join(_stored(spark, failed_path, failed.schema).select("page_id"), "page_id", "left_anti").write.mode("append").parquet(failed_path)
    return read_page_store(spark, store_path)


def page_store_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Current page per call, merged from all stored fetches into the store that earlier runs left."""
    return upsert_page_store(
        spark, read_table(spark, root, "detail_pages"), standing_table(spark, root, "page_store"), standing_table(spark, root, "failed_fetches")
    )


def _last_status(pages: DataFrame) -> DataFrame:
    return pages.groupBy("call_id").agg(
        F.max_by("status", F.struct("fetched_at", "page_id")).alias("last_status")
    )


def unfetched_calls(spark: SparkSession, root: str) -> DataFrame:
    """Listed calls without any accepted detail page, with their last fetch status."""
    listings = read_table(spark, root, "listings")
    pages = read_table(spark, root, "detail_pages")
    listed = listed_ids(listings).groupBy("call_id", *PARTITION_COLS).agg(F.count(F.lit(1)).alias("times_listed"))
    missing = listed.join(accept_responses(pages).select("call_id"), "call_id", "left_anti")
    return missing.join(_last_status(pages), "call_id", "left").select(
        "call_id", "port", "year", "month", "scope", "times_listed", "last_status"
    )


def orphan_pages(spark: SparkSession, root: str) -> DataFrame:
    """Accepted pages whose call id no successful listing names."""
    listed = listed_ids(read_table(spark, root, "listings")).select("call_id")
    acc = accept_responses(read_table(spark, root, "detail_pages")).select("page_id", "call_id", "port", "fetched_at")
    return acc.join(listed, "call_id", "left_anti").select("page_id", "call_id", "port", "fetched_at")


def duplicate_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Call ids listed more than once, within one fetch or across fetches."""
    per_fetch = listed_ids(read_table(spark, root, "listings")).groupBy("call_id", "fetch_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_call = per_fetch.groupBy("call_id").agg(
        F.sum("n").cast("long").alias("n_listed"),
        F.count(F.lit(1)).alias("n_fetches"),
        F.max("n").alias("max_in_one_fetch"),
    )
    return per_call.where(F.col("n_listed") >= 2)


def fetch_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Responses per source, port and status, with empty bodies and time span."""
    def side(name, body):
        df = read_table(spark, root, name)
        return df.select(F.lit(name).alias("source"), "port", "status", F.col(body).alias("body"), "fetched_at")

    both = side("listings", "body").unionByName(side("detail_pages", "html"))
    return both.groupBy("source", "port", "status").agg(
        F.count(F.lit(1)).alias("n_responses"),
        F.count_if(F.col("body").isNull() | (F.col("body") == "")).alias("n_empty"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def failed_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Listing pages none of whose fetches returned a usable body."""
    listings = read_table(spark, root, "listings")
    usable = (F.col("status") == 200) & _data_items(F.col("body")).isNotNull()
    keys = ("port", "year", "month", "scope", "page_no")
    agg = listings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_attempts"),
        F.max(F.coalesce(usable, F.lit(False)).cast("int")).alias("_usable"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
    )
    return agg.where(F.col("_usable") == 0).select(*keys, "n_attempts", "last_status")


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """For calls fetched successfully more than once, first versus current service log."""
    counted = P.stored(spark, root).select(
        "call_id", "page_id", "fetched_at", F.size(P.M.service_rows_col()).alias("n_services")
    )
    order = F.struct("fetched_at", "page_id")
    fetch = F.struct("page_id", "fetched_at", "n_services")
    per_call = counted.groupBy("call_id").agg(
        F.count(F.lit(1)).alias("n_fetches"),
        F.min_by(fetch, order).alias("f"),
        F.max_by(fetch, order).alias("c"),
    )
    return per_call.where(F.col("n_fetches") >= 2).select(
        "call_id",
        "n_fetches",
        F.col("f.page_id").alias("first_page_id"),
        F.col("c.page_id").alias("current_page_id"),
        F.col("f.n_services").cast("int").alias("first_services"),
        F.col("c.n_services").cast("int").alias("current_services"),
        ((F.unix_micros("c.fetched_at") - F.unix_micros("f.fetched_at")) / F.lit(86_400_000_000.0)).alias("days_between"),
    )


def _norm_name(c: Column) -> Column:
    return F.upper(collapse_ws(c))


def current_titles(spark: SparkSession, root: str) -> DataFrame:
    """(page_id, call_id, port, title) of each call's current page that has a title."""
    titled = P.stored(spark, root).select("page_id", "call_id", "port", P.M.title_col().alias("title"))
    return P.restrict_to_current(titled.where(F.col("title").isNotNull()), read_table(spark, root, "detail_pages"))


def listing_vessel_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Listed calls whose listed vessel differs from the vessel on the current page."""
    listings = read_table(spark, root, "listings")
    items = listing_items(listings).where(F.col("call_id").isNotNull() & (F.col("call_id") != ""))
    listed = items.select("call_id", F.col("vessel").alias("listed_vessel")).distinct()
    _, vessel = P.M.split_title(F.col("title"))
    page = current_titles(spark, root).select("call_id", vessel.alias("page_vessel"))
    both = listed.join(page, "call_id")
    differs = ~_norm_name(F.col("listed_vessel")).eqNullSafe(_norm_name(F.col("page_vessel")))
    return both.where(differs).select("call_id", "listed_vessel", "page_vessel").distinct()



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the stored tables (views named after the tables) that
# state what the jobs above return; the tests compare both.

LISTED_IDS_SQL = """
WITH usable AS (
  SELECT fetch_id, port, year, month, scope, page_no, body FROM listings
  WHERE status = 200 AND CASE WHEN json_valid(body)
    THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' ELSE false END
), items AS (
  SELECT fetch_id, port, year, month, scope, page_no,
         unnest(range(CAST(json_array_length(body, '$.data') AS BIGINT))) AS item_pos, body
  FROM usable
), typed AS (
  SELECT fetch_id, port, year, month, scope, page_no, CAST(item_pos AS INTEGER) AS item_pos,
         json_extract(body, '$.data[' || item_pos || ']') AS item
  FROM items
)
SELECT fetch_id, port, year, month, scope, page_no, item_pos,
       json_extract_string(item, '$.nomor_pkk') AS call_id
FROM typed
WHERE json_type(item, '$.nomor_pkk') = 'VARCHAR' AND json_extract_string(item, '$.nomor_pkk') <> ''
"""

ACCEPTED_RESPONSES_SQL = """
SELECT page_id, call_id, port, fetched_at FROM detail_pages
WHERE status = 200 AND html IS NOT NULL AND html <> ''
"""

SCAN_LISTINGS_SQL = """
SELECT fetch_id, port, year, month, scope, page_no, status FROM listings
WHERE port IN (SELECT port FROM ports) AND year = 2025 AND month BETWEEN 1 AND 6 AND scope IN ('dn', 'ln')
"""

LISTING_COVERAGE_SQL = f"""
WITH ids AS ({LISTED_IDS_SQL}),
grid AS (
  SELECT p.port, y.year, m.month, s.scope
  FROM ports p, (VALUES (2024), (2025)) y(year), range(1, 13) m(month), (VALUES ('dn'), ('ln')) s(scope)
), n_ids AS (
  SELECT port, year, month, scope, count(*) AS n FROM ids GROUP BY ALL
), n_fetch AS (
  SELECT port, year, month, scope, count(*) AS n FROM listings WHERE status = 200 GROUP BY ALL
)
SELECT g.port, CAST(g.year AS INTEGER) AS year, CAST(g.month AS INTEGER) AS month, g.scope,
       CAST(coalesce(i.n, 0) AS BIGINT) AS n_ids, CAST(coalesce(f.n, 0) AS BIGINT) AS n_fetches
FROM grid g
LEFT JOIN n_ids i ON i.port = g.port AND i.year = g.year AND i.month = g.month AND i.scope = g.scope
LEFT JOIN n_fetch f ON f.port = g.port AND f.year = g.year AND f.month = g.month AND f.scope = g.scope
"""

PAGE_STORE_SQL = """
SELECT call_id, page_id, port, fetched_at, html FROM (
  SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM detail_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
) WHERE rn = 1
"""

UNFETCHED_CALLS_SQL = f"""
WITH ids AS ({LISTED_IDS_SQL}),
last AS (
  SELECT call_id, arg_max(status, (fetched_at, page_id)) AS last_status FROM detail_pages GROUP BY call_id
)
SELECT i.call_id, i.port, i.year, i.month, i.scope, count(*) AS times_listed, any_value(l.last_status) AS last_status
FROM ids i LEFT JOIN last l ON l.call_id = i.call_id
WHERE i.call_id NOT IN (
  SELECT call_id FROM detail_pages WHERE status = 200 AND html IS NOT NULL AND html <> ''
)
GROUP BY i.call_id, i.port, i.year, i.month, i.scope
"""

ORPHAN_PAGES_SQL = f"""
WITH ids AS ({LISTED_IDS_SQL})
SELECT page_id, call_id, port, fetched_at FROM detail_pages
WHERE status = 200 AND html IS NOT NULL AND html <> ''
  AND call_id NOT IN (SELECT call_id FROM ids)
"""

DUPLICATE_LISTING_IDS_SQL = f"""
WITH ids AS ({LISTED_IDS_SQL}),
per_fetch AS (SELECT call_id, fetch_id, count(*) AS n FROM ids GROUP BY ALL)
SELECT call_id, CAST(sum(n) AS BIGINT) AS n_listed, count(*) AS n_fetches, max(n) AS max_in_one_fetch
FROM per_fetch GROUP BY call_id HAVING sum(n) >= 2
"""

FETCH_STATUS_SUMMARY_SQL = """
WITH r AS (
  SELECT 'listings' AS source, port, status, body, fetched_at FROM listings
  UNION ALL
  SELECT 'detail_pages' AS source, port, status, html AS body, fetched_at FROM detail_pages
)
SELECT source, port, status, count(*) AS n_responses,
       count(*) FILTER (WHERE body IS NULL OR body = '') AS n_empty,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched
FROM r GROUP BY ALL
"""

FAILED_LISTING_PAGES_SQL = """
SELECT port, year, month, scope, page_no, count(*) AS n_attempts,
       arg_max(status, (fetched_at, fetch_id)) AS last_status
FROM listings
GROUP BY ALL
HAVING NOT bool_or(coalesce(CASE WHEN status = 200 AND json_valid(body)
    THEN json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY' ELSE false END, false))
"""
