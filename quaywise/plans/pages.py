"""Page-level extraction jobs over stored detail pages.

Each page is parsed once and kept in a table (``stored``); every rule is a Column
expression over the parsed arrays. Jobs that ask about the *current* page of each call
restrict narrow, already-extracted rows to the current page ids, so page
bodies are never shuffled.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quaywise.functions.ranking import global_row_number
from quaywise.operators import markup as M
from quaywise.operators.calls import extracted, legs_col, particulars_cols, work_order_cols
from quaywise.session import rows_at_once, run_dir, standing_table, widen
from quaywise.sources.sinks import write_record_csv
from quaywise.sources.stored import DETAIL_PAGES_SCHEMA, accept_responses, current_fetch_ids, read_table

PAGE_KEYS = ("page_id", "call_id", "port", "fetched_at")
PARSED_SCHEMA = T.StructType([f for f in DETAIL_PAGES_SCHEMA if f.name in PAGE_KEYS] + M.PARSED_FIELDS)


def parsed(pages: DataFrame) -> DataFrame:
    """Accepted fetches, parsed map-side: page keys plus the parsed arrays."""
    return M.parse_pages(widen(accept_responses(pages).select(*PAGE_KEYS, "html")))


def extend_parsed(pages: DataFrame, path: str) -> DataFrame:
    """Parse the accepted fetches whose page_id the stored table at ``path`` lacks, add them to it, and return it whole.

    A fetch never changes once it is stored, so no page is parsed twice, and adding fetches in any batches gives the same
    rows. Only page ids are compared; pages that are not new are never read. One job at a time may extend a table.
    """
    spark = pages.sparkSession
    new = accept_responses(pages)
    try:
        known = spark.read.schema(PARSED_SCHEMA).parquet(path).select("page_id")
    except AnalysisException:  # nothing has been stored there yet
        known = None
    if known is not None:
        missing = new.select("page_id").distinct().join(known, "page_id", "left_anti")
        new = None if missing.isEmpty() else pages.join(missing, "page_id", "left_semi").select(*pages.columns)
    if new is not None:
        with rows_at_once(spark, M.PAGES_AT_ONCE):  # else Python holds the text of 10,000 pages
            parsed(new).write.mode("append").parquet(path)
    return spark.read.schema(PARSED_SCHEMA).parquet(path)


def stored(spark: SparkSession, root: str) -> DataFrame:
    """The parsed pages of the stored fetches, kept as a table in the shared folder and extended by what is new."""
    return extend_parsed(_pages(spark, root), standing_table(spark, root, "parsed_pages_with_pairs"))


def restrict_to_current(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep rows that belong to each call's current page (a narrow semi-join)."""
    return rows.join(current_fetch_ids(pages).select("page_id"), "page_id", "left_semi")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detail_pages")


# ---------------------------------------------------------------- jobs


def page_text(spark: SparkSession, root: str, sep: str = " | ") -> DataFrame:
    """Each accepted page's visible text nodes joined by ``sep``."""
    return stored(spark, root).select("page_id", M.page_text_col(sep).alias("text"))


def table_cells(spark: SparkSession, root: str) -> DataFrame:
    """One row per th/td cell of every table, with table, row and cell positions."""
    p = stored(spark, root)
    return (
        p.select("page_id", F.posexplode("tables").alias("table_pos", "t"))
        .select("page_id", "table_pos", F.posexplode("t.rows").alias("row_pos", "r"))
        .select("page_id", "table_pos", "row_pos", F.posexplode("r.cells").alias("cell_pos", "c"))
        .select(
            "page_id",
            F.col("table_pos").cast("int"),
            F.col("row_pos").cast("int"),
            F.col("cell_pos").cast("int"),
            F.col("c.th").alias("is_header"),
            F.col("c.text").alias("text"),
        )
    )


def page_title(spark: SparkSession, root: str, marker: str = M.TITLE_MARKER) -> DataFrame:
    """Call title of each page; pages with no marker anywhere give no row."""
    p = stored(spark, root)
    return p.select("page_id", M.title_col(marker).alias("title")).where(F.col("title").isNotNull())


def attributes(parsed_pages: DataFrame, table_index: int = 0) -> DataFrame:
    df = M.with_key_values(parsed_pages, table_index, "kv")
    return df.select("page_id", F.explode("kv").alias("e")).select(
        "page_id",
        F.col("e.k").alias("attr_key"),
        F.col("e.v").alias("attr_value"),
        F.col("e.pos").cast("int").alias("attr_pos"),
    )


def vessel_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Key/value pairs of each page's first table, one row per distinct key."""
    return attributes(stored(spark, root), 0)


def schedule_fields(spark: SparkSession, root: str) -> DataFrame:
    """ETA and ETD of each page from its schedule table, values or free text."""
    df = M.with_key_values(stored(spark, root), 1, "kv1")
    return df.select(
        "page_id",
        M.schedule_field("kv1", "ETA").alias("eta"),
        M.schedule_field("kv1", "ETD").alias("etd"),
    )


def explode_services(df: DataFrame, keys=("page_id",)) -> DataFrame:
    return df.select(*keys, F.explode("services").alias("s")).select(
        *keys, F.col("s.pos").cast("int").alias("pos"), *[F.col(f"s.{f}").alias(f) for f in M.SERVICE_FIELDS]
    )


def service_rows_of(parsed_pages: DataFrame, keys=("page_id",)) -> DataFrame:
    return explode_services(parsed_pages.withColumn("services", M.service_rows_col()), keys)


def service_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every service log row of each accepted page, with its position."""
    return service_rows_of(stored(spark, root))


def current_service_rows(spark: SparkSession, root: str) -> DataFrame:
    """Service rows of each call's current page, with call id and port."""
    pages = _pages(spark, root)
    rows = service_rows_of(stored(spark, root), keys=("page_id", "call_id", "port"))
    return restrict_to_current(rows, pages)


def captain_names(spark: SparkSession, root: str) -> DataFrame:
    """The captain badge of each page, cleaned to the bare name."""
    p = stored(spark, root)
    return p.select("page_id", M.clean_name(M.captain_raw_col()).alias("captain"))


def page_content(parsed_pages: DataFrame) -> DataFrame:
    """What each page says: title, captain, schedule, attribute pairs and services, older fetches of a call included."""
    df = extracted(parsed_pages)
    pairs = lambda entries: F.transform(entries, lambda e: F.struct(e["k"].alias("attr_key"), e["v"].alias("attr_value")))
    services = F.transform("services", lambda s: F.struct(*[s[f].alias(f) for f in M.SERVICE_FIELDS]))
    return df.select(
        *PAGE_KEYS, "title", M.clean_name(M.captain_raw_col()).alias("captain"),
        M.schedule_field("kv1", "ETA").alias("eta"), M.schedule_field("kv1", "ETD").alias("etd"),
        pairs("kv0").alias("vessel_pairs"), pairs("kv1").alias("schedule_pairs"), services.alias("services"),
    )


def parsed_page_store(spark: SparkSession, root: str) -> DataFrame:
    """The content of every accepted fetch, from the table that later runs extend."""
    return page_content(stored(spark, root))


def vessel_particulars(spark: SparkSession, root: str) -> DataFrame:
    """Flag, call sign, IMO, GT, DWT, maximum draught and beam of each page."""
    df = M.with_key_values(stored(spark, root), 0, "kv0")
    return df.select("page_id", *particulars_cols())


def status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Arrival and departure statuses of each page, in page order."""
    df = stored(spark, root).withColumn("services", M.service_rows_col())
    return df.select(
        "page_id",
        M.statuses_col("services", "arrival").alias("arrival_statuses"),
        M.statuses_col("services", "departure").alias("departure_statuses"),
    )


FIRST_SERVICE_FIELDS = (
    "service", "requested_at", "approved_at", "process", "verifier", "product_no", "berth", "integration_status",
)


def first_service(spark: SparkSession, root: str) -> DataFrame:
    """First arrival and first departure service of each page, by position."""
    df = stored(spark, root).withColumn("services", M.service_rows_col())
    df = df.withColumn("arr", M.first_of_phase("services", "arrival")).withColumn(
        "dep", M.first_of_phase("services", "departure")
    )
    cols = [F.coalesce(F.col(f"{p}.{f}"), F.lit("")).alias(f"{p}_{f}") for p in ("arr", "dep") for f in FIRST_SERVICE_FIELDS]
    return df.select("page_id", *cols)


def unpivot_legs(spark: SparkSession, root: str) -> DataFrame:
    """Each titled page's legs with their work-order fields."""
    df = stored(spark, root).withColumn("title", M.title_col()).where(F.col("title").isNotNull())
    df = df.withColumn("services", M.service_rows_col())
    df = df.select("page_id", F.posexplode(legs_col()).alias("leg_pos", "l"))
    return df.select(
        "page_id",
        F.col("leg_pos").cast("int"),
        F.col("l.leg").alias("leg"),
        F.col("l.service").alias("service"),
        F.col("l.verifier").alias("verifier"),
        F.col("l.product_no").alias("product_no"),
        F.col("l.berth").alias("berth"),
        *work_order_cols(),
    )


# ---------------------------------------------------------------- table records


def records_of(parsed_pages: DataFrame, table_index: int = 0) -> DataFrame:
    """Records of one table: (page_id, row_pos, fields), where fields is an array of (field, field_pos, value).

    The first row is a header when any of its cells is th. Data rows use only
    their td cells; the i-th td takes the i-th header name, else ``col_<i>``.
    A repeated name keeps its first position and its last value.
    """
    rows = f"coalesce(get(tables, {table_index}).rows, array())"
    df = parsed_pages.select(
        "page_id",
        F.expr(f"exists(get({rows}, 0).cells, c -> c.th)").alias("has_header"),
        F.expr(f"{rows}").alias("rows"),
    )
    df = df.select(
        "page_id",
        F.expr("CASE WHEN has_header THEN transform(rows[0].cells, c -> c.text) ELSE array() END").alias("header"),
        F.expr("filter(transform(rows, (r, i) -> named_struct('i', i, 'tds', filter(r.cells, c -> NOT c.th))), "
               "x -> (NOT has_header OR x.i > 0) AND size(x.tds) > 0)").alias("data"),
    )
    df = df.select("page_id", "header", F.explode("data").alias("d"))
    df = df.select(
        "page_id",
        F.col("d.i").cast("int").alias("row_pos"),
        F.expr("transform(d.tds, (c, i) -> named_struct('k', coalesce(get(header, i), concat('col_', i)), "
               "'v', c.text))").alias("pairs"),
    ).withColumn("keys", F.expr("transform(pairs, p -> p.k)"))
    return df.select(
        "page_id", "row_pos",
        F.expr("filter(transform(pairs, (p, i) -> named_struct('field', p.k, 'field_pos', i, "
               "'value', get(pairs, size(keys) - cast(array_position(reverse(keys), p.k) as int)).v)), "
               "x -> array_position(keys, x.field) = x.field_pos + 1)").alias("fields"),
    )


def table_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of each accepted page's first table, keyed by header or column position, one row per field."""
    return records_of(stored(spark, root)).select("page_id", "row_pos", F.explode("fields").alias("f")).select(
        "page_id", "row_pos", F.col("f.field_pos").cast("int").alias("field_pos"),
        F.col("f.field").alias("field"), F.col("f.value").alias("value"),
    )


def key_union_of(attrs: DataFrame, key_col: str = "attr_key", pos_col: str = "attr_pos") -> DataFrame:
    """Distinct keys with where they first occur, ranked in first-seen order."""
    first = attrs.groupBy(F.col(key_col).alias("attr_key")).agg(
        F.min(F.struct("page_id", F.col(pos_col).alias("pos"))).alias("first"),
        F.count_distinct("page_id").alias("n_pages"),
    ).select(
        "attr_key", F.col("first.page_id").alias("first_page_id"),
        F.col("first.pos").cast("int").alias("first_pos"), "n_pages",
    )
    return global_row_number(first, ["first_page_id", "first_pos"], "rank").select(
        "attr_key", "first_page_id", "first_pos", "rank", "n_pages"
    )


def key_union(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vessel attribute keys across all pages, in first-seen order."""
    return key_union_of(attributes(stored(spark, root), 0))


def write_records_of(records: DataFrame, json_path: str, csv_path: str) -> DataFrame:
    """Write records as JSON Lines (absent keys omitted) and as CSV over the key union.

    The CSV has a column per distinct key, in order of first appearance (page,
    row, position); only these names reach the driver. A record stays one row
    throughout, so neither file needs a pivot or a regrouping.
    """
    spark = records.sparkSession
    stored = run_dir(spark, "record_maps")
    record = F.map_from_entries(F.expr("transform(fields, f -> struct(f.field, f.value))"))
    records.select("page_id", "row_pos", record.alias("record")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    rows.write.mode("overwrite").json(json_path)
    # Fields keep their order in the map.
    first = rows.select("page_id", "row_pos", F.posexplode("record").alias("pos", "field", "value")).groupBy("field").agg(
        F.min(F.struct("page_id", "row_pos", "pos")).alias("first"))
    keys = [r.field for r in first.orderBy("first").collect()]
    write_record_csv(rows.select("record"), csv_path, "record", {k: k for k in keys})
    return rows.select("page_id", "row_pos", F.to_json("record").alias("record"))


def write_records(spark: SparkSession, root: str) -> DataFrame:
    """First-table records of every page written as JSON and as CSV."""
    out = run_dir(spark, "records")
    return write_records_of(
        records_of(stored(spark, root)),
        posixpath.join(out, "json"),
        posixpath.join(out, "csv"),
    )
