"""DataFrame-level operators on calls, services and legs.

Each takes and returns a DataFrame and is a composition of the Column
expressions in ``markup`` and ``functions.text``; the jobs in ``plans`` are
built from the same expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise.functions.text import part
from quaywise.operators import markup as M

# Vessel particulars: output name, compound table-0 key, 0-based part index
# after splitting the value on ' / '.
PARTICULARS = (
    ("flag", "Bendera / Call Sign / IMO", 0),
    ("call_sign", "Bendera / Call Sign / IMO", 1),
    ("imo", "Bendera / Call Sign / IMO", 2),
    ("gt", "GT / DWT", 0),
    ("dwt", "GT / DWT", 1),
    ("max_draft", "Draft Depan / Belakang / Max", 2),
    ("beam", "Panjang / Lebar", 1),
)


def extracted(parsed_pages: DataFrame) -> DataFrame:
    """Adds title, table-0 and table-1 entries (kv0, kv1) and service rows."""
    df = parsed_pages.withColumn("title", M.title_col())
    df = M.with_key_values(df, 0, "kv0")
    df = M.with_key_values(df, 1, "kv1")
    return df.withColumn("services", M.service_rows_col())


def header_cols():
    """Call header columns (call number to stopover) from an ``extracted`` frame."""
    call_no, vessel = M.split_title(F.col("title"))
    return [
        call_no.alias("call_no"),
        vessel.alias("vessel"),
        M.schedule_field("kv1", "ETA").alias("eta"),
        M.schedule_field("kv1", "ETD").alias("etd"),
        F.coalesce(M.kv_lookup("kv0", "Nama Perusahaan"), F.lit("")).alias("company"),
        part(M.kv_lookup("kv0", "GT / DWT"), " / ", 0).alias("gt"),
        F.coalesce(M.kv_lookup("kv1", "Jenis Trayek"), F.lit("")).alias("route_type"),
        F.coalesce(M.kv_lookup("kv1", "Singgah"), F.lit("")).alias("stopover"),
    ]


def particulars_cols(entries: str = "kv0"):
    return [part(M.kv_lookup(entries, key), " / ", i).alias(name) for name, key, i in PARTICULARS]


def legs_col():
    """Arrival leg, departure leg, then one leg per other-phase service."""
    def leg(name_sql, s):
        return (
            f"named_struct('leg', {name_sql}, 'service', coalesce({s}.service, ''), "
            f"'verifier', coalesce({s}.verifier, ''), 'product_no', coalesce({s}.product_no, ''), "
            f"'berth', coalesce({s}.berth, ''), 'requested_at', coalesce({s}.requested_at, ''))"
        )
    arr = f"try_element_at({M.phase_filter('services', 'arrival')}, 1)"
    dep = f"try_element_at({M.phase_filter('services', 'departure')}, 1)"
    others = (
        "filter(services, s -> NOT s.service IN ("
        + ", ".join(f"'{v}'" for v in M.ARRIVAL_SERVICES + M.DEPARTURE_SERVICES)
        + "))"
    )
    return F.expr(
        f"concat(array({leg(repr('Kedatangan'), arr)}, {leg(repr('Keberangkatan'), dep)}), "
        f"transform({others}, s -> {leg('s.service', 's')}))"
    )


def work_order_cols(prefix: str = "l."):
    service = F.col(f"{prefix}service")
    order_no = F.when(F.instr(service, "SPK") > 0, F.col(f"{prefix}product_no")).otherwise(F.lit(""))
    order_time = F.when(order_no != "", F.col(f"{prefix}requested_at")).otherwise(F.lit(""))
    return order_no.alias("order_no"), order_time.alias("order_time")


def split_title(df: DataFrame, title: str = "title") -> DataFrame:
    """Add call_no and vessel: ``title`` split at its first ' - ' (vessel '' without one)."""
    call_no, vessel = M.split_title(F.col(title))
    return df.withColumn("call_no", call_no).withColumn("vessel", vessel)


def split_compound(df: DataFrame, column: str, names) -> DataFrame:
    """Add one column per ' / '-separated part of ``column``, stripped, '' when missing."""
    for i, name in enumerate(names):
        if name:
            df = df.withColumn(name, part(F.col(column), " / ", i))
    return df


def call_header(parsed_pages: DataFrame) -> DataFrame:
    """Titled pages with the eight call header columns (call number to stopover)."""
    df = extracted(parsed_pages).where(F.col("title").isNotNull())
    return df.select("page_id", "call_id", *header_cols())


def classify_phase(services: DataFrame, service: str = "service") -> DataFrame:
    """Add phase: arrival, departure or other, by exact service name."""
    return services.withColumn("phase", M.phase_col(F.col(service)))


def derive_work_order(legs: DataFrame) -> DataFrame:
    """Add order_no (product number of SPK services) and order_time (its request time)."""
    order_no = F.when(F.instr(F.col("service"), "SPK") > 0, F.col("product_no")).otherwise(F.lit(""))
    order_time = F.when(order_no != "", F.col("requested_at")).otherwise(F.lit(""))
    return legs.withColumn("order_no", order_no).withColumn("order_time", order_time)


def filter_service(df: DataFrame, service: str = M.PILOTAGE_SERVICE) -> DataFrame:
    """Rows whose service equals ``service`` exactly; NULL never matches."""
    return df.where(F.col("service") == service)


def unpivot_legs(parsed_pages: DataFrame) -> DataFrame:
    """Per titled page: arrival leg, departure leg, then one leg per other service."""
    df = parsed_pages.withColumn("title", M.title_col()).where(F.col("title").isNotNull())
    df = df.withColumn("services", M.service_rows_col())
    legs = df.select("page_id", F.posexplode(legs_col()).alias("leg_pos", "l")).select(
        "page_id", F.col("leg_pos").cast("int"), "l.*"
    )
    return derive_work_order(legs)


def attach_pages(refs: DataFrame, pages: DataFrame) -> DataFrame:
    """Inner equi-join of listed ids to pages keyed by call_id.

    ``pages`` must hold at most one row per call (for example the current
    page per call); unmatched ids drop out and repeated ids repeat.
    """
    return refs.join(pages, "call_id", "inner")


def union_batches(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name of per-page, per-month or per-port results."""
    return reduce(lambda a, b: a.unionByName(b), frames)
