"""Reports over current pages, service logs, facts and listings.

All reports aggregate narrow extracted rows. Group-bys are partial on the map
side, so a hot port or verifier is pre-aggregated before any shuffle; per-port
rankings run on the pre-aggregated counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaywise.functions.text import collapse_ws, hours_between, minutes_between, parse_minute_time, strip_ws
from quaywise.operators import calls as C
from quaywise.operators import markup as M
from quaywise.operators.classify import OTHER_OPERATOR, SCRAPER_LIST, STATE_OPERATOR, allow_list, categorize
from quaywise.plans import pages as P
from quaywise.plans.crawl import listing_items
from quaywise.plans.facts import pilotage_facts_frame
from quaywise.sources.stored import read_table

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10000
HLL_LG_K = 14  # relative standard error about 0.8 %


def _current_rows(spark: SparkSession, root: str) -> DataFrame:
    return P.current_service_rows(spark, root)


def approval_latency(spark: SparkSession, root: str) -> DataFrame:
    """Approval minutes per port and service on current pages."""
    rows = _current_rows(spark, root)
    req, app = parse_minute_time(F.col("requested_at")), parse_minute_time(F.col("approved_at"))
    timed = rows.select("port", "service", minutes_between(req, app).alias("minutes")).where(F.col("minutes").isNotNull())
    return timed.groupBy("port", "service").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )


def current_calls(spark: SparkSession, root: str) -> DataFrame:
    """Per call's current page: title, schedule, attributes (narrow columns)."""
    pages = read_table(spark, root, "detail_pages")
    df = C.extracted(P.stored(spark, root)).drop("services")
    cols = df.select(
        "page_id", "call_id", "port", "title", *C.header_cols(), *C.particulars_cols()[:3],
    )
    return P.restrict_to_current(cols, pages)


def port_stay_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours between ETA and ETD per port and arrival month."""
    calls = current_calls(spark, root)
    eta, etd = parse_minute_time(F.col("eta")), parse_minute_time(F.col("etd"))
    stays = calls.select(
        "port", F.year(eta).alias("year"), F.month(eta).alias("month"),
        hours_between(eta, etd).alias("hours"),
    ).where(F.col("hours").isNotNull())
    return stays.groupBy("port", "year", "month").agg(
        F.count(F.lit(1)).alias("n_calls"),
        F.avg("hours").alias("mean_hours"),
        F.min("hours").alias("min_hours"),
        F.max("hours").alias("max_hours"),
    )


def vessel_name():
    return F.upper(collapse_ws(F.col("vessel")))


def vessel_call_history(spark: SparkSession, root: str) -> DataFrame:
    """Calls, first and last arrival and ports per normalised vessel name."""
    calls = current_calls(spark, root).where(F.col("title").isNotNull())
    named = calls.select("call_id", "port", "eta", vessel_name().alias("name")).where(F.col("name") != "")
    eta = F.when(F.col("eta") != "", F.col("eta"))
    return named.groupBy("name").agg(
        F.count_distinct("call_id").alias("n_calls"),
        F.min(eta).alias("first_eta"),
        F.max(eta).alias("last_eta"),
        F.array_sort(F.collect_set("port")).alias("ports"),
    )


def route_pairs_frame(spark: SparkSession, root: str) -> DataFrame:
    calls = current_calls(spark, root)
    pairs = calls.select("call_id", "port", strip_ws(F.col("stopover")).alias("stopover")).where(F.col("stopover") != "")
    return pairs.groupBy("port", "stopover").agg(F.count_distinct("call_id").alias("n_calls"))


def route_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Calls per pair of call port and declared stopover."""
    return route_pairs_frame(spark, root)


def monthly_service_volume(spark: SparkSession, root: str) -> DataFrame:
    """Service rows per port, request month and service on current pages."""
    rows = _current_rows(spark, root)
    req = parse_minute_time(F.col("requested_at"))
    return rows.select("port", "service", "call_id", F.year(req).alias("year"), F.month(req).alias("month")).groupBy(
        "port", "year", "month", "service"
    ).agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("call_id").alias("n_calls"))


def berth_usage(spark: SparkSession, root: str) -> DataFrame:
    """Services and calls per port and berth on current pages."""
    rows = _current_rows(spark, root).where(F.col("berth") != "")
    return rows.groupBy("port", "berth").agg(
        F.count(F.lit(1)).alias("n_services"), F.count_distinct("call_id").alias("n_calls")
    )


def service_status_counts(spark: SparkSession, root: str) -> DataFrame:
    """Service rows per service, approval status and integration status."""
    rows = _current_rows(spark, root)
    return rows.groupBy("service", "status", "integration_status").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("call_id").alias("n_calls")
    )


def verifier_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Verifier spellings that differ only in case or whitespace."""
    rows = _current_rows(spark, root).select("verifier", F.upper(collapse_ws(F.col("verifier"))).alias("norm"))
    rows = rows.where(F.col("norm") != "")
    per_spelling = rows.groupBy("norm", "verifier").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_spelling.groupBy("norm").agg(
        F.count(F.lit(1)).alias("n_variants"),
        F.sum("n").cast("long").alias("n_rows"),
        F.array_sort(F.collect_list("verifier")).alias("variants"),
    )
    return grouped.where(F.col("n_variants") >= 2)


def all_pilotage_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every pilotage order on every current page, labelled by the scraper list."""
    rows = _current_rows(spark, root).where(F.col("service") == M.PILOTAGE_SERVICE)
    allowed = allow_list(read_table(spark, root, "verifier_lists"), SCRAPER_LIST)
    return categorize(rows, allowed).select(
        "call_id", "port", "pos", "verifier", "product_no", "requested_at", "category"
    )


def _orders_with_times(spark: SparkSession, root: str) -> DataFrame:
    rows = _current_rows(spark, root).where(F.col("service") == M.PILOTAGE_SERVICE)
    allowed = allow_list(read_table(spark, root, "verifier_lists"), SCRAPER_LIST)
    return categorize(rows, allowed)


def top_verifiers_per_port(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Each port's ``k`` verifiers with the most pilotage orders."""
    counts = _orders_with_times(spark, root).groupBy("port", "verifier", "category").agg(
        F.count(F.lit(1)).alias("n_orders")
    )
    w = Window.partitionBy("port").orderBy(F.col("n_orders").desc(), F.col("verifier").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("port", "rank", "verifier", "n_orders", "category")


def verifier_order_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pilotage orders and calls per exact verifier text, with its category."""
    return _orders_with_times(spark, root).groupBy("verifier", "category").agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_distinct("call_id").alias("n_calls")
    ).select("verifier", "category", "n_orders", "n_calls")


def _split_counts(df: DataFrame, keys) -> DataFrame:
    agg = df.groupBy(*keys).agg(
        F.count_if(F.col("category") == STATE_OPERATOR).alias("pelindo"),
        F.count_if(F.col("category") == OTHER_OPERATOR).alias("non_pelindo"),
    )
    total = F.col("pelindo") + F.col("non_pelindo")
    return agg.select(*keys, "pelindo", "non_pelindo", total.alias("total"), (F.col("pelindo") / total).alias("share"))


def company_pilotage_share(spark: SparkSession, root: str) -> DataFrame:
    """Per shipping company, pilotage facts served by the state operator versus others."""
    return _split_counts(pilotage_facts_frame(spark, root), ["company"])


def pilotage_share_by_port_month(spark: SparkSession, root: str) -> DataFrame:
    """Pilotage facts per port and month split by category, with the state share."""
    return _split_counts(pilotage_facts_frame(spark, root), ["port", "year", "month"])


def pilotage_without_order_no(spark: SparkSession, root: str) -> DataFrame:
    """Facts lacking a work-order number, per port and month."""
    facts = pilotage_facts_frame(spark, root)
    agg = facts.groupBy("port", "year", "month").agg(
        F.count(F.lit(1)).alias("n_facts"), F.count_if(F.col("order_no") == "").alias("n_missing")
    )
    return agg.withColumn("share_missing", F.col("n_missing") / F.col("n_facts"))


def distinct_vessels_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct listed vessels per port and month (mergeable HLL sketch).

    Sketches leave out empty strings, so every name gets a character in front.
    """
    items = listing_items(read_table(spark, root, "listings"))
    items = items.where((F.col("call_id") != "") & F.col("vessel").isNotNull())
    sketches = items.groupBy("port", "year", "month").agg(F.hll_sketch_agg(F.concat(F.lit("="), "vessel"), HLL_LG_K).alias("sk"))
    return sketches.select("port", "year", "month", F.hll_sketch_estimate("sk").alias("n_vessels_approx"))


def gt_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of gross tonnage per port."""
    pages = read_table(spark, root, "detail_pages")
    df = M.with_key_values(P.stored(spark, root), 0, "kv0").select("page_id", "call_id", "port", *C.particulars_cols())
    df = P.restrict_to_current(df, pages)
    gt = df.where(F.col("gt").rlike("^[0-9]+$")).select("port", F.col("gt").try_cast("long").alias("gt"))
    gt = gt.where(F.col("gt").isNotNull())
    q = F.percentile_approx("gt", [0.5, 0.9], QUANTILE_ACCURACY)
    return gt.groupBy("port").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "port", "n", F.col("q")[0].alias("gt_p50"), F.col("q")[1].alias("gt_p90")
    )


def approval_latency_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of pilotage approval minutes per category."""
    rows = _orders_with_times(spark, root)
    req, app = parse_minute_time(F.col("requested_at")), parse_minute_time(F.col("approved_at"))
    timed = rows.select("category", minutes_between(req, app).alias("minutes")).where(F.col("minutes").isNotNull())
    q = F.percentile_approx("minutes", [0.5, 0.95], QUANTILE_ACCURACY)
    return timed.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "category", "n", F.col("q")[0].alias("p50_minutes"), F.col("q")[1].alias("p95_minutes")
    )


def call_service_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Each current page's service log in order, with minutes since the previous request.

    The gap is computed inside each page's service array (no shuffle); it is
    NULL for the first service and when either request time does not parse.
    """
    pages = read_table(spark, root, "detail_pages")
    df = P.stored(spark, root).select("page_id", "call_id", "port", M.service_rows_col().alias("s"))
    df = df.select(
        "page_id", "call_id", "port",
        F.transform("s", lambda x, i: F.struct(
            x["pos"].alias("pos"), x["service"].alias("service"), x["requested_at"].alias("requested_at"),
            F.when(i > 0, minutes_between(parse_minute_time(F.get(F.col("s"), i - 1)["requested_at"]),
                                          parse_minute_time(x["requested_at"]))).alias("minutes_since_previous"),
        )).alias("t"),
    )
    rows = df.select("page_id", "call_id", "port", F.explode("t").alias("x")).select(
        "page_id", "call_id", "port", F.col("x.pos").cast("int").alias("pos"), "x.service", "x.requested_at",
        "x.minutes_since_previous",
    )
    return P.restrict_to_current(rows, pages).drop("page_id")


def operator_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly state-operator share of pilotage facts per port, with the change from the port's previous month."""
    monthly = pilotage_share_by_port_month(spark, root)
    prev = Window.partitionBy("port").orderBy("year", "month")
    return monthly.select(
        "port", "year", "month", "total", "share",
        (F.col("share") - F.lag("share").over(prev)).alias("share_change"),
    )


def service_wait_by_port(spark: SparkSession, root: str) -> DataFrame:
    """Per port and pair of consecutive services on current pages, how long the next request waits.

    Pairs are formed inside each page's service array (no shuffle); pairs
    whose request times do not both parse are left out. The median is
    approximate (rank error at most n / 10,000).
    """
    pages = read_table(spark, root, "detail_pages")
    df = P.stored(spark, root).select("page_id", "call_id", "port", M.service_rows_col().alias("s"))
    pairs = F.filter(
        F.transform("s", lambda x, i: F.struct(
            F.get(F.col("s"), i - 1)["service"].alias("from_service"),
            x["service"].alias("to_service"),
            minutes_between(parse_minute_time(F.get(F.col("s"), i - 1)["requested_at"]),
                            parse_minute_time(x["requested_at"])).alias("minutes"),
        )),
        lambda p: p["from_service"].isNotNull() & p["minutes"].isNotNull(),
    )
    rows = df.select("page_id", "port", F.explode(pairs).alias("p")).select("page_id", "port", "p.*")
    rows = P.restrict_to_current(rows, pages)
    return rows.groupBy("port", "from_service", "to_service").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("minutes").alias("mean_minutes"),
        F.percentile_approx("minutes", 0.5, QUANTILE_ACCURACY).alias("p50_minutes"),
    )


def verifier_workload_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Pilotage orders per exact verifier and request month on current pages, with approval times.

    Month is NULL when the request time does not parse; the mean covers
    orders whose request and approval times both parse.
    """
    rows = _orders_with_times(spark, root)
    req, app = parse_minute_time(F.col("requested_at")), parse_minute_time(F.col("approved_at"))
    rows = rows.select(
        "verifier", "category", "call_id", F.year(req).alias("year"), F.month(req).alias("month"),
        minutes_between(req, app).alias("minutes"),
    )
    return rows.groupBy("verifier", "year", "month", "category").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.count_distinct("call_id").alias("n_calls"),
        F.avg("minutes").alias("mean_approval_minutes"),
    )
