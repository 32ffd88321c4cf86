"""Approximate reports against exact computations, within their stated error bounds."""

import math
import os

from pyspark.sql import functions as F

from quaywise.plans import analytics


def test_distinct_vessels_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    got = {(r.port, r.year, r.month): r.n_vessels_approx for r in analytics.distinct_vessels_approx(spark, root).collect()}
    items = analytics.listing_items(analytics.read_table(spark, root, "listings"))
    exact = {
        (r.port, r.year, r.month): r.n
        for r in items.where("call_id <> '' AND vessel IS NOT NULL")
        .groupBy("port", "year", "month").agg(F.count_distinct("vessel").alias("n")).collect()
    }
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n


def test_gt_quantiles_rank_within_one_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = analytics.gt_quantiles_approx(spark, root).collect()
    from quaywise.operators import calls as C
    from quaywise.operators import markup as M
    from quaywise.plans import pages as P
    pages = analytics.read_table(spark, root, "detail_pages")
    df = M.with_key_values(P.parsed(pages), 0, "kv0").select("page_id", "port", *C.particulars_cols())
    gts = {}
    for r in P.restrict_to_current(df, pages).collect():
        if r.gt.isdigit() and r.gt.isascii():
            gts.setdefault(r.port, []).append(int(r.gt))
    assert {r.port for r in rows} == set(gts)
    for r in rows:
        values = sorted(gts[r.port])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.gt_p50), (0.9, r.gt_p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
