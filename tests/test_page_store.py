"""Page store merges: batch order does not matter; failures are kept apart."""

import datetime as dt
import os

import pyarrow as pa
from pyspark.sql import functions as F

from quaywise.plans import pages
from quaywise.plans.crawl import failed_fetches, merge_page_store, upsert_page_store
from quaywise.sources.stored import DETAIL_PAGES_SCHEMA, read_table


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_any_batching_and_order_gives_the_same_store(spark, data_dir, tmp_path):
    pages = read_table(spark, os.path.join(data_dir, "odd"), "detail_pages")
    bucket = F.pmod(F.xxhash64("page_id"), F.lit(3))
    parts = [pages.where(bucket == i) for i in range(3)]
    whole = bag(merge_page_store(None, pages))
    for order in ([0, 1, 2], [2, 0, 1]):
        store = None
        for i in order:
            store = merge_page_store(store, parts[i])
        assert bag(store) == whole


def test_runs_merge_into_a_standing_store(spark, tmp_path):
    """Newer, older, equal and failed fetches of made-up calls, in three runs."""
    at = lambda hour: dt.datetime(2025, 5, 1, hour)
    runs = [
        [(1, "A", "P", 200, "a1", at(5)), (2, "B", "P", 200, "b2", at(5)), (3, "B", "P", 200, "b3", at(5)), (4, "C", "P", 404, None, at(5))],
        [(5, "A", "P", 200, "a5", at(9)), (6, "B", "P", 200, "b6", at(1)), (7, "B", "P", 500, "late", at(20)), (8, "C", "P", 200, "", at(6))],
        [(5, "A", "P", 200, "a5", at(9)), (7, "B", "P", 500, "late", at(20)), (9, "C", "P", 200, "c9", at(2))],
    ]
    store, failed = str(tmp_path / "store"), str(tmp_path / "failed")
    seen = []
    for rows in runs:
        got = upsert_page_store(spark, spark.createDataFrame(rows, DETAIL_PAGES_SCHEMA), store, failed)
        seen.append({r.call_id: r.html for r in got.collect()})
    assert seen == [{"A": "a1", "B": "b3"}, {"A": "a5", "B": "b3"}, {"A": "a5", "B": "b3", "C": "c9"}]
    assert sorted(r.page_id for r in spark.read.parquet(failed).collect()) == [4, 7, 8]
    assert spark.read.parquet(store).count() == 4  # each winner once, nothing again


def test_store_equals_one_merge_of_all_fetches(spark, data_dir, tmp_path):
    pages = read_table(spark, os.path.join(data_dir, "odd"), "detail_pages")
    for i in (2, 0, 1, 1):
        store = upsert_page_store(spark, pages.where(F.pmod(F.xxhash64("page_id"), F.lit(3)) == i), str(tmp_path / "store"), str(tmp_path / "failed"))
    assert bag(store) == bag(merge_page_store(None, pages))
    assert spark.read.parquet(str(tmp_path / "failed")).select("page_id").distinct().count() == failed_fetches(pages).select("page_id").distinct().count()


def test_few_pages_at_a_time_go_to_python(spark, tmp_path, monkeypatch):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"page_id": [batch.num_rows]})

    monkeypatch.setattr(pages, "parsed", lambda new: new.coalesce(1).mapInArrow(sizes, "page_id long"))
    rows = spark.range(900).selectExpr("id page_id", "'c' call_id", "'p' port", "200 status", "'<p>x</p>' html", "timestamp'2024-01-01' fetched_at")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    found = [r.page_id for r in pages.extend_parsed(rows, str(tmp_path / "parsed")).collect()]
    assert sum(found) == 900 and max(found) <= 200
    assert spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == before
