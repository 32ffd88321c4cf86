"""Physical plan checks: Python only where parsing needs it, pushdown and broadcasts."""

from quaywise.llm import language, outliers
from quaywise.plans import crawl
from quaywise.sources.stored import read_table


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString() + df._jdf.queryExecution().optimizedPlan().toString()


def _scans(df):
    text = df._jdf.queryExecution().executedPlan().toString()
    return [line.strip() for line in text.split("\n") if "FileScan parquet" in line]


def test_filters_and_columns_reach_the_scans(spark, sf001):
    assert "EqualTo(status,200)" in plan(crawl.accept_responses_job(spark, sf001))
    listings_scan = [s for s in _scans(crawl.scan_listings_job(spark, sf001)) if "listings.parquet" in s][0]
    assert "EqualTo(year,2025)" in listings_scan
    columns = [c.split("#")[0] for c in listings_scan.split("[", 1)[1].split("]")[0].split(",")]
    assert "body" not in columns and "fetched_at" not in columns


def test_scans_read_only_needed_columns(spark, sf001):
    scans = _scans(crawl.fetch_status_summary(spark, sf001))
    pages_scan = [s for s in scans if "detail_pages.parquet" in s][0]
    columns = [c.split("#")[0] for c in pages_scan.split("[", 1)[1].split("]")[0].split(",")]
    assert sorted(columns) == ["fetched_at", "html", "port", "status"]


def test_texts_are_read_once_to_filter_on_what_they_show(spark):
    docs = spark.createDataFrame([(i, "some words of a text", "en", "web") for i in range(3)], "doc_id bigint, text string, lang string, source string")
    told = language.with_language(docs, language.fit(docs)).where("lang_pred != 'und'")
    judged = outliers.document_statistics(docs).where("counts[0] > 1")
    assert [df._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") for df in (told, judged)] == [1, 1]
