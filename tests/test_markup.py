"""Extraction rules on hand-written pages, expectations traced by hand."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pagekit import GOLDEN, HEADER_ROW, SCHEDULE_TABLE, SHIP_TABLE, call_page, pages_frame, service_row
from quaywise.operators import markup as M
from quaywise.operators.dom import parse_page
from quaywise.operators import calls as C
from quaywise.plans import pages as P


def _one(spark, html, *cols):
    df = C.extracted(P.parsed(pages_frame(spark, [html])))
    return df.select(*cols).collect()[0]


def titles(spark, htmls):
    df = P.parsed(pages_frame(spark, htmls)).select("page_id", M.title_col().alias("t"))
    return [r.t for r in df.orderBy("page_id").collect()]


def test_golden_header(spark):
    row = _one(spark, GOLDEN, *C.header_cols())
    assert tuple(row) == ("PKK.DN.IDJKT.1", "KM CONTOH - 2", "2025-01-05 08:00", "2025-01-07 08:00",
                          "PT CONTOH", "500", "Liner", "IDSUB")


def test_golden_services_and_summaries(spark):
    df = C.extracted(P.parsed(pages_frame(spark, [GOLDEN])))
    rows = P.explode_services(df).orderBy("pos").collect()
    assert [r.service for r in rows] == ["PKK", "SPK PANDU", "SPB", "SPK TUNDA"]
    assert rows[0].verifier == "" and rows[3].berth == ""
    s = df.select(M.statuses_col("services", "arrival").alias("a"),
                  M.statuses_col("services", "departure").alias("d")).collect()[0]
    assert (s.a, s.d) == ("OK", "OK; WAIT")
    legs = df.select(F.posexplode(C.legs_col()).alias("i", "l")).orderBy("i").collect()
    assert [r.l.leg for r in legs] == ["Kedatangan", "Keberangkatan", "SPK TUNDA"]


def test_golden_particulars_and_captain(spark):
    df = M.with_key_values(P.parsed(pages_frame(spark, [GOLDEN])), 0, "kv0")
    r = df.select(*C.particulars_cols(), M.clean_name(M.captain_raw_col()).alias("captain")).collect()[0]
    assert (r.flag, r.call_sign, r.imo, r.gt, r.dwt, r.max_draft, r.beam) == ("ID", "YB01", "9000001", "500", "900", "5", "12")
    assert r.captain == "BUDI"


def test_title_priority_and_snippet(spark):
    got = titles(spark, [
        "<h3>PKK.3</h3><h1>PKK.1</h1>",
        "<p>see PKK.9 - KM A</p><p>next</p>",
        "<h3>PKK.1 - <b>KM A</b></h3>",
        "<p>nothing here</p>",
        "<title>PKK.T - KM T</title><h2>other</h2>",
    ])
    assert got == ["PKK.1", "PKK.9 - KM A next", "PKK.1 -KM A", None, "PKK.T - KM T"]


def test_title_split(spark):
    df = spark.createDataFrame([("PKK.1 -KM A",), ("PKK.2 - KM B - 3",)], "t string")
    out = df.select(*M.split_title(F.col("t"))).collect()
    assert [tuple(r) for r in out] == [("PKK.1 -KM A", ""), ("PKK.2", "KM B - 3")]


def _kv(spark, html, table=0):
    df = M.with_key_values(P.parsed(pages_frame(spark, [html])), table, "kv")
    return [(e.k, e.v, e.pos) for e in df.collect()[0].kv]


def test_key_value_scan(spark):
    html = "<table><tr><td>junk</td><td>A</td><td>:</td><td>1</td><td>B</td><td></td><td>2</td></tr></table>"
    assert _kv(spark, html) == [("A", "1", 0), ("B", "2", 1)]


def test_key_value_last_value_first_position(spark):
    html = "<table><tr><td>A:</td><td>1</td></tr><tr><td>A</td><td>:</td><td>2</td></tr><tr><td>C</td><td>:</td><td>3</td></tr></table>"
    assert _kv(spark, html) == [("A", "2", 0), ("C", "3", 2)]


def test_two_cell_row_keeps_empty_key(spark):
    html = "<table><tr><td>:</td><td>x</td></tr><tr><td></td><td>:</td><td>y</td></tr></table>"
    assert _kv(spark, html) == [("", "x", 0)]


def _schedule(spark, html):
    df = M.with_key_values(P.parsed(pages_frame(spark, [html])), 1, "kv1")
    r = df.select(M.schedule_field("kv1", "ETA").alias("eta"), M.schedule_field("kv1", "ETD").alias("etd")).collect()[0]
    return r.eta, r.etd


def test_schedule_key_substring_and_values(spark):
    detail = f"{SHIP_TABLE}<table><tr><td>ETA</td><td>:</td><td>x</td></tr><tr><td>Detail</td><td>:</td><td>y</td></tr></table>"
    assert _schedule(spark, detail)[0] == "y"
    tetap = f"{SHIP_TABLE}<table><tr><td>Jenis Trayek</td><td>:</td><td>Tetap</td></tr></table>"
    assert _schedule(spark, tetap)[0] == "Tetap"


def test_schedule_free_text_and_no_table(spark):
    one_table = f"{SHIP_TABLE}<p>ETD : 7 Jan</p><p>z</p>"
    assert _schedule(spark, one_table) == ("", "7 Jan")
    assert _schedule(spark, "<p>ETD : 7 Jan</p><p>z</p>") == ("", "")


def test_compound_split_edges(spark):
    df = spark.createDataFrame([("500/900",), ("500 /",), (None,)], "v string")
    from quaywise.functions.text import part
    assert [r[0] for r in df.select(part(F.col("v"), " / ", 0)).collect()] == ["500/900", "500 /", ""]


def _services(spark, html):
    df = C.extracted(P.parsed(pages_frame(spark, [html])))
    return [(r.pos, r.service) for r in P.explode_services(df).orderBy("pos").collect()]


def test_service_rows_skip_short_rows_and_first_table(spark):
    first = f"<table>{HEADER_ROW}{service_row('SPM')}</table>{SCHEDULE_TABLE}"
    short = "<tr><td>PPK</td><td>a</td><td>b</td><td>c</td></tr>"
    html = f"<html><body>{first}<table>{HEADER_ROW}{short}{service_row('PKK')}</table></body></html>"
    assert _services(spark, html) == [(0, "PKK")]


def test_repeated_header_row_is_a_service(spark):
    html = call_page("PKK.1 - KM A", service_row("PKK"), HEADER_ROW, service_row("SPOG"))
    assert _services(spark, html) == [(0, "PKK"), (1, "Layanan"), (2, "SPOG")]


def test_service_table_found_by_attribute_marker(spark):
    head = "<tr class='Layanan'><td>x</td></tr>"
    html = call_page("PKK.1 - KM A", service_row("SPB"), head=head)
    assert _services(spark, html) == [(0, "SPB")]


def test_captain_badges(spark):
    pages = [
        "<span class='badge'>X</span><div><b>Captain</b><span class='badge'>S</span></div>",
        "<div><b>Nakhoda</b></div><div><p><span class='badge'>Captain: Sari</span></p></div>",
        "<p>no badge</p>",
        "<span class='badge'></span><div>captain<span class='badge'></span></div>",
    ]
    df = P.parsed(pages_frame(spark, pages)).select("page_id", M.clean_name(M.captain_raw_col()).alias("c"))
    assert [r.c for r in df.orderBy("page_id").collect()] == ["X", "Sari", "", ""]


def test_clean_name_cases(spark):
    df = spark.createDataFrame([("Captain: Sari",), ("NaKhoda: X",), (None,), (" - NAKHODA : BUDI ,",)], "v string")
    assert [r[0] for r in df.select(M.clean_name(F.col("v"))).collect()] == ["Sari", "NaKhoda: X", "", "BUDI"]


def test_parse_text_rules():
    html = ("<!DOCTYPE html><html><head><style>.a{}</style><script>var x='<td>';</script></head>"
            "<body><!-- note --><p>  A &amp; B </p><p>\n</p><td>c<td>d</body></html>")
    texts, headings, tables, hit, first = parse_page(html)
    assert texts == ["A & B", "c", "d"]
    assert tables == [] and hit is None and first is None


def test_nested_tables_count_in_outer_table():
    html = "<table><tr><td>a<table><tr><td>b</td></tr></table></td></tr></table>"
    _, _, tables, _, _ = parse_page(html)
    assert len(tables) == 2
    outer = tables[0]["rows"]
    assert len(outer) == 2
    assert [c["text"] for c in outer[0]["cells"]] == ["a b", "b"]


def test_stray_end_tags_and_void_elements():
    html = "<div></span><br><p>x</br>y</p></div>"
    texts, *_ = parse_page(html)
    assert texts == ["x", "y"]


def test_named_operators(spark):
    from quaywise.operators import calls

    df = P.parsed(pages_frame(spark, [GOLDEN]))
    header = calls.call_header(df).collect()[0]
    assert (header.call_no, header.gt, header.stopover) == ("PKK.DN.IDJKT.1", "500", "IDSUB")
    legs = calls.unpivot_legs(df).orderBy("leg_pos").collect()
    assert [(r.leg, r.order_no) for r in legs] == [("Kedatangan", ""), ("Keberangkatan", "P-7"), ("SPK TUNDA", "T-1")]
    svc = calls.classify_phase(P.service_rows_of(df)).orderBy("pos")
    assert [r.phase for r in svc.collect()] == ["arrival", "departure", "departure", "other"]
    assert calls.filter_service(svc).count() == 1
    both = calls.union_batches(svc, svc)
    assert both.count() == 8
    split = calls.split_compound(spark.createDataFrame([("a / b",)], "v string"), "v", ["x", None, "z"])
    assert tuple(split.collect()[0]) == ("a / b", "a", "")


def test_few_pages_are_held_parsed_at_once(spark):
    """A batch of any size is handed on in small parts."""

    class Recorder:
        schema = pages_frame(spark, [GOLDEN]).select("page_id", "html").schema

        def select(self, *names):
            return self

        def mapInArrow(self, function, schema):
            return function

    batch = pa.RecordBatch.from_pydict({"page_id": list(range(1001)), "html": [GOLDEN] * 1001})
    parts = list(M.parse_pages(Recorder())([batch]))
    assert max(p.num_rows for p in parts) <= M.PAGES_AT_ONCE
    assert [i for p in parts for i in p.column("page_id").to_pylist()] == list(range(1001))


def test_a_filter_does_not_copy_the_search_for_pairs(spark):
    """Filters on attributes reach down to the parsed pages without taking along more than a look-up."""
    df = C.extracted(P.parsed(pages_frame(spark, [GOLDEN]))).select("page_id", *C.header_cols()).where("eta != '' and gt != ''")
    assert len(df._jdf.queryExecution().optimizedPlan().toString()) < 50_000
    assert df.count() == 1
