"""Page and report queries against the field values that the pages were rendered from."""

import csv
import json
import posixpath
from collections import Counter, defaultdict
from datetime import date, datetime

import pandas as pd
import pytest
from rendered_calls import DEPARTURE, FIELDS, build, expected_facts

from quaywise.plans import analytics, crawl, network, pages

ARRIVAL = {"PKK"}
HEADS = ["Layanan", "Waktu Permohonan", "Waktu Persetujuan", "Proses", "Status", "Verifikator", "Nomor Produk", "Lokasi Sandar", "Status Integrasi"]


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return build(tmp_path_factory.mktemp("crawl"), seed=21)


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect()), key=repr)


def in_order(found):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in found), key=repr)


def tables(call):
    """The page's tables as rows of cells."""
    ship = ["Nama Perusahaan", ":", call.company, "GT / DWT", ":", f"{call.gt} / 9", "Bendera / Call Sign / IMO", ":", f"ID / {call.call_sign} / {call.imo}"]
    schedule = [["ETA", ":", call.eta, "ETD", ":", call.etd], ["Jenis Trayek", ":", "Liner", "Singgah", ":", call.stop]]
    return [[ship], schedule, [HEADS, *[[s[f] for f in FIELDS] for s in call.services]]]


def test_text_and_cells(spark, world):
    cells = [(p, t, r, c, t == 2 and r == 0, text) for p, call in world.pages.items() for t, table in enumerate(tables(call)) for r, row in enumerate(table) for c, text in enumerate(row)]
    assert rows(pages.table_cells(spark, world.root)) == in_order(cells)
    text = {p: " | ".join(filter(None, [f"{c.id} - {c.vessel}", "NAKHODA : BUDI", *[cell for table in tables(c) for row in table for cell in row]])) for p, c in world.pages.items()}
    assert dict(rows(pages.page_text(spark, world.root))) == text


def test_records_in_long_form_and_in_files(spark, world):
    want = {p: {f"col_{i}": text for i, text in enumerate(tables(c)[0][0])} for p, c in world.pages.items()}
    assert rows(pages.table_records(spark, world.root)) == in_order((p, 0, i, k, v) for p, record in want.items() for i, (k, v) in enumerate(record.items()))
    assert {r.page_id: json.loads(r.record) for r in pages.write_records(spark, world.root).collect()} == want


def test_records_with_headers_and_repeated_names(spark, tmp_path):
    cell = lambda text, th=False: {"th": th, "text": text}
    table = {"rows": [{"cells": [cell("A", True), cell("B", True), cell("A", True)]}, {"cells": [cell("head", True)]},
                      {"cells": [cell("1"), cell('2, "x"'), cell("3"), cell("4")]}, {"cells": [cell("5")]}]}
    parsed = spark.createDataFrame([(7, [table]), (8, [])], "page_id long, tables array<struct<rows: array<struct<cells: array<struct<th: boolean, text: string>>>>>>")
    folder = tmp_path / "csv"
    pages.write_records_of(pages.records_of(parsed), posixpath.join(str(tmp_path), "json"), str(folder))
    found = [r for part in folder.glob("part-*") for r in csv.DictReader(part.open(newline=""))]
    assert sorted(found, key=repr) == [{"A": "3", "B": '2, "x"', "col_3": "4"}, {"A": "5", "B": "", "col_3": ""}]


def test_attributes(spark, world):
    want = {p: [("Nama Perusahaan", c.company), ("GT / DWT", f"{c.gt} / 9"), ("Bendera / Call Sign / IMO", f"ID / {c.call_sign} / {c.imo}")] for p, c in world.pages.items()}
    assert rows(pages.vessel_attributes(spark, world.root)) == in_order((p, k, v, i) for p, found in want.items() for i, (k, v) in enumerate(found))
    first = min(want)
    assert rows(pages.key_union(spark, world.root)) == in_order((k, first, i, i + 1, len(want)) for i, (k, _) in enumerate(want[first]))
    assert rows(pages.vessel_particulars(spark, world.root)) == in_order((p, "ID", c.call_sign, c.imo, c.gt, "9", "", "") for p, c in world.pages.items())


def test_services_by_phase(spark, world):
    statuses = lambda call, phase: "; ".join(s["status"] for s in call.services if s["service"] in phase)
    assert rows(pages.status_summary(spark, world.root)) == in_order((p, statuses(c, ARRIVAL), statuses(c, DEPARTURE)) for p, c in world.pages.items())
    fields = [f for f in FIELDS if f != "status"]

    def first(call, phase):
        found = next((s for s in call.services if s["service"] in phase), dict.fromkeys(FIELDS, ""))
        return [found[f] for f in fields]

    assert rows(pages.first_service(spark, world.root)) == in_order((p, *first(c, ARRIVAL), *first(c, DEPARTURE)) for p, c in world.pages.items())


def test_calls_and_ports(spark, world):
    calls = world.current.values()
    stays, names, pairs = defaultdict(list), defaultdict(list), Counter((c.port, c.stop) for c in calls)
    for c in calls:
        eta, etd = (datetime.strptime(t, "%Y-%m-%d %H:%M") for t in (c.eta, c.etd))
        stays[c.port, eta.year, eta.month].append((etd - eta).total_seconds() / 3600)
        names[c.vessel].append(c)
    assert rows(analytics.port_stay_hours(spark, world.root)) == in_order((*k, len(h), sum(h) / len(h), min(h), max(h)) for k, h in stays.items())
    assert rows(analytics.route_pairs(spark, world.root)) == in_order((*k, n) for k, n in pairs.items())
    history = [(n, len(c), min(x.eta for x in c), max(x.eta for x in c), tuple(sorted({x.port for x in c}))) for n, c in names.items()]
    assert rows(analytics.vessel_call_history(spark, world.root)) == in_order(history)


def test_port_importance(spark, world):
    # Only IDAAA leads on, to IDBBB, whose own weight is spread evenly: a = 0.075 + 0.425 * (1 - a).
    a = 0.5 / 1.425
    found = {r.port: (round(r.score, 6), r["rank"]) for r in network.port_network_rank(spark, world.root).collect()}
    assert found == {"IDAAA": (round(a, 6), 2), "IDBBB": (round(1 - a, 6), 1)}


def test_vessels_that_share_a_number_are_one(spark, world):
    found, names = defaultdict(set), Counter(c.vessel for c in world.current.values())
    for r in network.vessel_identity_groups(spark, world.root).collect():
        found[r.group_key].add((r.name, r.group_size, r.n_calls))
    want = defaultdict(set)
    for name in names:
        ship = int(name.split()[-1])
        want[(0, ship // 4) if ship < 8 else (1, ship // 2)].add(name)
    assert sorted(map(sorted, found.values())) == sorted(sorted((n, len(g), names[n]) for n in g) for g in want.values())


def test_pilotage_reports(spark, world):
    known = pd.DataFrame(expected_facts(world)).rename(columns={4: "company", 13: "order_no", 15: "category", 16: "port", 17: "year", 18: "month"})
    share = lambda g: ((n := int((g.category == "PELINDO").sum())), len(g) - n, len(g), n / len(g))
    assert rows(analytics.company_pilotage_share(spark, world.root)) == in_order((k, *share(g)) for k, g in known.groupby("company"))
    months = {k: g for k, g in known.groupby(["port", "year", "month"])}
    assert rows(analytics.pilotage_share_by_port_month(spark, world.root)) == in_order((*k, *share(g)) for k, g in months.items())
    missing = {k: int((g.order_no == "").sum()) for k, g in months.items()}
    assert rows(analytics.pilotage_without_order_no(spark, world.root)) == in_order((*k, len(months[k]), n, n / len(months[k])) for k, n in missing.items())
    trend, last = [], {}
    for k, g in sorted(months.items()):
        now = share(g)[3]
        trend.append((*k, len(g), now, now - last[k[0]] if k[0] in last else None))
        last[k[0]] = now
    assert rows(analytics.operator_share_trend(spark, world.root)) == in_order(trend)


def test_renamed_vessels(spark, world, tmp_path):
    listed = world.listings.copy()
    other = {"KM CONTOH 3": "km  contoh 3 ", "KM CONTOH 4": "KM LAIN", "KM CONTOH 5": None}
    for i, body in enumerate(listed.body):
        item = json.loads(body)["data"][0]
        listed.loc[i, "body"] = json.dumps({"data": [item | {"nama_kapal": other.get(item["nama_kapal"], item["nama_kapal"])}]})
    listed.to_parquet(tmp_path / "listings.parquet", coerce_timestamps="us", index=False)
    pd.read_parquet(posixpath.join(world.root, "detail_pages.parquet")).to_parquet(tmp_path / "detail_pages.parquet", coerce_timestamps="us", index=False)
    found = {tuple(r) for r in crawl.listing_vessel_mismatch(spark, str(tmp_path)).collect()}
    renamed = {(c.id, "KM LAIN", c.vessel) for c in world.current.values() if c.vessel == "KM CONTOH 4"}
    assert renamed and {r for r in found if r[1] is not None} == renamed
