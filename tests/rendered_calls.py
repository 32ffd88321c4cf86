"""A small stored crawl rendered from known field values, so that answers are known before any page is parsed.

All names and values are made up for the tests.
"""

import datetime as dt
import html
import json
import os
import random
from types import SimpleNamespace

import pandas as pd

SERVICES = ["PKK", "SPK PANDU", "SPB", "SPOG", "SPK TUNDA"]
DEPARTURE = {"SPK PANDU", "SPB", "SPOG"}
FIELDS = ["service", "requested_at", "approved_at", "process", "status", "verifier", "product_no", "berth", "integration_status"]
VERIFIERS = ["PT PELINDO CONTOH", "pt pelindo contoh", "PT PANDU & SWASTA", "PT  PANDU & SWASTA", ""]


def page(call):
    cells = lambda *values: "".join(f"<td>{html.escape(v)}</td>" for v in values)
    log = "".join(f"<tr>{cells(*[s[f] for f in FIELDS])}</tr>" for s in call.services)
    head = "".join(f"<th>{h}</th>" for h in ("Layanan", "Waktu Permohonan", "Waktu Persetujuan", "Proses", "Status", "Verifikator", "Nomor Produk", "Lokasi Sandar", "Status Integrasi"))
    return (
        f"<html><body><h3>{call.id} - {call.vessel}</h3><span class='badge'>NAKHODA : {call.captain}</span>"
        f"<table><tr>{cells('Nama Perusahaan', ':', call.company, 'GT / DWT', ':', call.gt + ' / 9', 'Bendera / Call Sign / IMO', ':', f'ID / {call.call_sign} / {call.imo}')}</tr></table>"
        f"<table><tr>{cells('ETA', ':', call.eta, 'ETD', ':', call.etd)}</tr><tr>{cells('Jenis Trayek', ':', 'Liner', 'Singgah', ':', call.stop)}</tr></table>"
        f"<table><tr>{head}</tr>{log}</table></body></html>"
    )


def service(rng):
    start = dt.datetime(2025, rng.randint(1, 6), rng.randint(1, 28), rng.randint(0, 23), rng.randint(0, 59))
    when = lambda t: rng.choice([t.strftime("%Y-%m-%d %H:%M")] * 5 + [""])
    values = [rng.choice(SERVICES), when(start), when(start + dt.timedelta(minutes=rng.randint(1, 900))), "p", rng.choice(["OK", "WAIT"]),
              rng.choice(VERIFIERS), rng.choice(["", "P-1", "P-2"]), rng.choice(["", "Berth 1", "Berth 2"]), rng.choice(["Sent", "-"])]
    return dict(zip(FIELDS, values))


def build(folder, n=90, seed=5):
    """Write the stored tables; returns the folder, and every good page with its call, by page id and by current call."""
    rng, rows, pages, current, listings = random.Random(seed), [], {}, {}, []
    for i in range(n):
        port = rng.choice(["IDAAA", "IDBBB"])
        cid = f"PKK.DN.{port}.2501.{i:09d}"
        for k in range(rng.randint(1, 3)):
            at, good = dt.datetime(2025, 7, 1) + dt.timedelta(days=k, minutes=i), rng.random() < 0.8
            ship = i % 20
            call = SimpleNamespace(id=cid, port=port, vessel=f"KM CONTOH {i % 20}", captain="BUDI", company=f"PT {i % 7}", gt=str(100 + i), eta=f"2025-01-{i % 28 + 1:02d} 08:00",
                                   etd=f"2025-01-{i % 28 + 1:02d} {9 + i % 15:02d}:00", stop="IDBBB", call_sign=f"YB{ship // 2}", imo=str(9000 + (ship // 4 if ship < 8 else ship // 2)), services=[service(rng) for _ in range(rng.randint(1, 7))], fetched_at=at, page_id=len(rows))
            rows.append((len(rows), cid, port, 200 if good else 503, page(call) if good else rng.choice([None, ""]), at))
            if good:
                pages[call.page_id] = current[cid] = call
        listings.append((i, port, 2025, 1 + i % 3, "dn", 1, 200, dt.datetime(2025, 6, 1), json.dumps({"data": [{"nomor_pkk": cid, "nama_kapal": call.vessel}, {"nomor_pkk": ""}]})))
    frames = {
        "detail_pages": pd.DataFrame(rows, columns=["page_id", "call_id", "port", "status", "html", "fetched_at"]).astype({"status": "int32"}),
        "listings": pd.DataFrame(listings, columns=["fetch_id", "port", "year", "month", "scope", "page_no", "status", "fetched_at", "body"]).astype({c: "int32" for c in ("year", "month", "page_no", "status")}),
        "verifier_lists": pd.DataFrame({"list_name": ["scraper", "updater"], "verifier": [VERIFIERS[0]] * 2}),
        "ports": pd.DataFrame({"port": ["IDAAA", "IDBBB"], "port_name": ["A", "B"], "region": ["R", "R"], "active": [True, True]}),
    }
    for name, frame in frames.items():
        frame.to_parquet(os.path.join(folder, f"{name}.parquet"), coerce_timestamps="us", index=False)
    return SimpleNamespace(root=str(folder), pages=pages, current=current, listings=frames["listings"])


def expected_facts(world):
    """The pilotage facts of the crawl, sorted."""
    out = []
    for row in world.listings.itertuples():
        call = world.current.get(json.loads(row.body)["data"][0]["nomor_pkk"])
        first = next((s for s in call.services if s["service"] in DEPARTURE), None) if call else None
        if first and first["service"] == "SPK PANDU":
            out.append((call.id, call.vessel, call.eta, call.etd, call.company, call.gt, "Liner", call.stop, "Keberangkatan", "SPK PANDU", first["verifier"], first["product_no"],
                        first["berth"], first["product_no"], first["requested_at"] if first["product_no"] else "",
                        "PELINDO" if first["verifier"] == VERIFIERS[0] else "NON PELINDO", row.port, row.year, row.month, row.scope))
    return sorted(out)
