"""Report jobs against pandas computations over the field values that the pages were rendered from."""

import math
import os
import re
from datetime import datetime

import pandas as pd
import pytest

from rendered_calls import FIELDS, build

from quaywise.plans import analytics, crawl


def _time(s):
    try:
        return datetime.strptime(s, "%Y-%m-%d %H:%M") if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}", s) else None
    except ValueError:
        return None


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return build(tmp_path_factory.mktemp("crawl"), seed=9)


@pytest.fixture(scope="module")
def root(world):
    return world.root


@pytest.fixture(scope="module")
def svc(world):
    rows = [(c.id, c.port, i, *[s[f] for f in FIELDS]) for c in world.current.values() for i, s in enumerate(c.services)]
    return pd.DataFrame(rows, columns=["call_id", "port", "pos", *FIELDS])


def _rows(df):
    return sorted((tuple(None if (isinstance(x, float) and math.isnan(x)) else
                         (round(x, 6) if isinstance(x, float) else x) for x in r) for r in df), key=repr)


def test_approval_latency(spark, root, svc):
    d = svc.assign(req=svc.requested_at.map(_time), app=svc.approved_at.map(_time)).dropna(subset=["req", "app"])
    d = d.assign(m=[int((a - b).total_seconds() // 60) for a, b in zip(d.app, d.req)])
    want = [(p, s, len(g), g.m.mean(), g.m.max()) for (p, s), g in d.groupby(["port", "service"])]
    got = [tuple(r) for r in analytics.approval_latency(spark, root).collect()]
    assert _rows(got) == _rows(want)


def test_berth_and_status_counts(spark, root, svc):
    b = svc[svc.berth != ""]
    want = [(p, be, len(g), g.call_id.nunique()) for (p, be), g in b.groupby(["port", "berth"])]
    assert _rows(tuple(r) for r in analytics.berth_usage(spark, root).collect()) == _rows(want)
    want = [(s, st, i, len(g), g.call_id.nunique())
            for (s, st, i), g in svc.groupby(["service", "status", "integration_status"])]
    assert _rows(tuple(r) for r in analytics.service_status_counts(spark, root).collect()) == _rows(want)


def test_monthly_volume(spark, root, svc):
    t = svc.requested_at.map(_time)
    d = svc.assign(year=[x.year if x else None for x in t], month=[x.month if x else None for x in t])
    want = [(p, y, m, s, len(g), g.call_id.nunique())
            for (p, y, m, s), g in d.groupby(["port", "year", "month", "service"], dropna=False)]
    want = [(p, None if pd.isna(y) else int(y), None if pd.isna(m) else int(m), s, n, c) for p, y, m, s, n, c in want]
    assert _rows(tuple(r) for r in analytics.monthly_service_volume(spark, root).collect()) == _rows(want)


def test_verifier_reports(spark, root, svc, data_dir):
    lists = pd.read_parquet(os.path.join(root, "verifier_lists.parquet"))
    allowed = set(lists[lists.list_name == "scraper"].verifier)
    pil = svc[svc.service == "SPK PANDU"].assign(
        category=lambda d: ["PELINDO" if v in allowed else "NON PELINDO" for v in d.verifier])
    want = [(v, g.category.iloc[0], len(g), g.call_id.nunique()) for v, g in pil.groupby("verifier")]
    assert _rows(tuple(r) for r in analytics.verifier_order_counts(spark, root).collect()) == _rows(want)
    counts = pil.groupby(["port", "verifier", "category"]).size().reset_index(name="n")
    want = []
    for port, g in counts.groupby("port"):
        g = g.sort_values(["n", "verifier"], ascending=[False, True], key=lambda c: c if c.name == "n" else c.map(
            lambda s: s.encode()))
        want += [(port, i + 1, r.verifier, r.n, r.category) for i, r in enumerate(g.head(5).itertuples())]
    assert _rows(tuple(r) for r in analytics.top_verifiers_per_port(spark, root).collect()) == _rows(want)


def test_name_variants(spark, root, svc):
    norm = svc.verifier.map(lambda v: " ".join(v.split()).upper())
    d = svc.assign(norm=norm)[norm != ""]
    want = []
    for n, g in d.groupby("norm"):
        raw = sorted(set(g.verifier), key=lambda s: s.encode())
        if len(raw) >= 2:
            want.append((n, len(raw), len(g), tuple(raw)))
    got = [(r.norm, r.n_variants, r.n_rows, tuple(r.variants)) for r in analytics.verifier_name_variants(spark, root).collect()]
    assert _rows(got) == _rows(want)


def test_refetch_changes(spark, world):
    fetched = {}
    for call in world.pages.values():
        fetched.setdefault(call.id, []).append(call)
    want = [(i, len(c), c[0].page_id, c[-1].page_id, len(c[0].services), len(c[-1].services), (c[-1].fetched_at - c[0].fetched_at).total_seconds() / 86400)
            for i, c in fetched.items() if len(c) > 1]
    assert _rows(tuple(r) for r in crawl.refetch_changes(spark, world.root).collect()) == _rows(want)


def test_call_service_timeline(spark, root, svc):
    got = sorted((tuple(r) for r in analytics.call_service_timeline(spark, root).collect()), key=repr)
    want = []
    for cid, g in svc.groupby("call_id"):
        g = g.sort_values("pos")
        prev = None
        for r in g.itertuples():
            a, b = (_time(prev) if prev is not None else None), _time(r.requested_at)
            gap = int((b - a).total_seconds() // 60) if a and b else None
            want.append((cid, r.port, r.pos, r.service, r.requested_at, gap))
            prev = r.requested_at
    assert got == sorted(want, key=repr)


def test_service_wait_by_port(spark, root, svc):
    got = {(r.port, r.from_service, r.to_service): (r.n, round(r.mean_minutes, 6))
           for r in analytics.service_wait_by_port(spark, root).collect()}
    pairs = {}
    for cid, g in svc.groupby("call_id"):
        g = g.sort_values("pos")
        rows = list(g.itertuples())
        for a, b in zip(rows, rows[1:]):
            ta, tb = _time(a.requested_at), _time(b.requested_at)
            if ta and tb:
                pairs.setdefault((b.port, a.service, b.service), []).append(int((tb - ta).total_seconds() // 60))
    want = {k: (len(v), round(sum(v) / len(v), 6)) for k, v in pairs.items()}
    assert got == want


def test_verifier_workload_by_month(spark, root, svc):
    lists = pd.read_parquet(os.path.join(root, "verifier_lists.parquet"))
    allowed = set(lists[lists.list_name == "scraper"].verifier)
    groups = {}
    for r in svc[svc.service == "SPK PANDU"].itertuples():
        a, b = _time(r.requested_at), _time(r.approved_at)
        key = (r.verifier, a.year if a else None, a.month if a else None,
               "PELINDO" if r.verifier in allowed else "NON PELINDO")
        g = groups.setdefault(key, [0, set(), []])
        g[0] += 1
        g[1].add(r.call_id)
        if a and b:
            g[2].append(int((b - a).total_seconds() // 60))
    want = [(*k, n, len(c), (sum(m) / len(m)) if m else None) for k, (n, c, m) in groups.items()]
    got = [tuple(r) for r in analytics.verifier_workload_by_month(spark, root).collect()]
    assert _rows(got) == _rows(want)
