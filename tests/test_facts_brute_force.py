"""Page and fact jobs against the field values that the pages were rendered from."""

import json

import pytest
from rendered_calls import FIELDS, build
from quaywise.plans import pages as P
from quaywise.sources.stored import read_table


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return build(tmp_path_factory.mktemp("crawl"))


def test_page_fields(spark, world):
    got = sorted(tuple(r) for r in P.service_rows(spark, world.root).collect())
    assert got == sorted((p, i, *[s[f] for f in FIELDS]) for p, c in world.pages.items() for i, s in enumerate(c.services))
    assert {r.page_id: r.title for r in P.page_title(spark, world.root).collect()} == {p: f"{c.id} - {c.vessel}" for p, c in world.pages.items()}
    assert {r.page_id: (r.eta, r.etd) for r in P.schedule_fields(spark, world.root).collect()} == {p: (c.eta, c.etd) for p, c in world.pages.items()}
    assert {r.page_id: r.captain for r in P.captain_names(spark, world.root).collect()} == dict.fromkeys(world.pages, "BUDI")


def test_records_beyond_two_thousand_rows(spark, tmp_path):
    rows = [(1, 3000, [("GT", "5"), ("DWT", "9")]), (1, 2, [("LOA", "7")])]
    records = spark.createDataFrame(rows, "page_id long, row_pos int, fields array<struct<field: string, value: string>>")
    P.write_records_of(records, str(tmp_path / "json"), str(tmp_path / "csv"))
    lines = sorted((json.loads(r.value) for r in spark.read.text(str(tmp_path / "json")).collect()), key=lambda r: r["row_pos"])
    assert [r["record"] for r in lines] == [{"LOA": "7"}, {"GT": "5", "DWT": "9"}]
    assert spark.read.csv(str(tmp_path / "csv"), header=True).columns == ["LOA", "GT", "DWT"]
