"""Lenient object parsing and flattening. Cell texts below are made up for the tests."""

import csv

import pandas as pd
import pytest

from quaywise.operators.nested import leaves, parse_lenient
from quaywise.plans import ship_exports


@pytest.mark.parametrize("text,expected", [
    ('{"GT":"500","dim":{"len":"60"}}', [("GT", "500"), ("dim.len", "60")]),
    ("{'GT': '500'}", [("GT", "500")]),
    ("{''GT'': ''500''}", [("GT", "500")]),
    ("""{'port': "Ba'ai"}""", [("port", "Ba'ai")]),
    ("{'ok': True, 'n': None}", [("ok", "true"), ("n", "null")]),
    ('  {"a": [1, 2], "b": {}}  ', [("a", "[1, 2]")]),
    ('{"GT": "1"} trailing', []),
    ("junk", []),
    ("[1, 2]", []),
    ("42", []),
    ("", []),
    (None, []),
])
def test_lenient_leaves(text, expected):
    assert [(x["path"], x["value"]) for x in leaves(parse_lenient(text))] == expected


INFO = [
    ("a", '{"GT": "1", "vessel": "X, \\"Y\\"", "dim": {"len": "5"}}', {"GT": "1", "vessel": 'X, "Y"', "dim.len": "5"}),
    ("b", None, {}),
    ("c", "{'gt': 2, 'note': 'two\\nlines'}", {"gt": "2", "note": "two\nlines"}),
    ("a", '{"GT": "1"} trailing', {}),
    ("", '{"GT": null, "dim": {"len": [1, 2]}}', {"GT": "null", "dim.len": "[1, 2]"}),
]


def read_csv(folder):
    """Rows of all files, each as a mapping from header to text."""
    return [row for part in sorted(folder.glob("part-*")) for row in csv.DictReader(part.open(newline="", encoding="utf-8"))]


def test_ship_info_leaves(spark, tmp_path):
    rows = pd.DataFrame([(f"C{i}", v, "IDAAA", "2025", info) for i, (v, info, _) in enumerate(INFO)], columns=["call_no", "vessel", "port", "exported_at", "ship_info"])
    rows.to_parquet(tmp_path / "ship_exports.parquet")
    got = sorted(tuple(r) for r in ship_exports.ship_info_leaves(spark, str(tmp_path)).collect())
    assert got == sorted((f"C{i}", v, "IDAAA", "2025", path, value) for i, (v, _, leaf) in enumerate(INFO) for path, value in leaf.items())
    assert ship_exports.repair_ship_csv(spark, str(tmp_path)).count() == len(INFO)


def test_repaired_csv_has_a_column_per_leaf(spark, tmp_path):
    source, target = tmp_path / "source", tmp_path / "repaired"
    source.mkdir()
    with (source / "export.csv").open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([("ship_info", "vessel"), *[(info, vessel) for vessel, info, _ in INFO]])
    ship_exports.repair_csv(spark, str(source), str(target))
    names = {"GT": "GT", "vessel": "ship_info.vessel", "dim.len": "dim.len", "gt": "ship_info.gt", "note": "note"}
    want = [{"vessel": vessel} | {name: leaf.get(path, "") for path, name in names.items()} for vessel, _, leaf in INFO]
    got = read_csv(target)
    assert list(got[0]) == ["vessel", *names.values()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    with pytest.raises(ValueError):
        ship_exports.repair_csv(spark, str(source), str(source) + "/")


def test_more_leaves_than_a_table_can_have_columns(spark, tmp_path):
    rows = [(str(i), str({f"k{i}_{j}": j for j in range(500)})) for i in range(30)]
    ship_exports.repair(spark.createDataFrame(rows, "vessel string, ship_info string").repartition(3), str(tmp_path / "out"))
    got = read_csv(tmp_path / "out")
    assert {len(r) for r in got} == {1 + 30 * 500}
    assert sorted((r["vessel"], {k: v for k, v in r.items() if v and k != "vessel"} == {f"k{r['vessel']}_{j}": str(j) for j in range(500)}) for r in got) == sorted((str(i), True) for i in range(30))


def test_repair_of_an_empty_table_keeps_its_header(spark, tmp_path):
    ship_exports.repair(spark.createDataFrame([], "vessel string, ship_info string"), str(tmp_path / "out"))
    assert spark.read.csv(str(tmp_path / "out"), header=True).columns == ["vessel"]


def test_repair_without_column_passes_through(spark, tmp_path):
    df = spark.createDataFrame([("a", "1")], "x string, y string")
    out = ship_exports.repair(df, str(tmp_path / "out"), "ship_info")
    assert out.columns == ["x", "y"]
    back = spark.read.option("header", "true").csv(str(tmp_path / "out"))
    assert [tuple(r) for r in back.collect()] == [("a", "1")]
