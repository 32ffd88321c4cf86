"""Embedded objects stored as text in CSV cells: lenient parsing and flattening.

A cell may hold strict JSON, JSON whose quotes were written as ``''`` or
``'``, or a Python literal (single quotes, True/False/None). Parsing runs in
an Arrow-batched pandas UDF because the last form is Python syntax; it emits
leaf (path, value) pairs, and everything after it (explode, key order, column
layout) is Spark.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's functions to Python workers by value, so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF = T.StructType([T.StructField("path", T.StringType()), T.StructField("value", T.StringType())])
LEAVES = T.ArrayType(LEAF)


def parse_lenient(text):
    """The first value that strict JSON, quote-repaired JSON or a Python literal yields.

    NULL and text that none of them accepts give an empty object.
    """
    if text is None:
        return {}
    s = text.strip()
    for parse in (_strict, lambda t: _strict(t.replace("''", '"').replace("'", '"')), ast.literal_eval):
        try:
            value = parse(s)
            repr(value).encode("utf-8")  # deep nesting and lone surrogates fail here
            json.dumps(value, ensure_ascii=False, default=str).encode("utf-8")
            return value
        except (ValueError, TypeError, SyntaxError, MemoryError, RecursionError):
            continue
    return {}


def _strict(text):
    """JSON without the constants NaN and Infinity, which Python would accept."""
    def refuse(name):
        raise ValueError(name)

    return json.loads(text, parse_constant=refuse)


def _leaf_text(value):
    if isinstance(value, str):
        return value
    try:
        return json.dumps(value, ensure_ascii=False)
    except (TypeError, ValueError):
        return str(value)


def leaves(obj, prefix=""):
    """(dotted path, JSON text) for each leaf of a nested object, in key order.

    Non-empty nested objects are descended into; lists, numbers, booleans,
    null and strings are leaves. A non-object has no leaves.
    """
    out = []
    if not isinstance(obj, dict):
        return out
    stack = [(iter(obj.items()), prefix)]
    while stack:
        items, pre = stack[-1]
        step = next(items, None)
        if step is None:
            stack.pop()
            continue
        key, value = step
        path = f"{pre}{key}"
        if isinstance(value, dict) and value:
            stack.append((iter(value.items()), path + "."))
        elif isinstance(value, dict):
            continue
        else:
            out.append({"path": path, "value": _leaf_text(value)})
    return out


@F.pandas_udf(LEAVES)
def lenient_leaves(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: leaves(parse_lenient(t)))


def leaves_col(column: str) -> Column:
    return lenient_leaves(F.col(column))


def explode_leaves(df: DataFrame, column: str, keep) -> DataFrame:
    """One row per input row and leaf of ``column``; rows without leaves vanish."""
    return df.select(*keep, F.explode(leaves_col(column)).alias("leaf")).select(
        *keep, F.col("leaf.path").alias("path"), F.col("leaf.value").alias("value")
    )


def with_leaf_map(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column``, an object as text, by a map of its leaves from path to value, as last column.

    Of a path that an object has twice, the first leaf counts. Without leaves the map is empty.
    """
    rows = df.withColumn("_leaves", leaves_col(column)).drop(column)
    unique = F.expr("filter(_leaves, (l, i) -> array_position(transform(_leaves, x -> x.path), l.path) = i + 1)")
    return rows.withColumn(column, F.map_from_entries(F.transform(unique, lambda l: F.struct(l["path"], l["value"])))).drop("_leaves")


def headers(paths, taken, column: str) -> dict[str, str]:
    """A column name for each leaf path of ``column``, unlike all others in any case.

    A path that clashes with a ``taken`` name or an earlier path is prefixed with the column it comes from, then
    numbered if that is taken, too.
    """
    used, names = {c.lower() for c in taken}, {}
    for path in paths:
        name, n = path, 2
        if name.lower() in used:
            name = f"{column}.{path}"
        while name.lower() in used:
            name, n = f"{column}.{path}#{n}", n + 1
        used.add(name.lower())
        names[path] = name
    return names
