"""Small helpers that the corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaywise import session

saved = session.saved


def addressed(df: DataFrame) -> tuple[DataFrame, F.Column]:
    """``df`` as stored rows, and a column that tells its rows apart, repeated ones too.

    The address is a row's file and number in it, so rows of Parquet files, filtered or not, need no copy; other frames
    are stored first. A frame made by joining stored tables must be stored by the caller.
    """
    address = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        df.select(address)
    except AnalysisException:  # not read from files
        df = saved(df, "rows")
    return df, address


def packed(df: DataFrame) -> F.Column:
    """All columns of ``df`` as one, out of the way of other names."""
    return F.struct(*[F.col(quoted(c)).alias(f"c{i}") for i, c in enumerate(df.columns)])


def restored(df: DataFrame, like: DataFrame, column: str = "_doc") -> DataFrame:
    """The columns of ``like`` from a packed one."""
    return df.select([F.col(column)[f"c{i}"].alias(c) for i, c in enumerate(like.columns)])


def replaced(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator is about to add under the same names (in any case)."""
    taken = {name.lower() for name in names}
    return df.select([F.col(quoted(c)) for c in df.columns if c.lower() not in taken])


def quoted(column: str) -> str:
    """A column name that Spark takes literally, dots and backticks included."""
    return "`" + column.replace("`", "``") + "`"


def spare(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not have."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"{stem}_{uuid.uuid4().hex[:8]}"
    return name


def text_digest(text) -> F.Column:
    """128 bits that stand for a text in joins and groupings; a null text counts as empty."""
    return F.unhex(F.md5(F.encode(F.coalesce(text, F.lit("")), "UTF-8")))


def slices(batches: Iterator[pd.DataFrame], rows: int = 256) -> Iterator[pd.DataFrame]:
    """The same rows some hundred at a time, so that what is worked out for them takes little room."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.iloc[start : start + rows]


def packs(sizes: Iterator[int], most: int) -> Iterator[tuple[int, int]]:
    """Cut a run of items into ranges whose sizes sum to at most ``most`` (or that hold one item)."""
    start, total, stop = 0, 0, 0
    for stop, size in enumerate(sizes):
        if total and total + size > most:
            yield start, stop
            start, total = stop, 0
        total += size
    if total or stop or start:
        yield start, stop + 1
