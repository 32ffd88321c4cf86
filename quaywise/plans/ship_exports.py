"""Jobs over raw ship exports whose ``ship_info`` column holds an object as text."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaywise.functions.text import collapse_ws
from quaywise.operators.markup import clean_key, clean_value
from quaywise.operators.nested import explode_leaves, headers, with_leaf_map
from quaywise.plans.exports import read_string_csv
from quaywise.session import run_dir
from quaywise.sources.sinks import write_csv, write_record_csv
from quaywise.sources.stored import read_table

CARRIED = ("call_no", "vessel", "port", "exported_at")


def ship_info_leaves(spark: SparkSession, root: str) -> DataFrame:
    """Leaf values of each export row's ship_info, by dotted key path."""
    exports = read_table(spark, root, "ship_exports")
    return explode_leaves(exports, "ship_info", CARRIED)


def repair(df: DataFrame, target: str, column: str = "ship_info") -> DataFrame:
    """Write a headed CSV in which ``column`` is expanded into one column per leaf, however many there are.

    The new columns stand last, in order of first appearance. Without the column the rows pass through unchanged. Returns
    the rows with the leaves as a map. Only the distinct leaf paths reach Spark's driver, for the header.
    """
    if column not in df.columns:
        write_csv(df, target)
        return df
    stored = run_dir(df.sparkSession, "leaf_maps")
    with_leaf_map(df, column).select(F.monotonically_increasing_id().alias("_row"), "*").write.parquet(stored)
    rows = df.sparkSession.read.parquet(stored)
    leaves = rows.select("_row", F.posexplode(column).alias("pos", "path", "value"))
    first = leaves.groupBy("path").agg(F.min(F.struct("_row", "pos")).alias("first")).orderBy("first")
    rows = rows.drop("_row")
    write_record_csv(rows, target, column, headers([r.path for r in first.collect()], rows.columns[:-1], column))
    return rows


def repair_csv(spark: SparkSession, source: str, target: str, column: str = "ship_info") -> DataFrame:
    """Repair a CSV file set into a new location, never over the source."""
    if posixpath.normpath(source) == posixpath.normpath(target):
        raise ValueError("the repaired CSV must not overwrite its source")
    return repair(read_string_csv(spark, source), target, column)


def repair_ship_csv(spark: SparkSession, root: str) -> DataFrame:
    """The stored ship export with ship_info expanded, written as CSV."""
    target = posixpath.join(run_dir(spark, "ship_csv"), "repaired")
    return repair(read_table(spark, root, "ship_exports"), target)


def register_of(exports: DataFrame) -> DataFrame:
    """Each vessel's attributes with their newest values; ``exports`` has vessel, exported_at and ship_info.

    Keys and values are cleaned; vessel names that differ in case and spacing are one. Of values exported at the same time
    the greatest counts, so that neither repeated rows nor their order matter.
    """
    leaves = explode_leaves(exports.where("vessel is not null"), "ship_info", ("vessel", "exported_at"))
    named = leaves.select(F.upper(collapse_ws(F.col("vessel"))).alias("name"), clean_key(F.col("path")).alias("attribute"), clean_value(F.col("value")).alias("value"), "exported_at")
    newest = named.where("name != ''").groupBy("name", "attribute").agg(F.max(F.struct("exported_at", "value")).alias("newest"), F.count_distinct("value").alias("n_values"))
    return newest.select("name", "attribute", "newest.value", "newest.exported_at", "n_values")


def ship_register(spark: SparkSession, source: str) -> DataFrame:
    """A register of vessel attributes from a raw CSV export."""
    return register_of(read_string_csv(spark, source, required=("vessel", "exported_at", "ship_info")))
