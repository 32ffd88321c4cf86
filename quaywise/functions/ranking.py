"""Global ordering helpers that avoid a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaywise.session import shared_dir


def global_row_number(df: DataFrame, order_cols, name: str = "rank", kind: str = "int") -> DataFrame:
    """1-based row number over a total order, computed in parallel.

    Rows are range-partitioned by the order, numbered within each partition,
    and shifted by the counts of the partitions before them; only one count per
    partition is shared, never the rows. The partitioned rows are checkpointed,
    so that numbers and counts come from the same partitions.
    """
    shared_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    parts = df.repartitionByRange(*cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*cols)))
    counts = local.groupBy("_part").agg(F.max("_local").alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).select("_part", "_offset")
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_local") + F.col("_offset")).cast(kind))
        .drop("_part", "_local", "_offset")
    )


def with_neighbour(df: DataFrame, order_cols, columns, name: str, step: int = 1) -> DataFrame:
    """Add ``name``: a struct of ``columns`` of the row ``step`` places further on in a total order (or back, if negative).

    NULL where there is no such row. Also adds ``place``, the row's own place from 1. Rows are matched by place, so a group
    that holds a large share of all rows is spread over as many tasks as any other.
    """
    placed = global_row_number(df, order_cols, "place", "bigint")
    other = placed.select((F.col("place") - step).alias("place"), F.struct(*columns).alias(name))
    return placed.join(other, "place", "left")


def with_greatest_before(df: DataFrame, order_cols, value, name: str) -> DataFrame:
    """Add ``name``: the greatest ``value`` of all rows before each row in a total order, NULL if there is none.

    Rows are range-partitioned by the order; of each partition only its greatest value is shared. To stay within groups,
    let ``value`` be a struct that begins with the columns of the group and the order begin with them, too.
    """
    shared_dir(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    parts = df.withColumn("_value", value).repartitionByRange(*cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.groupBy("_part").agg(F.max("_value").alias("_most")).select("_part", F.max("_most").over(earlier).alias("_carried"))
    within = Window.partitionBy("_part").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    joined = parts.withColumn("_own", F.max("_value").over(within)).join(F.broadcast(carried), "_part")
    return joined.withColumn(name, F.greatest("_own", "_carried")).drop("_value", "_part", "_own", "_carried")
