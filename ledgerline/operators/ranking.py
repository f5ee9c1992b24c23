"""Consecutive 0-based positions in a global order without a single-partition window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: str, partitions: int | None = None) -> DataFrame:
    """Add ``position``: the 0-based rank of each row in ``order`` (ties in any order).

    Rows are range-partitioned on ``order`` and numbered inside each partition; each
    partition's offset is the count of rows in the partitions before it, computed from a
    one-row-per-partition table.  The partitioned rows are checkpointed first so both
    uses see the same partitioning.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    parts = (df.repartitionByRange(n, order)
             .withColumn("_pid", F.spark_partition_id())
             .checkpoint())
    local = parts.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(order)) - 1)
    sizes = parts.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
            .withColumn("position", (F.col("_off") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_off"))
