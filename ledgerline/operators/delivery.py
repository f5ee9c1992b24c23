"""Delivery log: which probe message was processed in which batch.

A probe message ``a:b`` (sequence ``a`` from sender ``b``) received in batch ``k`` is
recorded under row key ``b:a:k`` with value ``batch :b``, filed under the source channel.
Keying on the batch number rather than the wall clock makes a replayed batch rewrite the
same rows, while a true redelivery in a later batch stays visible as a new row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_trimmed
from ..functions.timefmt import bucket_index

DELIVERY_DDL = "row_key string, channel string, value string, batch_id bigint"
REJECTS_DDL = "batch_id bigint, kafka_partition int, kafka_offset bigint, msg_value string"
COUNTS_DDL = "batch_id bigint, n bigint"


def with_batch(probe: DataFrame, interval_s: int = 2) -> DataFrame:
    """Add ``batch_id = floor(epoch seconds of arrival / interval)``."""
    return probe.withColumn("batch_id", bucket_index(F.col("arrival_ts"), interval_s))


def _split(probe: DataFrame) -> DataFrame:
    return (probe.withColumn("_f", split_trimmed(F.col("msg_value"), ":"))
            .withColumn("_ok", F.size("_f") >= 2))


def delivery_rows(batched: DataFrame, channel: str = "direct") -> DataFrame:
    """Delivery rows of batched probe messages, repeats within a batch collapsed."""
    s = _split(batched).where(F.col("_ok"))
    a = F.get(F.col("_f"), 0)
    b = F.get(F.col("_f"), 1)
    rows = s.select(F.concat_ws(":", b, a, F.col("batch_id").cast("string")).alias("row_key"),
                    F.lit(channel).alias("channel"),
                    F.concat(F.lit("batch :"), b).alias("value"),
                    "batch_id")
    # row_key determines value and batch_id, so a full-row distinct is the per-key collapse
    return rows.distinct()


def delivery_rejects(batched: DataFrame) -> DataFrame:
    """Probe messages with fewer than two fields."""
    return (_split(batched).where(~F.col("_ok"))
            .select("batch_id", "kafka_partition", "kafka_offset", "msg_value"))


def batch_message_count(batched: DataFrame) -> DataFrame:
    """Messages received per batch, repeats and rejects included."""
    return batched.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"))


def delivery_records(probe: DataFrame, interval_s: int = 2, channel: str = "direct") -> DataFrame:
    return delivery_rows(with_batch(probe, interval_s), channel)
