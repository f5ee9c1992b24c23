"""Data-quality views of the topics: lateness, redeliveries and envelope health per source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import bucket_start, epoch_seconds
from . import delivery as dl
from .ingest import envelope_columns, parse_envelopes, split_envelopes, with_event_time, with_payload

HOUR_S = 3600

# Lateness beyond which a streaming aggregate with a one-day allowance would drop a row.
ALLOWANCE_S = 86_400


def late_arrival_profile(raw: DataFrame, accuracy: int = 10_000, allowance_s: int = ALLOWANCE_S) -> DataFrame:
    """Per hour of publish time: how late messages arrive (whole arrival second minus publish second).

    ``p50``/``p90``/``p99`` are approximate percentiles (rank error 1/accuracy); ``early``
    counts messages that arrive before their publish time and ``beyond_allowance`` those
    later than the allowance.
    """
    env = with_event_time(parse_envelopes(raw)).where(F.col("published_s").isNotNull())
    late = env.select(bucket_start(F.col("published_s"), HOUR_S).alias("hour_s"),
                      (epoch_seconds(F.col("arrival_ts")) - F.col("published_s")).alias("late_s"))
    q = F.percentile_approx("late_s", [0.5, 0.9, 0.99], accuracy)
    return (late.groupBy("hour_s")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"), F.max("late_s").alias("max_late_s"),
                 F.count(F.when(F.col("late_s") < 0, 1)).alias("early"),
                 F.count(F.when(F.col("late_s") > allowance_s, 1)).alias("beyond_allowance"))
            .select("hour_s", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"), "max_late_s", "early", "beyond_allowance"))


def redelivery_report(probe: DataFrame, interval_s: int = 2) -> DataFrame:
    """Per sender: messages, those delivered in more than one batch, and the extra deliveries.

    ``max_gap_s`` is the longest time between the first and last arrival of one message.
    """
    batched = dl.with_batch(probe, interval_s)
    f = F.split(F.rtrim(F.col("msg_value"), F.lit(":")), ":", -1)
    good = (batched.withColumn("_f", f).where(F.size("_f") >= 2)
            .select(F.get(F.col("_f"), 1).alias("sender"), F.get(F.col("_f"), 0).alias("seq"), "batch_id",
                    "arrival_ts"))
    per_msg = (good.groupBy("sender", "seq")
               .agg(F.count_distinct("batch_id").alias("batches"),
                    (F.unix_micros(F.max("arrival_ts")) - F.unix_micros(F.min("arrival_ts"))).alias("_gap_us")))
    return (per_msg.groupBy("sender")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count(F.when(F.col("batches") > 1, 1)).alias("redelivered"),
                 F.sum(F.col("batches") - 1).alias("extra_deliveries"),
                 F.floor(F.max("_gap_us") / 1_000_000).cast("bigint").alias("max_gap_s")))


def envelope_quality_by_source(raw: DataFrame) -> DataFrame:
    """Per cluster, topic and arrival hour: records, rejected envelopes by reason, unreadable
    publish times and payloads that fell back to text."""
    env = split_envelopes(raw).select("cluster", "topic", "arrival_ts", "reject_reason", *envelope_columns())
    env = with_event_time(with_payload(env))
    valid = F.col("reject_reason").isNull()
    return (env.groupBy("cluster", "topic", bucket_start(epoch_seconds(F.col("arrival_ts")), HOUR_S).alias("hour_s"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("reject_reason") == "field_count", 1)).alias("bad_field_count"),
                 F.count(F.when(F.col("reject_reason") == "short_payload", 1)).alias("short_payload"),
                 F.count(F.when(valid & F.col("published_s").isNull(), 1)).alias("bad_publish_time"),
                 F.count(F.when(valid & F.col("payload_text").isNotNull(), 1)).alias("text_payload")))
