"""Data-quality jobs over the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, quality
from ..operators.field_catalog import payload_field_catalog as field_catalog
from ..session import checkpoint_base
from ..sources.tables import read_table


def late_arrival_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly lateness of account events: percentiles, early arrivals, rows beyond a day."""
    return quality.late_arrival_profile(read_table(spark, base_dir, "raw_messages"))


def redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per probe sender: messages, redelivered messages and extra deliveries."""
    return quality.redelivery_report(read_table(spark, base_dir, "probe_messages"))


def envelope_quality_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per source cluster, topic and arrival hour: envelope rejects and degraded records."""
    return quality.envelope_quality_by_source(read_table(spark, base_dir, "raw_messages"))


def payload_field_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data dictionary of event payloads: fields per message name with type, frequency and first and last time."""
    checkpoint_base(spark)  # very deeply nested payloads are checkpointed on the way
    envelopes = ingest.parse_envelopes(read_table(spark, base_dir, "raw_messages"))
    decoded = ingest.with_event_time(ingest.with_payload(envelopes))
    return field_catalog(decoded.where(F.col("payload_json").isNotNull()))
