"""Topic sources: one topic read from several clusters, and the topic schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import RAW_MESSAGES

RECORD_COLUMNS = ["msg_key", "msg_value", "topic", "kafka_partition", "kafka_offset", "arrival_ts"]


def union_sources(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Bag union of the same topic read from several sources, tagged with ``source``.

    Nothing is de-duplicated: retries, repeats and mirrored records all stay.
    """
    tagged = [df.select(F.lit(name).alias("source"), *RECORD_COLUMNS) for name, df in sources.items()]
    return reduce(DataFrame.unionByName, tagged)


def read_kafka(spark: SparkSession, bootstrap_servers: str, topic: str, cluster: str,
               streaming: bool = True, starting_offsets: str = "earliest") -> DataFrame:
    """Read a topic from a broker cluster into the raw record schema.

    Needs the Spark Kafka connector on the classpath.  Keys and values are decoded as
    UTF-8 text; the broker timestamp becomes ``arrival_ts``.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic)
          .option("startingOffsets", starting_offsets)
          .load())
    return df.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.lit(cluster).alias("cluster"),
    )


def stream_source(spark: SparkSession, address: str, cluster: str) -> DataFrame:
    """One cluster's topic as a stream.

    ``address`` is ``kafka://<brokers>/<topic>``, or a folder with Parquet files of records.
    """
    if address.startswith("kafka://"):
        brokers, topic = address.removeprefix("kafka://").rsplit("/", 1)
        return read_kafka(spark, brokers, topic, cluster)
    return spark.readStream.schema(RAW_MESSAGES).parquet(address)


__all__ = ["RAW_MESSAGES", "RECORD_COLUMNS", "union_sources", "read_kafka", "stream_source"]
