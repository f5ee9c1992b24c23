"""Publishing records to a topic, with a folder sink when no broker is configured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish(spark: SparkSession, records: DataFrame, folder: str, bootstrap_servers: str | None = None,
            topic: str | None = None) -> DataFrame:
    """Write ``(key, value)`` records to ``topic`` with ``acks=all``, or to ``folder``.

    The topic write needs the Spark Kafka connector.  Without a topic the records go to
    ``folder`` as Parquet with the same content.  Returns the records as written.
    """
    if bootstrap_servers and topic:
        (records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
         .write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("kafka.acks", "all")
         .option("topic", topic)
         .save())
        return records
    records.select("key", "value").write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
