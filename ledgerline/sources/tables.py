"""Declared schemas of the input tables and a reader that never infers.

Every job reads its inputs through :func:`read_table`, which applies the declared schema,
so a column that changed type upstream fails loudly instead of silently re-typing the
whole pipeline, and the Parquet scan only reads the columns a plan actually uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_MESSAGES = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("cluster", T.StringType()),
])

PROBE_MESSAGES = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

SNAPSHOT_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line", T.StringType()),
])

STORE_CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("value", T.StringType()),
])

STORE_MUTATIONS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("issued_ts", T.TimestampType()),
])

PROFILE_JSON = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line", T.StringType()),
])

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])

SCHEMAS = {
    "raw_messages": RAW_MESSAGES,
    "backlog_messages": RAW_MESSAGES,
    "probe_messages": PROBE_MESSAGES,
    "snapshot_lines": SNAPSHOT_LINES,
    "store_cells": STORE_CELLS,
    "store_mutations": STORE_MUTATIONS,
    "profile_json": PROFILE_JSON,
    "documents": DOCUMENTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables whose rows carry long texts that the jobs parse (CPU-bound per row).
TEXT_HEAVY = {"raw_messages", "backlog_messages", "documents"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    With the session setting ``ledgerline.spread`` = true, text-heavy tables are dealt out over
    the cluster's cores first: for a few files of one large row group each.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
    if name in TEXT_HEAVY and spark.conf.get("ledgerline.spread", "false") == "true":
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its declared schema.

    The table may be one file or a folder of part files, as :func:`read_table` takes both.  The file
    source accepts a single file only through a pattern.  New files dropped into the table's folder, or
    named ``<name>*.parquet`` beside it, are picked up by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
