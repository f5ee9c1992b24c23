"""Running a stream to the end of its input, and idempotent per-micro-batch outputs.

Streaming jobs here write their outputs from ``foreachBatch`` into one folder per micro-batch, named by
its number, always replacing that one folder.  Spark replays an unfinished micro-batch with the same
number after a restart, so a replay replaces its own output instead of adding to it; together with the
checkpointed source offsets this makes the outputs exactly-once.

Finished folders are merged in steps: ten into one, ten of these into one again, and so on.  So each row
is rewritten a few times only, and a reader opens at most nine folders per step, however long the stream
has run.  A merged folder counts once it is complete; until then, and after a stop in between, its parts
do.  Keyed outputs keep the newest row per key when merged.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from ..session import list_names, path_exists

EPOCH = "epoch"
MERGED = 10  # folders that are merged into one


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> None:
    """Start the query with an ``availableNow`` trigger and wait until it has read everything."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
    if query.isActive:
        query.stop()
        raise TimeoutError("stream did not catch up in time")


@contextmanager
def state_store(spark: SparkSession, provider: str):
    """Streams started within use the given state store; the session's own setting comes back afterwards."""
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    spark.conf.set(name, provider)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_epoch(df: DataFrame, path: str, batch_id: int, key: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to their folder under ``path``, replacing any earlier try.

    With ``key``, later rows stand for earlier ones of the same key.  Folders of earlier micro-batches are
    merged first: these are committed, so nothing in them changes any more.
    """
    merge_epochs(df.sparkSession, path, int(batch_id), df.schema, key)
    df.withColumn(EPOCH, F.lit(int(batch_id)).cast("bigint")).write.mode("overwrite").parquet(f"{path}/{batch_id}-{batch_id}")


def merge_epochs(spark: SparkSession, path: str, batch_id: int, schema: T.StructType, key: Sequence[str]) -> None:
    """Merge the last ten folders of each step that micro-batch ``batch_id`` completes."""
    size = MERGED
    while batch_id and batch_id % size == 0:
        first, last = batch_id - size, batch_id - 1
        parts = [(a, b) for a, b in current_folders(spark, path) if first <= a and b <= last]
        if parts and parts != [(first, last)]:
            rows = spark.read.schema(T.StructType([*schema, T.StructField(EPOCH, T.LongType())])).parquet(*[f"{path}/{a}-{b}" for a, b in parts])
            if key:
                newest = F.max_by(F.struct("*"), EPOCH).alias("_r")
                rows = rows.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(newest).select("_r.*").sortWithinPartitions(*key)
            else:
                rows = rows.hint("rebalance")
            rows.write.mode("overwrite").parquet(f"{path}/{first}-{last}")
        size *= MERGED


def current_folders(spark: SparkSession, path: str) -> list[tuple[int, int]]:
    """First and last micro-batch of the folders to read: merged ones where complete, else their parts."""
    spans = [tuple(map(int, name.split("-"))) for name in list_names(spark, path) if re.fullmatch(r"\d+-\d+", name)]
    found, done = [], -1
    for first, last in sorted(spans, key=lambda s: (s[0], -s[1])):
        if first > done and path_exists(spark, f"{path}/{first}-{last}/_SUCCESS"):
            found.append((first, last))
            done = last
    return found


def written_once(df: DataFrame, path: str) -> DataFrame:
    """``df`` as the first run of a stream wrote it to ``path``; later runs read the same rows.

    The micro-batches then read a finished table instead of computing ``df`` each time.
    """
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of an output folder, with the number of their micro-batch in ``epoch``.

    ``schema`` is the DDL of the rows as written, without ``epoch``.
    """
    full = f"{schema}, {EPOCH} bigint"
    folders = [f"{path}/{a}-{b}" for a, b in current_folders(spark, path)]
    return spark.read.schema(full).parquet(*folders) if folders else spark.createDataFrame([], full)


def newest_per_key(df: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The values of the newest epoch for each key."""
    packed = F.max_by(F.struct(*values), EPOCH).alias("_v")
    return df.groupBy(*key).agg(packed).select(*key, *[F.col("_v")[v].alias(v) for v in values])
