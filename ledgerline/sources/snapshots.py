"""Snapshot text folders: read lines with their file path, write gzip lines under a date, list the dates written."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import path_exists


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``(file_path, line)`` for every text line under ``paths`` (plain or gzip)."""
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.option("recursiveFileLookup", "true").text(list(paths))
    return df.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def write_lines(spark: SparkSession, lines: DataFrame, folder: str) -> None:
    """Write a ``line`` column as gzip text files into ``folder``; an existing folder is refused."""
    if path_exists(spark, folder):
        raise FileExistsError(f"snapshot target exists: {folder}")
    lines.select("line").write.mode("errorifexists").option("compression", "gzip").text(folder)


def record_date(spark: SparkSession, out: str, layer: str, day: dt.date) -> None:
    """Note in the small catalog ``<out>/dates`` that the snapshot of ``day`` is complete."""
    spark.createDataFrame([(layer, day)], "layer string, snapshot_date date").coalesce(1).write.mode("append").parquet(f"{out}/dates")


def recorded_dates(spark: SparkSession, out: str, layer: str) -> DataFrame:
    """Dates of ``layer`` in the catalog of ``out``, each once; none if nothing was written there."""
    if not path_exists(spark, f"{out}/dates/_SUCCESS"):
        return spark.createDataFrame([], "snapshot_date date")
    dates = spark.read.schema("layer string, snapshot_date date").parquet(f"{out}/dates")
    return dates.where(F.col("layer") == layer).select("snapshot_date").distinct()
