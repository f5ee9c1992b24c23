"""The keyed store as sorted files whose key ranges do not overlap.

A run writes only the files that its changes touch.  Its catalog lists these and the untouched files of
the run before, wherever they lie, so no run rewrites or deletes what an earlier one wrote, and a run that
was stopped leaves the store before it whole.  A range of keys is read from the files that can hold it.

``<folder>/parts`` has the files of one run, ``<folder>/catalog`` one row per file of the store, and
``<folder>/applied`` the last sequence number of the mutation log that the store contains.  The catalog
is small (one row per file, so some 400,000 rows for 100 TB in files of 256 MB) and is written last but
for the sequence number.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.store import CELL

CELLS_DDL = "row_key string, family string, qualifier string, value string"
CATALOG_DDL = "file string, first struct<row_key: string, family: string, qualifier: string>, last_key string, n bigint"


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file: its path, its first cell, its last row key and its number of cells."""
    return spark.read.schema(CATALOG_DDL).parquet(f"{folder}/catalog")


def applied_to(spark: SparkSession, folder: str) -> int | None:
    """The last sequence number that the store contains; None if no log was applied."""
    return spark.read.schema("seq bigint").parquet(f"{folder}/applied").first()[0]


def _cells(spark: SparkSession, files: list[str]) -> DataFrame:
    """Cells of the files.  The store keeps one version of each, numbered 0 for the operators that ask for it."""
    cells = spark.read.schema(CELLS_DDL).parquet(*files) if files else spark.createDataFrame([], CELLS_DDL)
    return cells.select(*CELL, F.lit(0).cast("bigint").alias("version"), "value")


def read_store(spark: SparkSession, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Cells with ``start <= row_key < end`` (text order; None: open), from the files that can hold them."""
    inside = F.lit(True)
    files, keys = inside, inside
    if start is not None:
        files, keys = files & (F.col("last_key") >= start), keys & (F.col("row_key") >= start)
    if end is not None:
        files, keys = files & (F.col("first.row_key") < end), keys & (F.col("row_key") < end)
    return _cells(spark, [r.file for r in catalog(spark, folder).where(files).select("file").collect()]).where(keys)


def _number(starts: list[tuple[str, str, str]], numbers: list[int]) -> Column:
    """The number given to the file whose range holds a cell; a range ends where the next one starts."""
    @F.pandas_udf("int")
    def number(row_key: pd.Series, family: pd.Series, qualifier: pd.Series) -> pd.Series:
        return pd.Series([numbers[max(bisect_right(starts, cell) - 1, 0)] for cell in zip(row_key, family, qualifier)], dtype="int32")

    return number(*CELL) if starts else F.lit(0)


def write_store(cells: DataFrame, folder: str, seq: int | None = None, files: int | None = None,
                stretch: Column | None = None, kept: DataFrame | None = None) -> None:
    """Write ``cells`` (one row per cell) sorted into ``folder``, beside the ``kept`` catalog rows of other files.

    No file reaches over two values of ``stretch``, a number that rises with the cells.  Spark sizes the
    files by the session's advisory partition size unless their number is given.  Cuts may lie within a
    row, so a row with very many columns is no burden for one task.
    """
    spark, order = cells.sparkSession, ["stretch", *CELL]
    placed = cells.select(*CELL, "value", (F.lit(0) if stretch is None else stretch).alias("stretch"))
    spread = placed.repartitionByRange(files, *order) if files else placed.repartitionByRange(*order)
    spread.sortWithinPartitions(*order).write.partitionBy("stretch").mode("errorifexists").parquet(f"{folder}/parts")
    path = F.concat(F.lit(f"{folder}/parts/stretch="), "stretch", F.lit("/"), "_metadata.file_name")
    written = (spark.read.schema(f"{CELLS_DDL}, stretch int").parquet(f"{folder}/parts").groupBy(path.alias("file"))
               .agg(F.min(F.struct(*CELL)).alias("first"), F.max("row_key").alias("last_key"), F.count("*").alias("n")))
    listed = written.unionByName(kept) if kept is not None else written
    listed.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/catalog")
    spark.createDataFrame([(seq,)], "seq bigint").coalesce(1).write.mode("errorifexists").parquet(f"{folder}/applied")


Change = Callable[[DataFrame, DataFrame], DataFrame]


def create_store(cells: DataFrame, log: DataFrame, folder: str, change: Change, files: int | None = None) -> None:
    """Write the store that ``change(cells, log)`` gives, with the log's last sequence number."""
    last = log.agg(F.max("seq")).first()[0]
    write_store(change(cells, log.where(F.col("seq") <= last) if last is not None else log), folder, last, files)


def update_store(previous: str, log: DataFrame, folder: str, change: Change, files: int | None = None) -> None:
    """Write the store that ``previous`` becomes with the mutations behind its last applied sequence number.

    So applying a log twice changes nothing.  ``change(cells, mutations)`` gives the new cells of the
    touched files, and may not change cells without a mutation.  Sequence numbers rise with time: a log
    may grow at its end only.
    """
    spark = log.sparkSession
    done = applied_to(spark, previous)
    new = log if done is None else log.where(F.col("seq") > done)
    last = new.agg(F.max("seq")).first()[0]
    listed = catalog(spark, previous).orderBy("first").collect()
    starts = [tuple(r["first"]) for r in listed]
    if last is None:
        touched, fresh = set(), _cells(spark, [])
    else:
        new = new.where(F.col("seq") <= last)
        touched = {r.file for r in new.select(_number(starts, list(range(len(starts)))).alias("file")).distinct().collect()}
        fresh = change(_cells(spark, [r.file for i, r in enumerate(listed) if i in touched]), new)
    # new files may join neighbours, but not reach over an untouched file
    stretches = list(accumulate(int(i not in touched) for i in range(len(listed))))
    kept = spark.createDataFrame([r for i, r in enumerate(listed) if i not in touched], CATALOG_DDL)
    write_store(fresh, folder, done if last is None else last, files, _number(starts, stretches), kept)
