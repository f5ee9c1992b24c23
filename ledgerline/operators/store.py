"""Keyed-store maintenance on ordinary tables.

The store is a long table of cell versions ``(row_key, family, qualifier, version, value)``.
A read sees the newest version of each cell.  Changes arrive as a mutation log
``(seq, row_key, family, qualifier, op, value)``.  Every job here returns a new DataFrame;
writers put it in a new location, never over the table being read.

All jobs are aggregations keyed by cell (or by row), so Spark combines map-side before
shuffling: a hot row or counter collapses to one partial row per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import INTEGER_PATTERN, as_long

CELL = ["row_key", "family", "qualifier"]

# Qualifiers whose values are declared as 64-bit integers.
LONG_QUALIFIERS = ["create_time", "login_time", "all_time", "all_num", "total"]

# The columns the login-age and signup-matching jobs write, as (family, qualifier).
JOB_COLUMNS = [
    ("event_record", "create_time"),
    ("event_record", "login_time"),
    ("event_record", "all_time"),
    ("event_record", "all_num"),
    ("event_record", "avg_time"),
    ("temp_record", "create_time"),
]


def normalized_op(op: Column) -> Column:
    return F.lower(F.trim(op))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Newest value of each cell: ``(row_key, family, qualifier, version, value)``.

    Rows equal in cell and version are copies, so the choice among them is immaterial.
    """
    return (cells.groupBy(*CELL)
            .agg(F.max_by(F.struct("version", "value"), "version").alias("_v"))
            .select(*CELL, F.col("_v.version").alias("version"), F.col("_v.value").alias("value")))


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """Per (row_key, family), a map from qualifier to the newest value of that cell."""
    latest = latest_cells(cells)
    return (latest.groupBy("row_key", "family")
            .agg(F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("cells")))


def rows_to_cells(cells: DataFrame, long_qualifiers: Sequence[str] = tuple(LONG_QUALIFIERS)) -> DataFrame:
    """One record per distinct cell version, with the value as text and as a typed long.

    ``value_long`` follows the column's declared type: integer columns read the text as
    a 64-bit integer (0 when it is not one); other columns give null.
    """
    distinct = cells.groupBy(*CELL, "version").agg(F.max("value").alias("value_text"))
    typed = F.when(F.col("qualifier").isin(*long_qualifiers),
                   F.coalesce(as_long(F.col("value_text")), F.lit(0).cast("bigint")))
    return distinct.withColumn("value_long", typed.cast("bigint"))


def puts(mutations: DataFrame) -> DataFrame:
    return mutations.where((normalized_op(F.col("op")) == "put") & F.col("value").isNotNull())


def upsert_rows(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Newest value per cell after applying puts; the put with the highest seq wins.

    Stored values and puts are unioned with a priority and reduced in one aggregation,
    so there is a single shuffle keyed by cell and no join.
    """
    stored = latest_cells(cells).select(*CELL, F.lit(0).alias("_src"), F.lit(0).cast("bigint").alias("_seq"),
                                        "value")
    new = puts(mutations).select(*CELL, F.lit(1).alias("_src"), F.col("seq").alias("_seq"), "value")
    return (stored.unionByName(new)
            .groupBy(*CELL)
            .agg(F.max_by("value", F.struct("_src", "_seq")).alias("value")))


def scan_key_range(cells: DataFrame, start: str | None, end: str | None,
                   columns: Sequence[str] = ("all_time", "all_num"),
                   family: str = "event_record") -> DataFrame:
    """Rows with ``start <= row_key < end`` (text order) holding any of ``columns``.

    The range and family predicates reach the Parquet scan as pushed filters.
    """
    cond = (F.col("family") == family) & F.col("qualifier").isin(*columns)
    if start is not None:
        cond = cond & (F.col("row_key") >= F.lit(start))
    if end is not None:
        cond = cond & (F.col("row_key") < F.lit(end))
    latest = latest_cells(cells.where(cond))
    aggs = [F.max(F.when(F.col("qualifier") == c, F.col("value"))).alias(c) for c in columns]
    return latest.groupBy("row_key").agg(*aggs)


def delete_requests(mutations: DataFrame) -> DataFrame:
    return mutations.where(normalized_op(F.col("op")) == "delete").select(*CELL)


def delete_by_keys(cells: DataFrame, mutations: DataFrame) -> DataFrame:
    """Store rows left after removing every version of each cell named by a delete."""
    return cells.join(delete_requests(mutations).distinct(), CELL, "left_anti")


def purge_columns(cells: DataFrame, columns: Iterable[tuple[str, str]] = tuple(JOB_COLUMNS)) -> DataFrame:
    """Store rows of every column except the purged (family, qualifier) pairs."""
    cond = F.lit(False)
    for fam, qual in columns:
        cond = cond | ((F.col("family") == fam) & (F.col("qualifier") == qual))
    return cells.where(~cond)


def purge_delivery_channel(cells: DataFrame, channel: str = "direct") -> DataFrame:
    """Store rows of every family except the delivery channel's."""
    return cells.where(F.col("family") != channel)


def integer_increments(mutations: DataFrame) -> DataFrame:
    return mutations.where((normalized_op(F.col("op")) == "increment")
                           & F.col("value").rlike(INTEGER_PATTERN)
                           & F.col("value").try_cast("bigint").isNotNull())


def stored_counters(cells: DataFrame, family: str = "counter", qualifier: str = "total") -> DataFrame:
    """Stored counter totals ``(key, total)``; a stored value that is not an integer counts as 0."""
    sel = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return latest_cells(cells.where(sel)).select(
        F.col("row_key").alias("key"), F.coalesce(as_long(F.col("value")), F.lit(0).cast("bigint")).alias("total"))


def increment_counters(cells: DataFrame, mutations: DataFrame, family: str = "counter",
                       qualifier: str = "total") -> DataFrame:
    """Stored totals plus every integer increment; a new key starts at zero.

    Stored totals and increments are unioned and summed in one aggregation, which Spark
    combines map-side: a hot counter shuffles one partial sum per task.
    """
    sel = (F.col("family") == family) & (F.col("qualifier") == qualifier)
    stored = stored_counters(cells, family, qualifier).select("key", F.col("total").cast("decimal(38,0)").alias("d"))
    incs = integer_increments(mutations.where(sel)).select(
        F.col("row_key").alias("key"), F.col("value").try_cast("bigint").cast("decimal(38,0)").alias("d"))
    return (stored.unionByName(incs).groupBy("key")
            .agg(F.sum("d").cast("bigint").alias("total")))


def counter_increments(mutations: DataFrame, family: str = "counter", qualifier: str = "total") -> DataFrame:
    """The integer increments of one counter column."""
    return integer_increments(mutations.where((F.col("family") == family) & (F.col("qualifier") == qualifier)))


def counter_cells(cells: DataFrame, mutations: DataFrame, family: str = "counter", qualifier: str = "total") -> DataFrame:
    """The totals of :func:`increment_counters` as store cells."""
    return increment_counters(cells, mutations, family, qualifier).select(
        F.col("key").alias("row_key"), F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
        F.col("total").cast("string").alias("value"))


# Sequence numbers per pre-aggregation block of increments (see apply_store_mutations).
SEQ_BLOCK = 1 << 16


def apply_store_mutations(cells: DataFrame, mutations: DataFrame, seq_block: int = SEQ_BLOCK) -> DataFrame:
    """New store state after applying puts, deletes and increments in seq order.

    Per cell, the last put (with a value) or delete resets the cell; increments after it
    add to the reset value read as an integer (absent or non-integer counts as 0) and the
    sum is stored as decimal text.  With no reset, increments add to the stored value.

    The last reset per cell comes from one aggregation.  Increments are first summed per
    (cell, block of ``seq_block`` sequence numbers) with map-side combining, so a counter
    receiving a large share of all increments shuffles a handful of partial sums; a block
    lying wholly after the cell's last reset counts whole, one wholly before counts
    nothing, and only the one block that straddles the reset is summed again from its
    raw increments.
    """
    m = mutations.withColumn("_op", normalized_op(F.col("op")))
    resets = (m.where(((F.col("_op") == "put") & F.col("value").isNotNull()) | (F.col("_op") == "delete"))
              .select(*CELL, F.col("seq").alias("_seq"), F.col("_op"), "value"))
    stored = latest_cells(cells).select(*CELL, F.lit(None).cast("bigint").alias("_seq"),
                                        F.lit("put").alias("_op"), "value")
    # The newest reset per cell; a stored value only counts where no mutation reset the cell.
    last_reset = (resets.unionByName(stored)
                  .groupBy(*CELL)
                  .agg(F.max_by(F.struct("_op", "value", "_seq"),
                                F.coalesce(F.col("_seq"), F.lit(-(1 << 62)).cast("bigint"))).alias("_r"))
                  .select(*CELL, F.col("_r._op").alias("reset_op"), F.col("_r.value").alias("reset_value"),
                          F.col("_r._seq").alias("reset_seq")))
    incs = (integer_increments(m)
            .select(*CELL, "seq", F.col("value").try_cast("bigint").cast("decimal(38,0)").alias("inc"),
                    F.floor(F.col("seq") / seq_block).cast("bigint").alias("_block")))
    blocks = (incs.groupBy(*CELL, "_block")
              .agg(F.sum("inc").alias("block_sum"), F.min("seq").alias("lo"), F.max("seq").alias("hi"))
              .join(last_reset.select(*CELL, "reset_seq"), CELL, "left"))
    whole = (blocks.where(F.col("reset_seq").isNull() | (F.col("lo") > F.col("reset_seq")))
             .select(*CELL, F.col("block_sum").alias("part")))
    straddling = blocks.where((F.col("lo") <= F.col("reset_seq")) & (F.col("hi") > F.col("reset_seq")))
    partial = (incs.join(straddling.select(*CELL, "_block", "reset_seq"), CELL + ["_block"])
               .where(F.col("seq") > F.col("reset_seq"))
               .select(*CELL, F.col("inc").alias("part")))
    after = (whole.unionByName(partial).groupBy(*CELL)
             .agg(F.sum("part").alias("inc_sum")))
    joined = last_reset.join(after, CELL, "full_outer")
    base_value = F.when(F.col("reset_op") == "put", F.col("reset_value"))
    base_int = F.coalesce(as_long(base_value).cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    value = (F.when(F.col("inc_sum").isNotNull(), (base_int + F.col("inc_sum")).cast("decimal(38,0)").cast("string"))
             .otherwise(base_value))
    return joined.select(*CELL, value.alias("value")).where(F.col("value").isNotNull())
