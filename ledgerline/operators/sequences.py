"""Ordered per-key helpers that stay balanced when one key holds a large share of rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_row(df: DataFrame, key: Sequence[str], order: str, cols: Sequence[str],
                 chunk_length: int, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``cols``: the values of the previous row of the
    same key in ``order`` (null for a key's first row).

    A plain ``lag`` over ``partitionBy(key)`` sorts all of a key's rows in one task, which
    a hot key turns into a straggler.  Here rows are partitioned by key *and* a chunk of
    the order column (``order div chunk_length``): ``lag`` runs inside each chunk, and the
    first row of a chunk takes the last row of the key's previous non-empty chunk, found
    from a small per-(key, chunk) aggregate.  ``order`` must be unique within a key.
    """
    key = list(key)
    cols = list(cols)
    chunk = F.floor(F.col(order) / F.lit(int(chunk_length))).cast("bigint")
    d = df.withColumn("_chunk", chunk)
    w = Window.partitionBy(*key, "_chunk").orderBy(order)
    packed = F.struct(*[F.col(c) for c in cols])
    d = d.withColumn("_prev", F.lag(packed).over(w)).withColumn("_first", F.row_number().over(w) == 1)
    last = (d.groupBy(*key, "_chunk")
            .agg(F.max_by(packed, F.col(order)).alias("_last")))
    wk = Window.partitionBy(*key).orderBy("_chunk")
    carry = (last.withColumn("_carry", F.lag("_last").over(wk))
             .select(*key, "_chunk", "_carry"))
    d = d.join(carry, key + ["_chunk"], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    d = d.withColumn("_p", prev)
    return d.select(*df.columns, *[F.col("_p")[c].alias(prefix + c) for c in cols])


def latest_at(df: DataFrame, key: Sequence[str], order: str, marked: Column, name: str, chunk_length: int,
              strictly_before: bool = False) -> DataFrame:
    """Add ``name``: the greatest ``order`` among the ``marked`` rows of the same key that is not later
    than the row's own (or earlier than it, with ``strictly_before``); null if there is none.

    As in :func:`previous_row`, a key's rows are cut into chunks of ``order``, so that a hot key is
    spread over tasks; each chunk takes the greatest marked value of the chunks before it from a small
    per-(key, chunk) aggregate.  ``order`` is a long; rows may tie.
    """
    key = list(key)
    d = (df.withColumn("_chunk", F.floor(F.col(order) / F.lit(int(chunk_length))).cast("bigint"))
         .withColumn("_mark", F.when(marked, F.col(order))))
    inside = (Window.partitionBy(*key, "_chunk").orderBy(order)
              .rangeBetween(Window.unboundedPreceding, -1 if strictly_before else Window.currentRow))
    before = Window.partitionBy(*key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = (d.groupBy(*key, "_chunk").agg(F.max("_mark").alias("_top"))
             .select(*key, "_chunk", F.max("_top").over(before).alias("_carry")))
    return (d.withColumn("_in", F.max("_mark").over(inside)).join(carry, key + ["_chunk"], "left")
            .select(*df.columns, F.coalesce("_in", "_carry").alias(name)))
