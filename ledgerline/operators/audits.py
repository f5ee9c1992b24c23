"""Audits of a cumulative snapshot against its inputs, in one pass.

``old`` is the previous cumulative snapshot, ``cur`` the day's input and ``new`` the
merged result.  ``a - b`` below means a left anti join: every row of ``a`` whose key has
no match in ``b``, duplicates kept.

Key audit (must all be 0 after a correct merge):
  cur_not_new           rows of cur whose id is not in new
  new_not_cur_not_old   rows of new whose id is in neither cur nor old
  old_not_new           rows of old whose id is not in new
  new_not_old_not_cur   the same as the second, taken the other way round
Row audit, comparing whole (id, value) pairs:
  added_or_changed      rows of new whose pair is not in old
  unexplained           of those, rows whose pair is not in cur either (must be 0)
  updated               added_or_changed minus the rows of new whose id is new

Instead of one anti join per count, the three inputs are tagged and unioned, counted per
(id, value) and per id, and the counts are summed with conditions: two aggregations over
one shuffle input, whatever the number of audit counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_COUNTS = ["cur_not_new", "new_not_cur_not_old", "old_not_new", "new_not_old_not_cur"]
ROW_COUNTS = ["added_or_changed", "unexplained"]
ALL_COUNTS = KEY_COUNTS + ROW_COUNTS + ["updated"]


def _tagged(old: DataFrame, cur: DataFrame, new: DataFrame, group: Sequence[str]) -> DataFrame:
    def tag(df, side):
        copies = F.col("copies") if "copies" in df.columns else F.lit(1)
        return df.select(*group, "id", "value", *[(copies if s == side else F.lit(0)).alias(s) for s in "ocn"])
    return tag(old, "o").unionByName(tag(cur, "c")).unionByName(tag(new, "n"))


def audit_counts(old: DataFrame, cur: DataFrame, new: DataFrame,
                 group: Sequence[str] = ()) -> DataFrame:
    """All seven audit counts, one row per ``group`` value (one row when ungrouped).

    An input with a column ``copies`` has each row that many times.
    """
    group = list(group)
    pairs = (_tagged(old, cur, new, group)
             .groupBy(*group, "id", "value")
             .agg(F.sum("o").alias("po"), F.sum("c").alias("pc"), F.sum("n").alias("pn")))
    ids = (pairs.groupBy(*group, "id")
           .agg(F.sum("po").alias("io"), F.sum("pc").alias("ic"), F.sum("pn").alias("inew"),
                F.sum(F.when(F.col("po") == 0, F.col("pn")).otherwise(0)).alias("aoc"),
                F.sum(F.when((F.col("po") == 0) & (F.col("pc") == 0), F.col("pn")).otherwise(0)).alias("unx")))

    def total(cond, v):
        return F.coalesce(F.sum(F.when(cond, F.col(v)).otherwise(0)), F.lit(0)).cast("bigint")

    out = (ids.groupBy(*group).agg(
        total(F.col("inew") == 0, "ic").alias("cur_not_new"),
        total((F.col("ic") == 0) & (F.col("io") == 0), "inew").alias("new_not_cur_not_old"),
        total(F.col("inew") == 0, "io").alias("old_not_new"),
        total((F.col("io") == 0) & (F.col("ic") == 0), "inew").alias("new_not_old_not_cur"),
        total(F.lit(True), "aoc").alias("added_or_changed"),
        total(F.lit(True), "unx").alias("unexplained"),
        total(F.col("io") == 0, "inew").alias("_new_ids")))
    return out.select(*group, *KEY_COUNTS, *ROW_COUNTS,
                      (F.col("added_or_changed") - F.col("_new_ids")).alias("updated"))


def diff_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows of ``left`` whose id is missing in ``right`` and the other way round."""
    t = (left.select("id", F.lit(1).alias("l"), F.lit(0).alias("r"))
         .unionByName(right.select("id", F.lit(0).alias("l"), F.lit(1).alias("r"))))
    per_id = t.groupBy("id").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    return per_id.agg(
        F.coalesce(F.sum(F.when(F.col("r") == 0, F.col("l"))), F.lit(0)).cast("bigint").alias("left_only"),
        F.coalesce(F.sum(F.when(F.col("l") == 0, F.col("r"))), F.lit(0)).cast("bigint").alias("right_only"))
