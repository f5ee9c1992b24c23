"""Dated snapshots and the cumulative ("snowball") history.

A snapshot is a set of text lines ``id,value`` stored under ``<base>/<layer>/<yyyy-MM-dd>/``.
The cumulative snapshot of a date merges the day's snapshot into the previous cumulative
one with a full outer join on ``id``: every id ever seen stays, and for ids on both sides
the old value wins (or the new one, on request).  Duplicate ids multiply in the join and
are never silently de-duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import as_long, split_trimmed

# `/<layer>/<yyyy-MM-dd>/` inside a snapshot file path.
FOLDER_PATTERN = r"/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def with_folder(lines: DataFrame) -> DataFrame:
    """Add ``layer`` and ``snapshot_date`` taken from each line's file path."""
    return (lines.withColumn("layer", F.regexp_extract("file_path", FOLDER_PATTERN, 1))
            .withColumn("snapshot_date",
                        F.try_to_date(F.regexp_extract("file_path", FOLDER_PATTERN, 2), "yyyy-MM-dd")))


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``_fields`` (trailing empty fields removed) and ``bad`` (fewer than two fields)."""
    return (with_folder(lines)
            .withColumn("_fields", split_trimmed(F.col("line"), ","))
            .withColumn("bad", F.size("_fields") < 2))


def read_snapshot(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Good lines as ``(layer, snapshot_date, id, value)``; later fields are dropped.

    With ``strict`` the read fails on the first bad line instead of skipping it.
    """
    s = split_lines(lines)
    if strict:
        s = s.withColumn("_check", F.when(F.col("bad"), F.raise_error(
            F.concat(F.lit("bad snapshot line in "), F.col("file_path"), F.lit(": "), F.col("line")))))
        s = s.where(F.col("_check").isNull())
    return (s.where(~F.col("bad"))
            .select("layer", "snapshot_date", F.get(F.col("_fields"), 0).alias("id"),
                    F.get(F.col("_fields"), 1).alias("value")))


def snapshot_line_rejects(lines: DataFrame) -> DataFrame:
    """Lines without a value field, with their file, layer and date."""
    return split_lines(lines).where(F.col("bad")).select("file_path", "layer", "snapshot_date", "line")


def snapshot_dates(lines: DataFrame, layer: str) -> DataFrame:
    """Distinct dates of ``layer`` that have any line, good or bad."""
    return with_folder(lines).where(F.col("layer") == layer).select("snapshot_date").distinct()


def target_range(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive, as ``target_date``."""
    return spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("target_date"))


def snapshot_as_of(dates: DataFrame, targets: DataFrame) -> DataFrame:
    """For each ``target_date``, the latest ``snapshot_date`` strictly before it, or null.

    Targets and dates are merged into one ordered sequence (a target sorts before a
    snapshot of the same date) and each target takes the last snapshot seen so far.  The
    inputs are distinct calendar dates, so the single ordered window stays small whatever
    the size of the snapshots.
    """
    t = targets.select(F.col("target_date").alias("_d"), F.lit(0).alias("_k"),
                       F.col("target_date"), F.lit(None).cast("date").alias("_s"))
    d = dates.select(F.col("snapshot_date").alias("_d"), F.lit(1).alias("_k"),
                     F.lit(None).cast("date").alias("target_date"), F.col("snapshot_date").alias("_s"))
    w = Window.orderBy("_d", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (t.unionByName(d)
            .withColumn("as_of_date", F.last("_s", ignorenulls=True).over(w))
            .where(F.col("_k") == 0)
            .select("target_date", "as_of_date"))


def accumulate(old: DataFrame, cur: DataFrame, prefer: str = "old") -> DataFrame:
    """Full outer join of ``old`` and ``cur`` on ``id``; ``prefer`` picks the joined value."""
    if prefer not in ("old", "new"):
        raise ValueError("prefer must be 'old' or 'new'")
    o = old.select(F.col("id").alias("_oid"), F.col("value").alias("_ov"))
    c = cur.select(F.col("id").alias("_cid"), F.col("value").alias("_cv"))
    j = o.join(c, F.col("_oid") == F.col("_cid"), "full_outer")
    if prefer == "old":
        value = F.when(F.col("_oid").isNotNull(), F.col("_ov")).otherwise(F.col("_cv"))
    else:
        value = F.when(F.col("_cid").isNotNull(), F.col("_cv")).otherwise(F.col("_ov"))
    return j.select(F.coalesce("_oid", "_cid").alias("id"), value.alias("value"))


def lines_on(lines: DataFrame, layer: str, date: dt.date) -> DataFrame:
    """Lines of one snapshot.  The folder name is tested as plain text too, which Parquet scans can
    use to skip the other dates."""
    return (with_folder(lines.where(F.col("file_path").contains(f"/{layer}/{date}/")))
            .where((F.col("layer") == layer) & (F.col("snapshot_date") == F.lit(date))).select(lines.columns))


def snapshot_on(lines: DataFrame, layer: str, date: dt.date) -> DataFrame:
    """Good lines of one snapshot as (id, value)."""
    return read_snapshot(lines_on(lines, layer, date)).select("id", "value")


def date_steps(snap: DataFrame, layer: str = "daily") -> DataFrame:
    """``(snapshot_date, step)``: the layer's distinct dates numbered 1, 2, ... in order."""
    dates = snap.where(F.col("layer") == layer).select("snapshot_date").distinct()
    return dates.withColumn("step", F.row_number().over(Window.orderBy("snapshot_date")))


# Parts of an attribute value, in order, and their types.
ATTRIBUTES = {"status": "string", "tier": "bigint", "country": "string", "segment": "string",
              "cards": "bigint", "banks": "bigint", "flag": "bigint", "since": "date"}


def typed_attributes(value: Column) -> list[Column]:
    """The parts of ``value`` by name; a part unfit for its type is null, and so are all parts of a value
    that does not have as many as there are names."""
    parts = F.split(value, r"\|", -1)
    read = {"string": lambda part: part, "bigint": as_long,
            "date": lambda part: F.when(part.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), part.try_cast("date"))}
    return [F.when(F.size(parts) == len(ATTRIBUTES), read[kind](F.get(parts, i))).alias(name)
            for i, (name, kind) in enumerate(ATTRIBUTES.items())]


def attribute_history(snap: DataFrame, layer: str = "daily") -> DataFrame:
    """One row per id, value and unbroken run of snapshots with that pair: valid_from, valid_to, typed parts.

    ``valid_to`` is the first later snapshot date without the pair, null if the last snapshot has it.
    """
    steps = date_steps(snap, layer)
    pairs = (snap.where(F.col("layer") == layer).join(F.broadcast(steps), "snapshot_date")
             .select("id", "value", "step", "snapshot_date").distinct())
    run = F.col("step") - F.row_number().over(Window.partitionBy("id", "value").orderBy("step"))
    runs = (pairs.withColumn("run", run).groupBy("id", "value", "run")
            .agg(F.min("snapshot_date").alias("valid_from"), (F.max("step") + 1).alias("step")))
    return (runs.join(F.broadcast(steps.withColumnRenamed("snapshot_date", "valid_to")), "step", "left")
            .select("id", "value", "valid_from", "valid_to", *typed_attributes(F.col("value"))))


def backfill_counts(snap: DataFrame, start_layer: str = "snowball", start_date=None,
                    layer: str = "daily") -> DataFrame:
    """Cumulative snapshot of every ``layer`` date, folded in date order from a start, in short form:
    ``copies`` tells how many times each row stands there.

    The fold gives what you get from applying :func:`accumulate` (old wins) date after date, without a loop.
    Per id, the cumulative rows keep the values of the id's first appearance, and each
    later date on which the id occurs ``c`` times multiplies those rows by ``c`` - which is
    what the full outer join does to duplicate ids.  The multiplier is a running product
    over the id's appearances, and each appearance covers the dates up to the id's next
    appearance.

    The rows are shuffled once, by id; every later aggregation, window and join is keyed
    by id (or by id and date) and reuses that partitioning.

    ``copies`` grows with the product of an id's repeats on all dates, soon beyond what a table can hold,
    so it is a double: exact up to 2^53, rounded above.  Without a ``start_date`` the fold starts from nothing.
    """
    steps = date_steps(snap, layer)
    n_steps = F.lit(steps.agg(F.max("step")).first()[0] or 0)
    start = snap.where((F.col("layer") == start_layer) & (F.col("snapshot_date") == F.lit(start_date)))
    rows = (start.select("id", "value", F.lit(0).alias("step"))
            .unionByName(snap.where(F.col("layer") == layer)
                         .join(F.broadcast(steps), "snapshot_date")
                         .select("id", "value", "step"))
            .repartition("id"))
    by_id = Window.partitionBy("id").orderBy("step")
    appearances = (rows.groupBy("id", "step").agg(F.count(F.lit(1)).alias("c"))
                   .withColumn("first_step", F.min("step").over(Window.partitionBy("id")))
                   .withColumn("factor", F.when(F.col("step") == F.col("first_step"), F.lit(1)).otherwise(F.col("c")))
                   .withColumn("copies", F.product("factor").over(by_id.rowsBetween(Window.unboundedPreceding, 0)))
                   .withColumn("until", F.coalesce(F.lead("step").over(by_id) - 1, n_steps)))
    # each appearance stands for the dates from itself to the id's next appearance
    lo = F.greatest(F.col("step"), F.lit(1))
    span = F.when(F.col("until") >= lo, F.sequence(lo, F.col("until"))).otherwise(F.array().cast("array<int>"))
    covered = appearances.select("id", "copies", F.explode(span).alias("step"))
    first_values = (rows.withColumn("first_step", F.min("step").over(Window.partitionBy("id")))
                    .where(F.col("step") == F.col("first_step"))
                    .select("id", "value"))
    dates = F.broadcast(steps.select("step", "snapshot_date"))
    return (covered.join(first_values, "id")
            .join(dates, "step")
            .select("snapshot_date", "id", "value", "copies"))


# Copies of a row that one task makes at a time.
COPIES_AT_A_TIME = 1 << 16


def repeat_rows(counted: DataFrame) -> DataFrame:
    """Each row of ``counted`` as many times as its column ``copies`` tells.

    A row with many copies is cut into pieces, some for each core, which are dealt out over the cluster.  Each
    piece is cut again, down to single copies, so a task holds a few short arrays however many copies it makes.
    """
    left = F.col("_left")

    def cut(rows: DataFrame, size: Column) -> DataFrame:
        starts = rows.withColumn("_at", F.explode(F.sequence(F.lit(0).cast("bigint"), left - 1, size)))
        return starts.withColumn("_left", F.least(left - F.col("_at"), size)).drop("_at")

    n, most = counted.sparkSession.sparkContext.defaultParallelism, COPIES_AT_A_TIME
    rows = counted.withColumn("_left", F.col("copies").cast("bigint")).where(left > 0).drop("copies")
    rows = cut(rows, F.greatest(F.lit(most).cast("bigint"), F.ceil(left / (8 * n)))).repartition(n)
    for size in (most ** 3, most ** 2, most, 1):
        # without coalesce, Spark would run all cuts as one loop and hold every copy of a piece in memory
        rows = cut(rows.coalesce(n), F.lit(size).cast("bigint"))
    return rows.drop("_left")


def backfill(snap: DataFrame, start_layer: str = "snowball", start_date=None, layer: str = "daily") -> DataFrame:
    """``(snapshot_date, id, value)``: one row per row of every cumulative, see :func:`backfill_counts`."""
    return repeat_rows(backfill_counts(snap, start_layer, start_date, layer))


def churn_by_date(snap: DataFrame, layer: str = "daily") -> DataFrame:
    """Per date after the first: ids added, dropped, changed and unchanged since the previous date.

    Value sets are compared exactly without collecting them: distinct (date, id, value)
    rows are outer-joined with the previous date's, and per (date, id) the values found on
    only one side are counted - an id changed when any value is one-sided.
    """
    steps = date_steps(snap, layer)
    vals = (snap.where(F.col("layer") == layer)
            .join(F.broadcast(steps), "snapshot_date")
            .select("step", "id", "value").distinct())
    prev = vals.select((F.col("step") + 1).alias("step"), "id", "value", F.lit(True).alias("_p"))
    cur = vals.withColumn("_c", F.lit(True))
    per_id = (cur.join(prev, ["step", "id", "value"], "full_outer")
              .join(F.broadcast(steps.where(F.col("step") >= 2).select("step")), "step")
              .groupBy("step", "id")
              .agg(F.max(F.col("_c").isNotNull()).alias("in_cur"), F.max(F.col("_p").isNotNull()).alias("in_prev"),
                   F.max(F.col("_c").isNull() | F.col("_p").isNull()).alias("one_sided")))
    both = F.col("in_cur") & F.col("in_prev")
    out = per_id.groupBy("step").agg(
        F.count(F.when(F.col("in_cur") & ~F.col("in_prev"), 1)).alias("added"),
        F.count(F.when(F.col("in_prev") & ~F.col("in_cur"), 1)).alias("dropped"),
        F.count(F.when(both & F.col("one_sided"), 1)).alias("changed"),
        F.count(F.when(both & ~F.col("one_sided"), 1)).alias("unchanged"))
    named = steps.select("step", "snapshot_date").join(
        steps.select((F.col("step") + 1).alias("step"), F.col("snapshot_date").alias("prev_date")), "step")
    return out.join(F.broadcast(named), "step").select(
        "snapshot_date", "prev_date", "added", "dropped", "changed", "unchanged")


def lines_of(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as text lines ``id,value``."""
    return snapshot.select(F.concat(F.col("id"), F.lit(","), F.col("value")).alias("line"))


def rows_of(lines: DataFrame) -> DataFrame:
    """``(id, value)`` of lines written by :func:`lines_of`: split at the first comma only,
    so an empty value survives the round trip (ids never contain a comma)."""
    id_ = F.substring_index(F.col("line"), ",", 1)
    return lines.select(id_.alias("id"), F.expr("substring(line, length(substring_index(line, ',', 1)) + 2)")
                        .alias("value"))


def sort_snapshot(snapshot: DataFrame) -> DataFrame:
    """Global ascending order by id in binary string order (range-partitioned sort)."""
    return snapshot.orderBy("id")


def preview(snapshot: DataFrame, n: int = 2400) -> DataFrame:
    """The first ``n`` rows in id order (a top-k, not a full sort)."""
    return snapshot.orderBy("id").limit(n)


def folder_for(base: str, date, pattern: str = "%Y-%m-%d") -> str:
    """``<base>/<date>/00``, the folder a snapshot of ``date`` is written to."""
    if isinstance(date, str):
        date = dt.date.fromisoformat(date)
    return f"{base.rstrip('/')}/{date.strftime(pattern)}/00"
