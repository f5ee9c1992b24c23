"""Jobs over dated snapshots: reads, as-of lookups, accumulation, backfill, audits, writes.

Defaults follow the daily job: ``D`` is the day being accumulated, ``old`` is the stored
cumulative ("snowball") snapshot of the latest date strictly before ``D``, and ``cur`` is
the daily snapshot of ``D``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import audits, snapshots as sn
from ..session import new_run_dir
from ..sources.snapshots import read_lines, record_date, recorded_dates, write_lines
from ..sources.tables import read_table

DEFAULT_DATE = dt.date(2024, 1, 1)
TARGETS = (dt.date(2024, 1, 1), dt.date(2024, 3, 11))


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "snapshot_lines")


def _snap(spark: SparkSession, base_dir: str) -> DataFrame:
    return sn.read_snapshot(_lines(spark, base_dir))


def latest_before(dates: DataFrame, day: dt.date) -> dt.date | None:
    """The latest snapshot date strictly before ``day``."""
    return dates.where(F.col("snapshot_date") < F.lit(day)).agg(F.max("snapshot_date")).first()[0]


def previous_date(spark: SparkSession, lines: DataFrame, day: dt.date, layer: str) -> dt.date | None:
    """The latest date of ``layer`` strictly before ``day`` (one small metadata lookup)."""
    return latest_before(sn.snapshot_dates(lines, layer), day)


def inputs(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE):
    """``(old, cur)`` for ``day``: the previous snowball snapshot and the day's snapshot."""
    lines = _lines(spark, base_dir)
    prev = previous_date(spark, lines, day, "snowball")
    cur = sn.snapshot_on(lines, "daily", day)
    return cur.limit(0) if prev is None else sn.snapshot_on(lines, "snowball", prev), cur


def read_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Good snapshot lines as (layer, snapshot_date, id, value)."""
    return _snap(spark, base_dir)


def snapshot_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Snapshot lines without a value field."""
    return sn.snapshot_line_rejects(_lines(spark, base_dir))


def snapshot_as_of(spark: SparkSession, base_dir: str, layer: str = "daily",
                   first: dt.date = TARGETS[0], last: dt.date = TARGETS[1], written: str | None = None) -> DataFrame:
    """Latest daily snapshot date strictly before each day of the target range.

    ``written`` is a folder of the daily job: its small catalog of dates is read then, and no snapshot.
    """
    dates = recorded_dates(spark, written, layer) if written else sn.snapshot_dates(_lines(spark, base_dir), layer)
    return sn.snapshot_as_of(dates, sn.target_range(spark, first, last))


def accumulate_snapshot(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE) -> DataFrame:
    """Cumulative snapshot of ``day``: old values win for ids on both sides."""
    old, cur = inputs(spark, base_dir, day)
    return sn.accumulate(old, cur, "old")


def accumulate_snapshot_newest(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE) -> DataFrame:
    """Cumulative snapshot of ``day`` with the day's values winning."""
    old, cur = inputs(spark, base_dir, day)
    return sn.accumulate(old, cur, "new")


def sort_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cumulative snapshot of the default day in id order."""
    return sn.sort_snapshot(accumulate_snapshot(spark, base_dir))


def preview_snapshot(spark: SparkSession, base_dir: str, n: int = 2400) -> DataFrame:
    """The first ``n`` rows of the cumulative snapshot in id order."""
    return sn.preview(accumulate_snapshot(spark, base_dir), n)


def bootstrap_snapshot(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE,
                       out_base: str | None = None) -> DataFrame:
    """First run: copy the day's lines unchanged into the cumulative folder, gzip."""
    out = out_base or new_run_dir(spark, "bootstrap_snapshot")
    day_lines = sn.lines_on(_lines(spark, base_dir), "daily", day)
    folder = sn.folder_for(out, day)
    write_lines(spark, day_lines.select("line"), folder)
    return read_lines(spark, folder).select("line")


def write_snapshot(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE,
                   out_base: str | None = None) -> DataFrame:
    """Write the cumulative snapshot of ``day`` as gzip lines under its date folder."""
    out = out_base or new_run_dir(spark, "write_snapshot")
    folder = sn.folder_for(out, day)
    write_lines(spark, sn.lines_of(accumulate_snapshot(spark, base_dir, day)), folder)
    return read_lines(spark, folder).select("line")


def daily_snapshot_accumulate(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE,
                              out_base: str | None = None, previous: str | None = None) -> DataFrame:
    """The daily job: as-of lookup, merge (or bootstrap), sort by id, write, quarantine.

    Writes ``<out>/snowball/<day>/00`` (gzip lines in id order across part files) and
    ``<out>/rejects/day=<day>`` (bad lines of the inputs), notes the date in ``<out>/dates`` and returns
    the sorted cumulative rows.  Run day after day with the same ``out_base``, each run goes on from the
    latest snapshot noted there before ``day``.  ``previous`` names another snapshot folder to go on from;
    with neither, the latest one in the table counts.
    """
    out = out_base or new_run_dir(spark, "daily_snapshot_accumulate")
    lines = _lines(spark, base_dir)
    cur, used = sn.snapshot_on(lines, "daily", day), sn.lines_on(lines, "daily", day)
    noted = None if previous else latest_before(recorded_dates(spark, out, "snowball"), day)
    if noted:
        previous = sn.folder_for(f"{out}/snowball", noted)
    prev = None if previous else previous_date(spark, lines, day, "snowball")
    if previous:
        merged = sn.accumulate(sn.rows_of(read_lines(spark, previous)), cur, "old")
    elif prev is not None:
        merged = sn.accumulate(sn.snapshot_on(lines, "snowball", prev), cur, "old")
        used = used.unionByName(sn.lines_on(lines, "snowball", prev))
    else:
        merged = cur
    folder = sn.folder_for(f"{out}/snowball", day)
    write_lines(spark, sn.lines_of(sn.sort_snapshot(merged)), folder)
    sn.snapshot_line_rejects(used.select("file_path", "line")).write.mode("errorifexists").parquet(f"{out}/rejects/day={day}")
    record_date(spark, out, "snowball", day)
    return sn.sort_snapshot(sn.rows_of(read_lines(spark, folder)))


def start_date(spark: SparkSession, lines: DataFrame) -> dt.date | None:
    """The snowball date the backfill starts from: the latest one before the first daily date."""
    first_daily = sn.snapshot_dates(lines, "daily").agg(F.min("snapshot_date")).first()[0]
    if first_daily is None:
        return None
    return previous_date(spark, lines, first_daily, "snowball")


def snapshot_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative snapshot of every daily date, folded from the stored snowball snapshot."""
    lines = _lines(spark, base_dir)
    return sn.backfill(sn.read_snapshot(lines), "snowball", start_date(spark, lines))


def snapshot_churn_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids added, dropped, changed and unchanged between consecutive daily snapshots."""
    return sn.churn_by_date(_snap(spark, base_dir))


def diff_snapshot_keys(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE) -> DataFrame:
    """Keys of the day's snapshot missing from its cumulative snapshot, and the reverse."""
    old, cur = inputs(spark, base_dir, day)
    return audits.diff_keys(cur, sn.accumulate(old, cur, "old"))


def _audit(spark, base_dir, day, prefer):
    old, cur = inputs(spark, base_dir, day)
    return audits.audit_counts(old, cur, sn.accumulate(old, cur, prefer))


def audit_snapshot_keys(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE,
                        prefer: str = "old") -> DataFrame:
    """Four key counts that are all zero after a correct merge."""
    return _audit(spark, base_dir, day, prefer).select(*audits.KEY_COUNTS)


def audit_snapshot_rows(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE,
                        prefer: str = "old") -> DataFrame:
    """Rows added or changed since the old snapshot, and those today's input cannot explain."""
    return _audit(spark, base_dir, day, prefer).select(*audits.ROW_COUNTS)


def audit_snapshot(spark: SparkSession, base_dir: str, day: dt.date = DEFAULT_DATE,
                   prefer: str = "old") -> DataFrame:
    """Key counts, row counts and the number of updated keys."""
    return _audit(spark, base_dir, day, prefer)


def audit_all_dates(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row of audit counts per step of the backfilled cumulative history.

    The backfill is used twice - as each date's result and, shifted by one date, as the
    next date's input - so it is written once to the run folder and read back rather than
    computed twice.  Rows of repeated ids are written with their number of copies: these
    multiply from date to date, and the audit only needs to count them.
    """
    out = out_dir or new_run_dir(spark, "audit_all_dates")
    lines = _lines(spark, base_dir)
    snap = sn.read_snapshot(lines)
    start = start_date(spark, lines)
    sn.backfill_counts(snap, "snowball", start).write.mode("errorifexists").parquet(f"{out}/backfill")
    new = spark.read.parquet(f"{out}/backfill")
    steps = sn.date_steps(snap, "daily")
    nxt = steps.select(F.col("snapshot_date").alias("prev_date"), (F.col("step") + 1).alias("step")).join(
        steps, "step")
    # old of step k is the cumulative of step k-1, relabelled with step k's date
    old_later = (new.join(F.broadcast(nxt), new.snapshot_date == nxt.prev_date)
                 .select(nxt.snapshot_date.alias("snapshot_date"), "id", "value", "copies"))
    first_daily = sn.snapshot_dates(lines, "daily").agg(F.min("snapshot_date")).first()[0]
    old_first = (snap.where((F.col("layer") == "snowball") & (F.col("snapshot_date") == F.lit(start)))
                 .select(F.lit(first_daily).alias("snapshot_date"), "id", "value", F.lit(1.0).alias("copies")))
    old = old_later.unionByName(old_first)
    cur = snap.where(F.col("layer") == "daily").select("snapshot_date", "id", "value")
    return audits.audit_counts(old, cur, new, ["snapshot_date"])
