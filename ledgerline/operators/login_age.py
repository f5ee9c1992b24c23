"""Login-age metrics: how old, on average, are the accounts that log in?

Per successful login the account's age is ``published_s - account.time_created``.  Ages
are summed and counted per time bucket (``bucket_s = t - t mod interval``), and the
trailing mean of a bucket ``b`` is the sum of the bucket sums over ``[b - period, b]``
divided by the sum of the counts - a weighted mean, never a mean of means.

The trailing window never runs as one unpartitioned window: time is cut into chunks at
least ``period`` long, each bucket that lies within ``period`` of the next chunk is copied
into it, and the range window runs per chunk.  Each task then sorts one chunk, the copies
add at most ``period / chunk`` extra rows, and the answer equals the global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import v_int_loose
from ..functions.rounding import ratio_round2
from ..functions.text import all_digits, as_long
from ..functions.timefmt import bucket_start, epoch_seconds
from .ingest import POSITION_COLUMNS, typed_events_full, with_event_time, parse_envelopes
from .store import latest_cells

DEFAULT_INTERVAL_S = 2
DEFAULT_PERIOD_S = 120


def login_age_full(raw: DataFrame, interval_s: int = DEFAULT_INTERVAL_S, zone: str = "UTC",
                   prefixes=None) -> DataFrame:
    """Every valid login with its age and bucket, plus arrival time (wide, internal)."""
    ev = typed_events_full(raw, ("login",), zone, prefixes)
    age = F.col("published_s") - v_int_loose(F.col("payload_v"), "account.time_created")
    return (ev.withColumn("age_s", age)
            .withColumn("bucket_s", bucket_start(F.col("published_s"), interval_s)))


def login_age(raw: DataFrame, interval_s: int = DEFAULT_INTERVAL_S, zone: str = "UTC") -> DataFrame:
    return login_age_full(raw, interval_s, zone).select(
        "message_id", "account_id", "published_s", "bucket_s", "age_s", *POSITION_COLUMNS)


def bucket_totals(ages: DataFrame, bucket_col: str = "bucket_s") -> DataFrame:
    """``(bucket_s, all_time, all_num)``: sum and count of non-null ages per bucket."""
    return (ages.where(F.col(bucket_col).isNotNull())
            .groupBy(F.col(bucket_col).alias("bucket_s"))
            .agg(F.coalesce(F.sum("age_s"), F.lit(0)).cast("bigint").alias("all_time"),
                 F.count("age_s").alias("all_num")))


def login_age_totals(raw: DataFrame, interval_s: int = DEFAULT_INTERVAL_S) -> DataFrame:
    return bucket_totals(login_age_full(raw, interval_s))


def chunk_length(period_s: int, min_chunk_s: int = 86_400) -> int:
    """Chunk length for the trailing window: at least ``period`` and at least a day."""
    return max(int(period_s), int(min_chunk_s))


def trailing_sums(totals: DataFrame, period_s: int, chunk_s: int | None = None) -> DataFrame:
    """Add ``trailing_time`` and ``trailing_num``: sums over ``[bucket_s - period, bucket_s]``.

    ``totals`` has one row per ``bucket_s``.  Each row is placed in its own chunk and, when
    it lies within ``period`` of the next chunk's start, also copied into that chunk (one
    ``explode``, so the input is read once); every chunk then holds all rows its frames
    need, the range window runs per chunk, and the copies are dropped afterwards.
    """
    c = chunk_length(period_s) if chunk_s is None else int(chunk_s)
    if c < period_s:
        raise ValueError("chunk length must be at least the period")
    chunk = F.floor(F.col("bucket_s") / F.lit(c)).cast("bigint")
    own = F.struct(chunk.alias("c"), F.lit(False).alias("copy"))
    nxt = F.struct((chunk + 1).alias("c"), F.lit(True).alias("copy"))
    near_next = F.col("bucket_s") >= (chunk + 1) * F.lit(c) - F.lit(period_s)
    placed = (totals.withColumn("_p", F.explode(F.when(near_next, F.array(own, nxt)).otherwise(F.array(own))))
              .withColumn("_chunk", F.col("_p.c")).withColumn("_copy", F.col("_p.copy")).drop("_p"))
    w = (Window.partitionBy("_chunk").orderBy("bucket_s")
         .rangeBetween(-int(period_s), 0))
    return (placed
            .withColumn("trailing_time", F.sum("all_time").over(w).cast("bigint"))
            .withColumn("trailing_num", F.sum("all_num").over(w).cast("bigint"))
            .where(~F.col("_copy"))
            .drop("_chunk", "_copy"))


def trailing_mean(totals: DataFrame, period_s: int = DEFAULT_PERIOD_S,
                  chunk_s: int | None = None) -> DataFrame:
    """One row per bucket with ``all_num > 0``: trailing sums and the rounded mean."""
    return (trailing_sums(totals, period_s, chunk_s)
            .where(F.col("all_num") > 0)
            .withColumn("avg_time", ratio_round2(F.col("trailing_time"), F.col("trailing_num"))))


def trailing_login_age(raw: DataFrame, interval_s: int = DEFAULT_INTERVAL_S,
                       period_s: int = DEFAULT_PERIOD_S) -> DataFrame:
    return trailing_mean(login_age_totals(raw, interval_s), period_s).select(
        "bucket_s", "trailing_time", "trailing_num", "avg_time")


def stored_totals(cells: DataFrame, family: str = "event_record") -> DataFrame:
    """Bucket totals kept in the store: rows keyed by bucket start in epoch milliseconds.

    A stored bucket counts when both ``all_time`` and ``all_num`` (newest version of
    each) are integers and ``all_num > 0``.
    """
    latest = latest_cells(cells.where((F.col("family") == family)
                                      & F.col("qualifier").isin("all_time", "all_num")))
    per_row = (latest.where(all_digits(F.col("row_key")))
               .groupBy("row_key")
               .agg(F.max(F.when(F.col("qualifier") == "all_time", F.col("value"))).alias("t"),
                    F.max(F.when(F.col("qualifier") == "all_num", F.col("value"))).alias("n")))
    key_ms = F.col("row_key").try_cast("bigint")
    return (per_row.select(F.floor(key_ms / 1000).cast("bigint").alias("bucket_s"),
                           as_long(F.col("t")).alias("all_time"),
                           as_long(F.col("n")).alias("all_num"))
            .where(F.col("bucket_s").isNotNull() & F.col("all_time").isNotNull()
                   & (F.col("all_num") > 0)))


def login_age_monitor(raw: DataFrame, cells: DataFrame, interval_s: int = DEFAULT_INTERVAL_S,
                      period_s: int = DEFAULT_PERIOD_S, zone: str = "UTC") -> DataFrame:
    """Trailing mean over fresh totals continued from stored totals of an earlier run.

    Where a bucket has both, the fresh totals win.  One row per fresh bucket with
    ``all_num > 0``.
    """
    fresh = bucket_totals(login_age_full(raw, interval_s, zone))
    return monitor_from_totals(fresh, stored_totals(cells), period_s)


def monitor_from_totals(fresh: DataFrame, stored: DataFrame, period_s: int) -> DataFrame:
    """Trailing means of the fresh buckets over fresh and stored totals; fresh totals win.

    Fresh and stored totals are unioned with a priority and reduced per bucket in one
    aggregation, so the fresh side (the expensive parse of the raw topic) is computed once.
    """
    both = (fresh.select("bucket_s", "all_time", "all_num", F.lit(1).alias("_prio"))
            .unionByName(stored.select("bucket_s", "all_time", "all_num", F.lit(0).alias("_prio"))))
    merged = (both.groupBy("bucket_s")
              .agg(F.max_by(F.struct("all_time", "all_num", "_prio"), "_prio").alias("_t"))
              .select("bucket_s", F.col("_t.all_time").alias("all_time"), F.col("_t.all_num").alias("all_num"),
                      (F.col("_t._prio") == 1).alias("_fresh")))
    return (trailing_mean(merged, period_s)
            .where(F.col("_fresh"))
            .select("bucket_s", "all_time", "all_num", "trailing_time", "trailing_num",
                    "avg_time"))


def restated_means(published: DataFrame, held_back: DataFrame, stored: DataFrame, period_s: int) -> DataFrame:
    """The monitor's rows that change when held-back logins count too, with the mean and number published before.

    The inputs are bucket totals; ``published`` and ``held_back`` may have several rows per bucket.
    """
    summed = lambda totals: totals.groupBy("bucket_s").agg(F.sum("all_time").alias("all_time"), F.sum("all_num").alias("all_num"))
    before = monitor_from_totals(summed(published), stored, period_s).select(
        "bucket_s", F.col("trailing_time").alias("old_time"), F.col("trailing_num").alias("old_num"), F.col("avg_time").alias("old_avg"))
    after = monitor_from_totals(summed(published.unionByName(held_back)), stored, period_s)
    same = F.col("trailing_time").eqNullSafe(F.col("old_time")) & F.col("trailing_num").eqNullSafe(F.col("old_num"))
    return after.join(before, "bucket_s", "left").where(~same).drop("old_time")


def monitor_cells(result: DataFrame, version_ms, family: str = "event_record") -> DataFrame:
    """Store cells for the monitor's output: totals and rounded mean keyed by bucket ms."""
    key = (F.col("bucket_s") * 1000).cast("string")
    cells = [("all_time", F.col("all_time").cast("string")),
             ("all_num", F.col("all_num").cast("string")),
             # adding zero takes the sign off a negative zero
             ("avg_time", F.format_string("%.2f", F.col("avg_time") + F.lit(0.0)))]
    parts = [result.select(key.alias("row_key"), F.lit(family).alias("family"),
                           F.lit(q).alias("qualifier"), F.lit(version_ms).cast("bigint").alias("version"),
                           v.alias("value"))
             for q, v in cells]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def login_age_arrival_buckets(raw: DataFrame, interval_s: int = DEFAULT_INTERVAL_S,
                              period_s: int = DEFAULT_PERIOD_S) -> DataFrame:
    """Trailing mean with logins bucketed by arrival second, as wall-clock batches did."""
    ages = login_age_full(raw, interval_s).withColumn(
        "arrival_bucket", bucket_start(epoch_seconds(F.col("arrival_ts")), interval_s))
    return trailing_mean(bucket_totals(ages, "arrival_bucket"), period_s).select(
        "bucket_s", "trailing_time", "trailing_num", "avg_time")


def login_age_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of login age per hour (rank error 1/accuracy)."""
    ages = login_age_full(raw).where(F.col("age_s").isNotNull() & F.col("published_s").isNotNull())
    q = F.percentile_approx("age_s", [0.5, 0.9, 0.99], accuracy)
    return (ages.groupBy(bucket_start(F.col("published_s"), 3600).alias("hour_s"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("hour_s", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90"),
                    F.col("_q")[2].cast("bigint").alias("p99")))


def approx_active_accounts(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Logins and an estimate (HyperLogLog++) of distinct accounts logging in per hour."""
    ages = login_age_full(raw).where(F.col("account_id").isNotNull() & F.col("published_s").isNotNull())
    return (ages.groupBy(bucket_start(F.col("published_s"), 3600).alias("hour_s"))
            .agg(F.count(F.lit(1)).alias("logins"),
                 F.approx_count_distinct("account_id", rsd).cast("bigint").alias("approx_accounts")))


def message_name_counts(raw: DataFrame, interval_s: int = DEFAULT_INTERVAL_S,
                        zone: str = "UTC") -> DataFrame:
    """Messages per name and publish-time bucket, every copy counted."""
    env = with_event_time(parse_envelopes(raw), zone)
    return (env.where(F.col("published_s").isNotNull())
            .groupBy(bucket_start(F.col("published_s"), interval_s).alias("bucket_s"),
                     "message_name")
            .agg(F.count(F.lit(1)).alias("n")))
