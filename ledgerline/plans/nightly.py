"""The nightly run: login-age totals, matches and pending signups carried from one run's store into the next."""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.payload import ENVELOPE_FIELDS, envelope_field
from ..functions.timefmt import bucket_start, parse_leading_datetime
from ..operators import accounts as ac
from ..operators import login_age as la
from ..operators import store as st
from ..session import new_run_dir
from ..sources.tables import STORE_CELLS, read_table


def published_on(raw: DataFrame, day: dt.date) -> DataFrame:
    """Raw records published on the UTC ``day``."""
    published = parse_leading_datetime(envelope_field(F.col("msg_value"), ENVELOPE_FIELDS.index("time_published")))
    start = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    return raw.where(F.unix_seconds(published).between(start, start + 86_399))


def updated_store(cells: DataFrame, events: DataFrame, version_ms: int, interval_s: int, period_s: int,
                  expire_s: int | None) -> DataFrame:
    """``cells`` after the events of one run (see ``accounts.narrow_events``), one row per cell."""
    ages = (events.where(F.col("kind") == "login")
            .select(bucket_start(F.col("published_s"), interval_s).alias("bucket_s"),
                    (F.col("published_s") - F.col("time_created")).alias("age_s")))
    means = la.monitor_from_totals(la.bucket_totals(ages), la.stored_totals(cells), period_s)
    latest = ac.latest_per_account(ac.events_of_accounts(events), interval_s)
    pending = ac.stored_pending(cells)
    left = ac.pending_signups_after(latest, pending)
    if expire_s is not None:
        newest = events.agg(F.max("published_s")).first()[0]
        left = left if newest is None else left.where(F.col("created_s") >= newest - expire_s)
    new = (la.monitor_cells(means, version_ms)
           .unionByName(ac.match_cells(ac.signup_login_matcher(latest, pending), version_ms))
           .unionByName(ac.pending_cells(left, version_ms)))
    # consumed and expired signups go: the run's own list replaces the stored one
    kept = st.latest_cells(cells).where(~((F.col("family") == "temp_record") & (F.col("qualifier") == "create_time")))
    both = kept.withColumn("fresh", F.lit(0)).unionByName(new.withColumn("fresh", F.lit(1)))
    return (both.groupBy(*st.CELL).agg(F.max_by(F.struct("version", "value"), "fresh").alias("cell"))
            .select(*st.CELL, "cell.version", "cell.value"))


def nightly_store_update(spark: SparkSession, base_dir: str, day: str | dt.date | None = None,
                         previous: str | None = None, out_dir: str | None = None, interval_s: int = 2,
                         period_s: int = 120, expire_s: int | None = None) -> DataFrame:
    """The store after the messages published on ``day`` (default: all messages), one row per cell.

    The run starts from the store in the folder ``previous``, which is another run's ``out_dir`` (default:
    the table store_cells), and writes the new one to ``<out_dir>/store``.  Runs day after day, each from
    the store of the one before, end in the same store as one run over all messages.  Pending signups older
    than ``expire_s`` seconds at the newest message are dropped; by default none expire.
    """
    out = out_dir or new_run_dir(spark, "nightly_store_update")
    raw = read_table(spark, base_dir, "raw_messages")
    if day is not None:
        raw = published_on(raw, dt.date.fromisoformat(str(day)))
    cells = spark.read.schema(STORE_CELLS).parquet(f"{previous}/store") if previous else read_table(spark, base_dir, "store_cells")
    ac.narrow_events(raw).write.mode("errorifexists").parquet(f"{out}/events")
    store = updated_store(cells, spark.read.parquet(f"{out}/events"), int(time.time() * 1000), interval_s, period_s, expire_s)
    store.write.mode("errorifexists").parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store").drop("version")
