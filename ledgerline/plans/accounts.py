"""Jobs that match account signups to logins (2 s buckets of publish time)."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import accounts as ac
from ..session import new_run_dir
from ..sources.tables import STORE_CELLS, read_table

INTERVAL_S = 2


def _latest(spark: SparkSession, base_dir: str) -> DataFrame:
    return ac.latest_per_account(ac.account_events(read_table(spark, base_dir, "raw_messages")), INTERVAL_S)


def _pending(spark: SparkSession, base_dir: str) -> DataFrame:
    return ac.stored_pending(read_table(spark, base_dir, "store_cells"))


def account_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signups with the account's creation time, logins with their publish time."""
    return ac.account_events(read_table(spark, base_dir, "raw_messages"))


def latest_per_account(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last-arrived signup and login time per account and bucket."""
    return _latest(spark, base_dir)


def match_signup_login(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signup and login of the same account within one bucket."""
    return ac.match_signup_login(_latest(spark, base_dir))


def unmatched_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signups and logins of a bucket whose account has no row of the other kind there."""
    return ac.unmatched_accounts(_latest(spark, base_dir))


def lookup_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logins whose account has a pending signup in the store."""
    return ac.lookup_pending(_latest(spark, base_dir), _pending(spark, base_dir))


def signup_login_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All matches across buckets, from the store's pending signups on (no side effects)."""
    return ac.signup_login_matcher(_latest(spark, base_dir), _pending(spark, base_dir))


def signup_login_matcher(spark: SparkSession, base_dir: str, out_dir: str | None = None, previous: str | None = None) -> DataFrame:
    """The matching job: writes matches (latest per account) and the pending signups left.

    It starts from the pending signups that the run in the folder ``previous`` left (default: the table
    store_cells).

    Consumed pending signups become delete requests for the store, so that a later run does not match
    them again; unmatched logins are dropped.  Returns the matches as written.
    """
    out = out_dir or new_run_dir(spark, "signup_login_matcher")
    # one row per (bucket, account, kind): written once, read by both outputs below
    _latest(spark, base_dir).write.mode("errorifexists").parquet(f"{out}/latest")
    latest = spark.read.parquet(f"{out}/latest")
    pending = ac.stored_pending(spark.read.schema(STORE_CELLS).parquet(f"{previous}/pending_cells")) if previous else _pending(spark, base_dir)
    ac.signup_login_matcher(latest, pending).write.mode("errorifexists").parquet(f"{out}/matches")
    matches = spark.read.parquet(f"{out}/matches")
    version_ms = int(time.time() * 1000)
    ac.match_cells(matches, version_ms).write.mode("errorifexists").parquet(f"{out}/match_cells")
    left = ac.pending_signups_after(latest, pending)
    ac.pending_cells(left, version_ms).write.mode("errorifexists").parquet(f"{out}/pending_cells")
    consumed = ac.pending_cells(pending.join(left, "account_id", "left_anti"), version_ms)
    (consumed.select("row_key", "family", "qualifier", F.lit("delete").alias("op"))
     .write.mode("errorifexists").parquet(f"{out}/pending_deletes"))
    return matches


def pending_signups_after(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pending signups left once every bucket has been matched."""
    return ac.pending_signups_after(_latest(spark, base_dir), _pending(spark, base_dir))


def signup_latency_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bucket, total signup-to-login seconds over its matches and their number."""
    return ac.signup_latency_totals(signup_login_matches(spark, base_dir))
