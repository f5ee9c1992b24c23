"""Signup-to-login matching: how long after signing up does an account log in?

Signups and logins are routed to account events, reduced to the last of each kind per
account and time bucket, and matched:

* a bucket holding both kinds matches its own signup and login;
* a bucket with only a signup leaves that signup pending (replacing any earlier one);
* a bucket with only a login matches the pending signup and clears it, if there is one.

The batch form needs no loop: only single-kind buckets change the pending state, so a
login-only bucket matches exactly when the account's previous single-kind bucket was a
signup (or, with none before it, when the store held a pending signup).  That previous
bucket is found with a skew-safe ordered lookup, so a hot account is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.payload import v_int_loose
from ..functions.text import all_digits, as_long
from ..functions.timefmt import bucket_start
from .ingest import typed_events_full
from .sequences import previous_row
from .store import latest_cells

ARRIVAL_ORDER = ["arrival_ts", "cluster", "topic", "kafka_partition", "kafka_offset"]

# Ordering value of pending signups loaded from the store: before every bucket.
STORED_ORDER = -(1 << 62)

# Chunk of bucket time used to spread one account's history over tasks.
MATCH_CHUNK_S = 86_400


def narrow_events(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Signups and logins with what the metrics need of them: ``time_created`` is the account's, and
    ``decoded`` tells whether the payload is a record."""
    return typed_events_full(raw, ("signup", "login"), zone).select(
        "account_id", "kind", "published_s", v_int_loose(F.col("payload_v"), "account.time_created").alias("time_created"),
        F.col("payload_json").isNotNull().alias("decoded"), *ARRIVAL_ORDER)


def events_of_accounts(narrow: DataFrame) -> DataFrame:
    """Of :func:`narrow_events`, those that can be matched, with the time that counts for their kind."""
    t = F.when(F.col("kind") == "signup", F.col("time_created")).otherwise(F.col("published_s"))
    return (narrow.where(F.col("decoded") & F.col("account_id").isNotNull())
            .withColumn("event_time_s", t)
            .where(F.col("event_time_s").isNotNull())
            .select("account_id", "kind", "event_time_s", "published_s", *ARRIVAL_ORDER))


def account_events(raw: DataFrame, zone: str = "UTC") -> DataFrame:
    """Signups with the account's creation time and logins with their publish time."""
    return events_of_accounts(narrow_events(raw, zone))


def latest_per_account(events: DataFrame, interval_s: int = 2) -> DataFrame:
    """Per (bucket, account, kind): the time of the row that arrived last, and the row count."""
    return (events.where(F.col("published_s").isNotNull())
            .withColumn("bucket_s", bucket_start(F.col("published_s"), interval_s))
            .groupBy("bucket_s", "account_id", "kind")
            .agg(F.max_by("event_time_s", F.struct(*ARRIVAL_ORDER)).alias("time_s"),
                 F.count(F.lit(1)).alias("n_events")))


def bucket_pairs(latest: DataFrame) -> DataFrame:
    """Per (bucket, account): the signup time and the login time (null where absent)."""
    return (latest.groupBy("bucket_s", "account_id")
            .agg(F.max(F.when(F.col("kind") == "signup", F.col("time_s"))).alias("signup_s"),
                 F.max(F.when(F.col("kind") == "login", F.col("time_s"))).alias("login_s"),
                 F.max(F.when(F.col("kind") == "signup", 1).otherwise(0)).alias("has_signup"),
                 F.max(F.when(F.col("kind") == "login", 1).otherwise(0)).alias("has_login")))


def match_signup_login(latest: DataFrame) -> DataFrame:
    """Matches within one bucket: accounts with both a signup and a login there."""
    s = latest.where(F.col("kind") == "signup").select("bucket_s", "account_id", F.col("time_s").alias("created_s"))
    lg = latest.where(F.col("kind") == "login").select("bucket_s", "account_id", F.col("time_s").alias("login_s"))
    return s.join(lg, ["bucket_s", "account_id"]).select("account_id", "bucket_s", "created_s", "login_s")


def unmatched_accounts(latest: DataFrame) -> DataFrame:
    """Rows of buckets where the account has only one kind."""
    kinds = latest.groupBy("bucket_s", "account_id").agg(F.count(F.lit(1)).alias("_k"))
    return (latest.join(kinds.where(F.col("_k") == 1).select("bucket_s", "account_id"),
                        ["bucket_s", "account_id"], "left_semi")
            .select("bucket_s", "account_id", "kind", "time_s"))


def stored_pending(cells: DataFrame, family: str = "temp_record", qualifier: str = "create_time") -> DataFrame:
    """Pending signups kept in the store: ``(account_id, created_s)``, newest version."""
    latest = latest_cells(cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier)))
    return (latest.where(all_digits(F.col("row_key")))
            .select(F.col("row_key").try_cast("decimal(20,0)").alias("account_id"),
                    as_long(F.col("value")).alias("created_s"))
            .where(F.col("account_id").isNotNull() & F.col("created_s").isNotNull()))


def lookup_pending(latest: DataFrame, pending: DataFrame) -> DataFrame:
    """Logins whose account has a stored pending signup, with both times."""
    logins = latest.where(F.col("kind") == "login").select("account_id", "bucket_s", F.col("time_s").alias("login_s"))
    return logins.join(pending, "account_id").select("account_id", "bucket_s", "created_s", "login_s")


def _state_events(latest: DataFrame, pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(own_matches, state_events)``: in-bucket matches and the single-kind buckets.

    ``pending`` may tell the bucket of each signup in ``set_bucket_s``.
    """
    pairs = bucket_pairs(latest)
    own = (pairs.where((F.col("has_signup") == 1) & (F.col("has_login") == 1))
           .select("account_id", "bucket_s", F.col("signup_s").alias("created_s"), "login_s"))
    single = (pairs.where((F.col("has_signup") + F.col("has_login")) == 1)
              .select("account_id", F.col("bucket_s").alias("_order"), F.col("bucket_s").alias("set_bucket_s"),
                      F.when(F.col("has_signup") == 1, F.lit("S")).otherwise(F.lit("L")).alias("state"),
                      F.when(F.col("has_signup") == 1, F.col("signup_s")).otherwise(F.col("login_s")).alias("t")))
    initial = pending.select("account_id", F.lit(STORED_ORDER).cast("bigint").alias("_order"),
                             (F.col("set_bucket_s") if "set_bucket_s" in pending.columns else F.lit(None).cast("bigint")).alias("set_bucket_s"),
                             F.lit("S").alias("state"),
                             F.col("created_s").alias("t"))
    return own, single.unionByName(initial)


def signup_login_matcher(latest: DataFrame, pending: DataFrame,
                         chunk_length: int = MATCH_CHUNK_S) -> DataFrame:
    """All matches across buckets, starting from the store's pending signups."""
    own, states = _state_events(latest, pending)
    with_prev = previous_row(states, ["account_id"], "_order", ["state", "t"], chunk_length)
    carried = (with_prev.where((F.col("state") == "L") & (F.col("prev_state") == "S"))
               .select("account_id", F.col("set_bucket_s").alias("bucket_s"),
                       F.col("prev_t").alias("created_s"), F.col("t").alias("login_s")))
    return own.unionByName(carried)


def pending_signups_after(latest: DataFrame, pending: DataFrame) -> DataFrame:
    """Signups still pending after every bucket: the account's last single-kind bucket is a signup."""
    _, states = _state_events(latest, pending)
    last = (states.groupBy("account_id")
            .agg(F.max_by(F.struct("state", "t", "set_bucket_s"), "_order").alias("_l")))
    return (last.where(F.col("_l.state") == "S")
            .select("account_id", F.col("_l.t").alias("created_s"), F.col("_l.set_bucket_s").alias("set_bucket_s")))


def signup_latency_totals(matches: DataFrame) -> DataFrame:
    """Per bucket: total seconds from signup to login over its matches, and their number."""
    return matches.groupBy("bucket_s").agg(
        F.sum(F.col("login_s") - F.col("created_s")).cast("bigint").alias("latency_sum"),
        F.count(F.lit(1)).alias("n"))


def match_cells(matches: DataFrame, version_ms: int, family: str = "event_record") -> DataFrame:
    """Store cells for matches keyed by account; the latest match of an account wins."""
    last = (matches.groupBy("account_id")
            .agg(F.max_by(F.struct("created_s", "login_s"), "bucket_s").alias("_m")))
    key = F.col("account_id").cast("string")
    a = last.select(key.alias("row_key"), F.lit(family).alias("family"), F.lit("create_time").alias("qualifier"),
                    F.lit(version_ms).cast("bigint").alias("version"), F.col("_m.created_s").cast("string").alias("value"))
    b = last.select(key.alias("row_key"), F.lit(family).alias("family"), F.lit("login_time").alias("qualifier"),
                    F.lit(version_ms).cast("bigint").alias("version"), F.col("_m.login_s").cast("string").alias("value"))
    return a.unionByName(b)


def pending_cells(pending: DataFrame, version_ms: int, family: str = "temp_record") -> DataFrame:
    """Store cells for pending signups keyed by account."""
    return pending.select(F.col("account_id").cast("string").alias("row_key"), F.lit(family).alias("family"),
                          F.lit("create_time").alias("qualifier"), F.lit(version_ms).cast("bigint").alias("version"),
                          F.col("created_s").cast("string").alias("value"))
