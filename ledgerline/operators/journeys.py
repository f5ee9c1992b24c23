"""What accounts did in which order: events without copies, guessed passwords, changes after a login,
activation after signup, and logins with the attributes known at the time.

All functions take narrow event rows and never gather an account's history in one task: ordered
lookups run per account and day, or on one row per account and calendar date.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.payload import v_account_number, v_text
from .ingest import POSITION_COLUMNS, parse_envelopes, with_event_time, with_payload
from .sequences import latest_at

DAY_S = 86_400
HOUR_S = 3_600

SUCCESS = "User_LoginSucceeded"
REJECTIONS = ("User_LoginRejected", "User_LoginFailed")


def deduplicate_events(raw: DataFrame, texts: Mapping[str, str] | None = None) -> DataFrame:
    """One row per distinct message value among the valid envelopes, at the position where it arrived first.

    ``n_records`` counts the value's distinct positions and ``n_clusters`` its clusters.  Values are told
    apart by their SHA-256, so the texts themselves are not shuffled, and copies are combined before each
    shuffle, so an event delivered very often is no burden for one task.  ``texts`` names further columns and
    the payload fields that they hold.
    """
    texts = texts or {}
    event = ["digest", "message_id", "message_name", "published_s", "account_id", *texts]
    digest = F.sha2(F.encode("msg_value", "UTF-8"), 256)
    valid = with_event_time(with_payload(parse_envelopes(raw, keep=("msg_value",)))).select(
        digest.alias("digest"), "message_id", "message_name", "published_s",
        v_account_number(F.col("payload_v")).alias("account_id"),
        *[v_text(F.col("payload_v"), path).alias(name) for name, path in texts.items()], *POSITION_COLUMNS, "arrival_ts")
    records = valid.groupBy(*event, *POSITION_COLUMNS).agg(F.min("arrival_ts").alias("arrival_ts"))
    first = F.min(F.struct("arrival_ts", *POSITION_COLUMNS)).alias("first")
    return (records.groupBy(*event)
            .agg(first, F.count("*").alias("n_records"), F.count_distinct("cluster").alias("n_clusters"))
            .select(*event[1:], *[F.col(f"first.{c}").alias(c) for c in POSITION_COLUMNS], "first.arrival_ts",
                    "n_records", "n_clusters"))


def login_attempts(raw: DataFrame) -> DataFrame:
    """Successful and rejected logins: account_id, published_s, success, message_id, ip."""
    env = parse_envelopes(raw).where(F.col("message_name").isin(SUCCESS, *REJECTIONS))
    return (with_event_time(with_payload(env))
            .select(v_account_number(F.col("payload_v")).alias("account_id"), "published_s",
                    (F.col("message_name") == SUCCESS).alias("success"), "message_id",
                    v_text(F.col("payload_v"), "event_info.ip").alias("ip"))
            .where(F.col("account_id").isNotNull() & F.col("published_s").isNotNull()))


def rejected_before_success(attempts: DataFrame, chunk_s: int = DAY_S) -> DataFrame:
    """Per account and second with a successful login, the rejected ones since the success before it.

    A success ends the series of rejections up to and including its own second.  Series without a
    rejection and rejections after the last success give no row.
    """
    prev = latest_at(attempts, ["account_id"], "published_s", F.col("success"), "prev_login_s", chunk_s, strictly_before=True)
    # the next success is the latest one when time runs backwards
    both = latest_at(prev.withColumn("back", -F.col("published_s")), ["account_id"], "back", F.col("success"), "next", chunk_s)
    return (both.where(~F.col("success") & F.col("next").isNotNull())
            .groupBy("account_id", (-F.col("next")).alias("login_s"), "prev_login_s")
            .agg(F.count_distinct("message_id").alias("rejected"), F.min("published_s").alias("first_rejected_s"),
                 F.count_distinct("ip").alias("n_ips"))
            .select("account_id", "login_s", "prev_login_s", "rejected", "first_rejected_s", "n_ips"))


def changes_after_login(events: DataFrame, chunk_s: int = DAY_S) -> DataFrame:
    """Every event other than logins and signups with the account's latest login until then.

    ``events`` has kind, message_id, account_id, published_s (both without nulls) and the position.
    """
    seen = latest_at(events, ["account_id"], "published_s", F.col("kind") == "login", "login_s", chunk_s)
    return (seen.where(~F.col("kind").isin("login", "signup"))
            .select("kind", "message_id", "account_id", "published_s", *POSITION_COLUMNS, "login_s",
                    (F.col("published_s") - F.col("login_s")).alias("since_login_s")))


def activation_cohorts(events: DataFrame) -> DataFrame:
    """Per UTC day of signup: new accounts, and those whose first login came within an hour, a day, or at all.

    ``events`` has kind, account_id and published_s of signups and logins, without nulls.
    """
    signups = events.where(F.col("kind") == "signup").groupBy("account_id").agg(F.min("published_s").alias("signup_s"))
    logins = events.where(F.col("kind") == "login").select("account_id", "published_s").distinct()
    first = (logins.join(signups, "account_id").where(F.col("published_s") >= F.col("signup_s"))
             .groupBy("account_id").agg(F.min("published_s").alias("login_s")))
    wait = F.col("login_s") - F.col("signup_s")
    return (signups.join(first, "account_id", "left")
            .groupBy(F.date_from_unix_date(F.floor(F.col("signup_s") / DAY_S).cast("int")).alias("signup_date"))
            .agg(F.count("*").alias("signups"), F.count_if(wait <= HOUR_S).alias("within_hour"),
                 F.count_if(wait <= DAY_S).alias("within_day"), F.count("login_s").alias("ever")))


def tag_logins(logins: DataFrame, profiles: DataFrame) -> DataFrame:
    """``logins`` with the account's profile of the latest date before the login's UTC day.

    ``profiles`` has account_id, profile_date, line and the tags country, tier, opened.  Of several lines of
    an account and date the last one in text order counts.  The lookup runs on one row per account and
    date; profiles of the login's day or later never matter.
    """
    tags = F.struct("profile_date", "country", "tier", "opened")
    known = profiles.groupBy("account_id", F.unix_date("profile_date").alias("day")).agg(F.max_by(tags, "line").alias("tags"))
    dated = logins.withColumn("day", F.floor(F.col("published_s") / DAY_S).cast("int"))
    asked = dated.select("account_id", "day").distinct().join(known, ["account_id", "day"], "full_outer")
    before = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    found = asked.select("account_id", "day", F.last("tags", ignorenulls=True).over(before).alias("tags"))
    return dated.join(found, ["account_id", "day"], "left").select(*logins.columns, "tags.*")
