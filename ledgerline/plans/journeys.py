"""Jobs that follow accounts through their events and attributes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import ingest, journeys, login_features
from ..operators import snapshots as sn
from ..session import new_run_dir
from ..sources.tables import read_table
from .other import typed_profiles


def _written(frame: DataFrame, path: str) -> DataFrame:
    frame.write.mode("errorifexists").parquet(path)
    return frame.sparkSession.read.parquet(path)


def _events(spark: SparkSession, base_dir: str, kinds: Iterable[str], job: str) -> DataFrame:
    """Events of ``kinds`` with account and publish time: parsed once and written, as the jobs read them twice."""
    events = (ingest.typed_events_full(read_table(spark, base_dir, "raw_messages"), kinds)
              .where(F.col("account_id").isNotNull() & F.col("published_s").isNotNull())
              .select("kind", "message_id", "account_id", "published_s", *ingest.POSITION_COLUMNS))
    return _written(events, f"{new_run_dir(spark, job)}/events")


def deduplicate_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each event once, however often it was delivered; writes the event table and the rejected records."""
    out = out_dir or new_run_dir(spark, "deduplicate_events")
    raw = read_table(spark, base_dir, "raw_messages")
    ingest.envelope_rejects(raw).write.mode("errorifexists").parquet(f"{out}/rejects")
    return _written(journeys.deduplicate_events(raw), f"{out}/events")


def rejected_logins_before_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Successful logins that ended a series of rejected ones: a sign of a guessed password."""
    attempts = journeys.login_attempts(read_table(spark, base_dir, "raw_messages"))
    out = new_run_dir(spark, "rejected_logins_before_success")
    return journeys.rejected_before_success(_written(attempts, f"{out}/attempts"))


def changes_after_login(spark: SparkSession, base_dir: str) -> DataFrame:
    """New cards and changes of email, phone or address with the login that they followed."""
    return journeys.changes_after_login(_events(spark, base_dir, ingest.ALL_KINDS, "changes_after_login"))


def signup_activation_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per signup day, how many new accounts logged in within an hour, within a day, or at all."""
    return journeys.activation_cohorts(_events(spark, base_dir, ("signup", "login"), "signup_activation_cohorts"))


def tag_logins_point_in_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each login with the account attributes known before its day."""
    date = F.regexp_extract("file_path", r"(?:^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1).try_cast("date")
    profiles = (typed_profiles(read_table(spark, base_dir, "profile_json"))
                .select(F.col("account_number").cast("decimal(20,0)").alias("account_id"), date.alias("profile_date"),
                        "line", "country", "tier", "opened")
                .where(F.col("account_id").isNotNull() & F.col("profile_date").isNotNull()))
    return journeys.tag_logins(_events(spark, base_dir, ("login",), "tag_logins_point_in_time").drop("kind"), profiles)


def account_attribute_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each account's attributes were, from when until when; writes the history and the bad lines."""
    out = out_dir or new_run_dir(spark, "account_attribute_history")
    lines = read_table(spark, base_dir, "snapshot_lines")
    sn.snapshot_line_rejects(lines).write.mode("errorifexists").parquet(f"{out}/rejects")
    return _written(sn.attribute_history(sn.read_snapshot(lines)), f"{out}/history")


def login_behaviour_features(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """What each account did in the hour and day before each login; writes the events and the feature table."""
    out = out_dir or new_run_dir(spark, "login_behaviour_features")
    events = journeys.deduplicate_events(read_table(spark, base_dir, "raw_messages"), {"ip": "event_info.ip", "city": "event_info.city"})
    events = events.where(F.col("account_id").isNotNull() & F.col("published_s").isNotNull())
    events = _written(events.select("message_name", "account_id", "published_s", "ip", "city", *ingest.POSITION_COLUMNS), f"{out}/events")
    return _written(login_features.login_behaviour(events), f"{out}/features")
