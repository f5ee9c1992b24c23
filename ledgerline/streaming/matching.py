"""Signup-to-login matching with keyed state: what a stream remembers of each account.

An account's signups and logins wait in its state until no earlier message can arrive any more, that
is, until the watermark has passed their hour.  A timer then settles the hour's buckets in time order,
whatever their arrival order, and leaves at most one pending signup.  An update touches one hour of
state, so a row costs the same however long and busy the account's history is.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from ..functions.timefmt import bucket_start
from ..operators import accounts as ac

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

HOUR_S = 3600
SETTLED_DDL = "what string, account_id decimal(20,0), bucket_s bigint, created_s bigint, login_s bigint"
OPEN_DDL = "rows array<struct<bucket_s: bigint, kind: string, time_s: bigint, arrival: string>>"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def settle_buckets(rows: list, pending: tuple | None) -> tuple[list[tuple], tuple | None]:
    """Matches (bucket, created, login) of one account's buckets in time order, and the signup then pending
    as (created, bucket)."""
    buckets, matches = {}, []
    for bucket, kind, time, _ in rows:
        buckets.setdefault(bucket, {})[kind] = time
    for bucket, found in sorted(buckets.items()):
        if len(found) == 2:
            matches.append((bucket, found["signup"], found["login"]))
        elif "signup" in found:
            pending = (found["signup"], bucket)
        elif pending:
            matches.append((bucket, pending[0], found["login"]))
            pending = None
    return matches, pending


class AccountMatcher(StatefulProcessor):
    """Per account: ``open`` holds the last signup and login of each bucket by hour, ``pending`` the signup
    that no login has followed yet."""

    def init(self, handle) -> None:
        self.handle = handle
        self.open = handle.getMapState("open", "hour_s bigint", OPEN_DDL)
        self.pending = handle.getValueState("pending", "created_s bigint, bucket_s bigint")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        self.pending.update((initialState.created_s, None))

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        hours = {}
        for r in rows:
            last = hours.setdefault(r.bucket_s - r.bucket_s % HOUR_S, {})
            found = last.get((r.bucket_s, r.kind))
            if found is None or found[3] < r.arrival:
                last[r.bucket_s, r.kind] = (r.bucket_s, r.kind, r.time_s, r.arrival)
        for hour, last in hours.items():
            if self.open.containsKey((hour,)):
                for bucket, kind, time, arrival in self.open.getValue((hour,))[0]:
                    if (bucket, kind) not in last or last[bucket, kind][3] < arrival:
                        last[bucket, kind] = (bucket, kind, time, arrival)
            else:
                self.handle.registerTimer((hour + HOUR_S) * 1000)
            self.open.updateValue((hour,), (list(last.values()),))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        hour = (expiredTimerInfo.getExpiryTimeInMs() // 1000 - HOUR_S,)
        before = self.pending.get() if self.pending.exists() else None
        matches, after = settle_buckets(self.open.getValue(hour)[0], before and tuple(before))
        self.open.removeKey(hour)
        for bucket, created, login in matches:
            yield Row(what="match", account_id=key[0], bucket_s=bucket, created_s=created, login_s=login)
        if after != (before and tuple(before)):
            yield Row(what="pending", account_id=key[0], bucket_s=hour[0], created_s=after and after[0], login_s=None)
            self.pending.update(after) if after else self.pending.clear()

    def close(self) -> None:
        pass


def settled_accounts(events: DataFrame, pending: DataFrame, lateness: str, interval_s: int) -> DataFrame:
    """What the stream of account events settles: matches, and changes of an account's pending signup (a null
    ``created_s``: consumed).  ``pending`` holds the signups pending before the stream began."""
    arrival = F.concat_ws("\0", F.lpad(F.unix_micros("arrival_ts").cast("string"), 20, "0"), "cluster", "topic",
                          F.lpad(F.col("kafka_partition").cast("string"), 10, "0"), F.lpad(F.col("kafka_offset").cast("string"), 20, "0"))
    rows = (events.where(F.col("published_s").isNotNull())
            .withColumn("published_ts", F.timestamp_seconds("published_s")).withWatermark("published_ts", lateness)
            .select("account_id", "published_ts", bucket_start(F.col("published_s"), interval_s).alias("bucket_s"), "kind",
                    F.col("event_time_s").alias("time_s"), arrival.alias("arrival")))
    return rows.groupBy("account_id").transformWithState(
        AccountMatcher(), SETTLED_DDL, "Append", "EventTime", initialState=pending.groupBy("account_id"))


def open_state(spark: SparkSession, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """The account events not yet settled, one per bucket and kind, and the pending signups before them, as the
    last finished micro-batch left them."""
    def state(name: str) -> DataFrame:
        return spark.read.format("statestore").option("stateVarName", name).load(checkpoint)

    latest = (state("open").select("key.account_id", F.explode("user_map_value.rows").alias("r"))
              .select("r.bucket_s", "account_id", "r.kind", "r.time_s"))
    pending = state("pending").select("key.account_id", "value.created_s", F.col("value.bucket_s").alias("set_bucket_s"))
    return latest, pending


def all_matches(settled: DataFrame, latest: DataFrame, pending: DataFrame) -> DataFrame:
    """Stored matches, and those that hold so far among the account events not yet settled."""
    columns = ["account_id", "bucket_s", "created_s", "login_s"]
    return settled.where("what = 'match'").select(columns).unionByName(ac.signup_login_matcher(latest, pending).select(columns))
