"""Trailing login age and signup-login matching on hand-made rows and against brute force."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import accounts as ac
from ledgerline.operators import login_age as la
from ledgerline.plans import accounts as plan_accounts


def test_trailing_mean_fixture(spark):
    totals = spark.createDataFrame(
        [(100, 30, 2), (102, 60, 1), (104, 11, 1), (106, 0, 0), (108, 5, 1), (120, -7, 1)],
        "bucket_s long, all_time long, all_num long")
    got = {r.bucket_s: (r.trailing_time, r.trailing_num, r.avg_time)
           for r in la.trailing_mean(totals, period_s=4).collect()}
    assert got == {100: (30, 2, 15.0), 102: (90, 3, 30.0), 104: (101, 4, 25.25), 108: (16, 2, 8.0),
                   120: (-7, 1, -7.0)}


@pytest.mark.parametrize("chunk", [4, 7, 50, 100000])
def test_chunked_window_equals_global_window(spark, chunk):
    rnd = random.Random(chunk)
    buckets = sorted(rnd.sample(range(0, 2000, 2), 300))
    rows = [(b, rnd.randint(-50, 500), rnd.randint(0, 3)) for b in buckets]
    totals = spark.createDataFrame(rows, "bucket_s long, all_time long, all_num long")
    got = {r.bucket_s: (r.trailing_time, r.trailing_num) for r in la.trailing_sums(totals, 4, chunk).collect()}
    for b, _, _ in rows:
        window = [(t, n) for bb, t, n in rows if b - 4 <= bb <= b]
        assert got[b] == (sum(t for t, _ in window), sum(n for _, n in window))


def latest_rows(spark, rows):
    df = spark.createDataFrame(rows, "bucket_s long, account_id long, kind string, time_s long")
    return df.withColumn("account_id", F.col("account_id").cast("decimal(20,0)"))


def test_matcher_fixture(spark):
    # interval 10: (bucket, account, kind, time)
    rows = [(0, 1, "signup", 1),
            (0, 2, "signup", 2), (0, 2, "login", 7),
            (0, 3, "signup", 3), (10, 3, "login", 14), (20, 3, "login", 25),
            (10, 4, "login", 15), (20, 4, "signup", 26)]
    latest = latest_rows(spark, rows)
    none = spark.createDataFrame([], "account_id decimal(20,0), created_s long")
    matches = {(int(r.account_id), r.bucket_s, r.created_s, r.login_s)
               for r in ac.signup_login_matcher(latest, none, chunk_length=10).collect()}
    assert matches == {(2, 0, 2, 7), (3, 10, 3, 14)}
    pending = {(int(r.account_id), r.created_s, r.set_bucket_s)
               for r in ac.pending_signups_after(latest, none).collect()}
    assert pending == {(1, 1, 0), (4, 26, 20)}
    lat = {(r.bucket_s, r.latency_sum, r.n)
           for r in ac.signup_latency_totals(ac.signup_login_matcher(latest, none)).collect()}
    assert lat == {(0, 5, 1), (10, 11, 1)}


def test_matcher_uses_stored_pending(spark):
    latest = latest_rows(spark, [(10, 5, "login", 12), (20, 5, "login", 22), (10, 6, "signup", 11)])
    stored = spark.createDataFrame([(5, 3), (6, 4), (7, 1)], "account_id int, created_s long").select(
        F.col("account_id").cast("decimal(20,0)"), "created_s")
    matches = {(int(r.account_id), r.bucket_s, r.created_s, r.login_s)
               for r in ac.signup_login_matcher(latest, stored).collect()}
    assert matches == {(5, 10, 3, 12)}
    pending = {(int(r.account_id), r.created_s, r.set_bucket_s)
               for r in ac.pending_signups_after(latest, stored).collect()}
    assert pending == {(6, 11, 10), (7, 1, None)}


def brute_force_matches(latest_rows_, pending):
    by_account = {}
    for b, a, kind, t in latest_rows_:
        by_account.setdefault(a, {}).setdefault(b, {})[kind] = t
    out = set()
    for a in set(by_account) | set(pending):
        state = pending.get(a)
        for b in sorted(by_account.get(a, {})):
            kinds = by_account[a][b]
            if "signup" in kinds and "login" in kinds:
                out.add((a, b, kinds["signup"], kinds["login"]))
            elif "signup" in kinds:
                state = kinds["signup"]
            elif state is not None:
                out.add((a, b, state, kinds["login"]))
                state = None
    return out


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_matcher_equals_sequential_fold(spark, data_root, which):
    base = f"{data_root}/{which}"
    latest = plan_accounts.latest_per_account(spark, base)
    rows = [(r.bucket_s, int(r.account_id), r.kind, r.time_s) for r in latest.collect()]
    pending = {int(r.account_id): r.created_s for r in plan_accounts._pending(spark, base).collect()}
    got = {(int(r.account_id), r.bucket_s, r.created_s, r.login_s)
           for r in plan_accounts.signup_login_matches(spark, base).collect()}
    assert got == brute_force_matches(rows, pending)


def test_matcher_hot_account_across_chunks(spark):
    rnd = random.Random(7)
    rows = []
    for b in range(0, 4000, 2):
        kinds = rnd.choice([("signup",), ("login",), ("signup", "login"), ()])
        for k in kinds:
            rows.append((b, 42, k, b + rnd.randint(-3, 3)))
    latest = latest_rows(spark, rows)
    none = spark.createDataFrame([], "account_id decimal(20,0), created_s long")
    got = {(int(r.account_id), r.bucket_s, r.created_s, r.login_s)
           for r in ac.signup_login_matcher(latest, none, chunk_length=100).collect()}
    assert got == brute_force_matches(rows, {})


def test_latest_per_account_last_arrival_wins(spark):
    t0 = dt.datetime(2024, 3, 4, 10, 0, 0)
    ev = spark.createDataFrame(
        [(1, "login", 100, 100, t0, "a", "t", 0, 5), (1, "login", 101, 101, t0 + dt.timedelta(seconds=3), "a", "t", 0, 6),
         (1, "login", 99, 101, t0 + dt.timedelta(seconds=1), "b", "t", 0, 1)],
        "account_id int, kind string, event_time_s long, published_s long, arrival_ts timestamp, cluster string, "
        "topic string, kafka_partition int, kafka_offset long").withColumn(
        "account_id", F.col("account_id").cast("decimal(20,0)"))
    got = [(r.bucket_s, r.time_s, r.n_events) for r in ac.latest_per_account(ev, 2).collect()]
    assert got == [(100, 101, 3)]
