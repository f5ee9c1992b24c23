"""Account journeys and the nightly run against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
from bisect import bisect_left
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import ingest, snapshots
from ledgerline.operators.journeys import rejected_before_success
from ledgerline.plans import accounts, journeys, messages, nightly
from ledgerline.plans import snapshots as snapshot_jobs
from ledgerline.sources.tables import read_table

DAY = 86_400
POSITION = ("cluster", "topic", "kafka_partition", "kafka_offset")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture()
def events(spark, folder):
    found = ingest.ingest_typed_events(read_table(spark, folder, "raw_messages"))[0]
    return [r for r in found.collect() if r.account_id is not None and r.published_s is not None]


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def times(events, kind):
    found = defaultdict(set)
    for r in events:
        if r.kind == kind:
            found[r.account_id].add(r.published_s)
    return {account: sorted(seconds) for account, seconds in found.items()}


def test_changes_follow_the_latest_login(spark, folder, events):
    logins, expected = times(events, "login"), Counter()
    for r in events:
        if r.kind not in ("login", "signup"):
            earlier = [s for s in logins.get(r.account_id, []) if s <= r.published_s]
            last = max(earlier, default=None)
            expected[(r.kind, r.message_id, r.account_id, r.published_s, *[r[c] for c in POSITION], last,
                      None if last is None else r.published_s - last)] += 1
    assert rows(journeys.changes_after_login(spark, folder)) == expected and expected


def test_cohorts_count_first_logins(spark, folder, events):
    logins, expected = times(events, "login"), defaultdict(lambda: [0, 0, 0, 0])
    for account, signups in times(events, "signup").items():
        count = expected[dt.date(1970, 1, 1) + dt.timedelta(days=signups[0] // DAY)]
        count[0] += 1
        later = [s - signups[0] for s in logins.get(account, []) if s >= signups[0]]
        for i, longest in enumerate((3600, DAY, float("inf")), 1):
            count[i] += bool(later) and later[0] <= longest
    assert rows(journeys.signup_activation_cohorts(spark, folder)) == Counter((day, *n) for day, n in expected.items())


def test_logins_get_earlier_profiles_only(spark, folder, events):
    profiles = defaultdict(dict)
    for path, line in read_table(spark, folder, "profile_json").collect():
        try:
            fields = json.loads(line)
            day = dt.date.fromisoformat(path.split("dt=")[1].split("/")[0])
            account = int(fields["account_number"])
        except (ValueError, KeyError, TypeError, IndexError):
            continue
        profiles[account][day] = max(profiles[account].get(day, ""), line, key=str.encode)
    expected = Counter()
    for r in (r for r in events if r.kind == "login"):
        day = dt.date(1970, 1, 1) + dt.timedelta(days=r.published_s // DAY)
        known = max((d for d in profiles.get(int(r.account_id), {}) if d < day), default=None)
        fields = json.loads(profiles[int(r.account_id)][known]) if known else {}
        tags = [None if fields.get(c) is None else str(fields[c]) for c in ("country", "tier", "opened")]
        expected[(r.message_id, r.account_id, r.published_s, *[r[c] for c in POSITION], known, *tags)] += 1
    assert rows(journeys.tag_logins_point_in_time(spark, folder)) == expected


def test_each_event_once(spark, folder, scratch):
    found = journeys.deduplicate_events(spark, folder, f"{scratch}/run").collect()
    raw = {tuple(r[c] for c in POSITION): r for r in read_table(spark, folder, "raw_messages").collect()}
    valid = [raw[tuple(r)] for r in messages.parse_envelopes(spark, folder).select(*POSITION).distinct().collect()]
    copies = defaultdict(list)
    for r in valid:
        copies[r.msg_value].append(r)
    first = [min((r.arrival_ts, *[r[c] for c in POSITION]) for r in group) + (len(group), len({r.cluster for r in group}))
             for group in copies.values()]
    assert Counter((r.arrival_ts, *[r[c] for c in POSITION], r.n_records, r.n_clusters) for r in found) == Counter(first)
    assert spark.read.parquet(f"{scratch}/run/rejects").count() == messages.envelope_rejects(spark, folder).count()


def test_series_of_rejected_logins(spark):
    # made-up attempts: (account, second, success, message, address)
    made_up = [(1, 5, False, "a", "x"), (1, 5, False, "a", "x"), (1, 90_000, False, "b", None), (1, 90_000, True, "c", "y"),
               (1, 90_001, True, "d", "y"), (1, 400_000, False, "e", "x"), (1, 400_007, False, "f", "z"), (1, 400_009, True, "g", "z"),
               (1, 400_010, False, "h", "z"), (2, 7, False, "i", "x"), (3, 7, True, "j", "x")]
    attempts = spark.createDataFrame(made_up, "account_id long, published_s long, success boolean, message_id string, ip string")
    assert rows(rejected_before_success(attempts)) == Counter([(1, 90_000, None, 2, 5, 1), (1, 400_009, 90_001, 2, 400_000, 2)])


def test_rejected_logins_of_the_topic(spark, folder):
    attempts = [r for r in journeys.journeys.login_attempts(read_table(spark, folder, "raw_messages")).collect()]
    wins, series = defaultdict(set), defaultdict(list)
    for r in attempts:
        if r.success:
            wins[r.account_id].add(r.published_s)
    for r in attempts:
        seconds = sorted(wins[r.account_id])
        at = bisect_left(seconds, r.published_s)
        if not r.success and at < len(seconds):
            series[(r.account_id, seconds[at], seconds[at - 1] if at else None)].append(r)
    expected = Counter((*key, len({r.message_id for r in s}), min(r.published_s for r in s), len({r.ip for r in s} - {None}))
                       for key, s in series.items())
    assert rows(journeys.rejected_logins_before_success(spark, folder)) == expected


def test_history_covers_each_snapshot(spark, folder):
    history = journeys.account_attribute_history(spark, folder).collect()
    pairs = defaultdict(set)
    for r in snapshot_jobs.read_snapshot(spark, folder).where("layer = 'daily'").collect():
        pairs[r.snapshot_date].add((r.id, r.value))
    for day, expected in pairs.items():
        valid = [(r.id, r.value) for r in history if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)]
        assert len(valid) == len(set(valid)) and set(valid) == expected


def test_attribute_parts(spark):
    frame = spark.createDataFrame([("C|4|DE||5|x|0|2013-1-1",), ("C|4|DE|retail|5|1|0|2013-02-30",), ("C|4",)], "value string")
    found = [tuple(r) for r in frame.select(*snapshots.typed_attributes(F.col("value"))).collect()]
    assert found == [("C", 4, "DE", "", 5, None, 0, dt.date(2013, 1, 1)), ("C", 4, "DE", "retail", 5, 1, 0, None), (None,) * 8]


def test_runs_by_day_end_in_the_same_store(spark, sf001, scratch):
    raw = read_table(spark, sf001, "raw_messages")
    days = sorted({dt.date(1970, 1, 1) + dt.timedelta(days=r[0] // DAY) for r in ingest.assign_event_time(ingest.parse_envelopes(raw))
                   .where("published_s is not null").select(F.expr(f"published_s div {DAY} * {DAY}")).distinct().collect()})
    assert len(days) > 1
    once, previous = rows(nightly.nightly_store_update(spark, sf001)), None
    for i, day in enumerate(days):
        store = nightly.nightly_store_update(spark, sf001, day=day, previous=previous, out_dir=f"{scratch}/{i}")
        previous = f"{scratch}/{i}"
    assert rows(store) == once
    pending = {r.row_key for r in store.where("family = 'temp_record' and qualifier = 'create_time'").collect()}
    assert pending == {str(r.account_id) for r in accounts.pending_signups_after(spark, sf001).collect()}


def test_old_signups_can_expire(spark, sf001):
    def count(**options):
        return nightly.nightly_store_update(spark, sf001, **options).where("family = 'temp_record'").count()
    assert count(expire_s=0) < count(expire_s=100 * 365 * DAY) == count()
