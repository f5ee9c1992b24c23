"""Login features, the payload field catalog, restated means and the daily snapshot folder.  Small rows are made up."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.payload import parse_object
from ledgerline.operators import ingest, journeys
from ledgerline.operators.field_catalog import payload_field_catalog
from ledgerline.operators.login_features import CHANGES, login_behaviour
from ledgerline.plans import journeys as journey_jobs
from ledgerline.plans import quality as quality_jobs
from ledgerline.plans import snapshots as snapshot_jobs
from ledgerline.sources.tables import RAW_MESSAGES, STORE_CELLS, read_table
from ledgerline.streaming import restatement

POSITION = ("cluster", "topic", "kafka_partition", "kafka_offset")
HOUR, DAY = 3_600, 86_400


def rows(frame):
    return Counter(map(tuple, frame.collect()))


def features_by_hand(events):
    """The features from a plain look at all earlier events of the account."""
    accounts = defaultdict(list)
    for e in events:
        accounts[e.account_id].append(e)
    expected = Counter()
    for r in events:
        if r.message_name != journeys.SUCCESS:
            continue
        earlier = [e for e in accounts[r.account_id] if e.published_s < r.published_s]
        within = lambda names, length: sum(e.message_name in names and r.published_s - e.published_s <= length for e in earlier)
        logins = [e.published_s for e in earlier if e.message_name == journeys.SUCCESS]
        expected[(*[r[c] for c in POSITION], r.account_id, r.published_s, within([journeys.SUCCESS], HOUR), within([journeys.SUCCESS], DAY),
                  within(journeys.REJECTIONS, HOUR), within(journeys.REJECTIONS, DAY), within(CHANGES, DAY),
                  len({e.ip for e in earlier if e.ip is not None and r.published_s - e.published_s <= DAY}),
                  None if r.city is None else any(e.city == r.city for e in earlier),
                  r.published_s - max(logins) if logins else None)] += 1
    return expected


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_login_features_equal_a_look_at_all_earlier_events(spark, data_root, which, scratch):
    got = rows(journey_jobs.login_behaviour_features(spark, f"{data_root}/{which}", f"{scratch}/f"))
    assert got == features_by_hand(spark.read.parquet(f"{scratch}/f/events").collect()) and got


def test_login_features_at_the_edges_of_their_hour_and_day(spark):
    names = [journeys.SUCCESS, journeys.REJECTIONS[0], CHANGES[0]]
    seconds = [0, 0, 1, HOUR, HOUR + 1, DAY, DAY + 1, DAY + 2, 2 * DAY + 1, 5 * DAY]
    made = [(name, Decimal(1), s, [None, "a", "b"][(i + j) % 3], [None, "x"][i % 2]) for i, s in enumerate(seconds) for j, name in enumerate(names)]
    frame = spark.createDataFrame([(*r, "a", "t", 0, i) for i, r in enumerate(made)],
                                  "message_name string, account_id decimal(20,0), published_s bigint, ip string, city string, "
                                  "cluster string, topic string, kafka_partition int, kafka_offset bigint")
    for chunk_s in (DAY, 1_000):
        assert rows(login_behaviour(frame, chunk_s)) == features_by_hand(frame.collect())


def values(value, path):
    """Every value inside ``value`` as (path, type)."""
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(value), "number")
    if path is not None:
        yield path, kind
    if kind == "object":
        for key, held in value.items():
            yield from values(held, key if path is None else f"{path}.{key}")
    if kind == "array":
        for held in value:
            yield from values(held, f"{path}[]")


def catalog_by_hand(payloads):
    found, of_name = defaultdict(list), Counter()
    for name, second, text in payloads:
        of_name[name] += 1
        for field in set(values(json.loads(text), None)):
            found[(name, *field)].append(second)
    times = lambda seconds: [s for s in seconds if s is not None]
    return Counter((*key, len(s), of_name[key[0]], min(times(s), default=None), max(times(s), default=None)) for key, s in found.items())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_field_catalog_equals_a_walk_of_the_payloads(spark, data_root, which):
    decoded = ingest.with_event_time(ingest.with_payload(ingest.parse_envelopes(read_table(spark, f"{data_root}/{which}", "raw_messages"))))
    payloads = decoded.where("payload_json is not null").select("message_name", "published_s", "payload_json").collect()
    assert rows(quality_jobs.payload_field_catalog(spark, f"{data_root}/{which}")) == catalog_by_hand(payloads)


def test_field_catalog_of_odd_payloads(spark):
    texts = ['{"a":{"b":1},"t":["x","y",null],"e":[]}', '{"":{"":{"x":1.5}},"a":[[{"b":true},{"b":"c"}],[]]}', "{}", '{"a":' * 15 + "[1]" + "}" * 15]
    payloads = [("n", None if i == 2 else i, t) for i, t in enumerate(texts)] + [(None, None, '{"a":null}')]
    frame = spark.createDataFrame(payloads, "message_name string, published_s bigint, payload_json string")
    catalog = lambda frame: rows(payload_field_catalog(frame.withColumn("payload_v", parse_object(F.col("payload_json")))))
    assert catalog(frame) == catalog_by_hand(payloads)
    assert not catalog(frame.limit(0))


def login(second, age, offset, fields=12):
    """A made-up login message of an account that was ``age`` seconds old at ``second``."""
    envelope = ["topic://default.User_LoginSucceeded", "", "User_LoginSucceeded", str(offset), "", "",
                dt.datetime.fromtimestamp(second, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S"), "", "1", "1", "",
                "U30300" + json.dumps({"account": {"account_number": 1, "time_created": second - age}})]
    return ("1", "\x10".join(envelope[-fields:] if fields == 12 else envelope[:fields]), "acct_events", 0, offset, None, "a")


def test_restated_means_and_progress_of_both_inputs(spark, scratch):
    add = lambda name, messages: spark.createDataFrame(messages, RAW_MESSAGES).coalesce(1).toPandas().to_parquet(f"{scratch}/{name}.parquet", coerce_timestamps="us")
    spark.createDataFrame([], STORE_CELLS).write.parquet(f"{scratch}/store_cells.parquet")
    add("raw_messages", [login(100, 10, 1), login(110, 20, 2)])
    add("backlog_messages", [login(104, 40, 3), login(104, 40, 4, fields=11)])
    run = lambda out, **kw: sorted(tuple(r) for r in restatement.restate_login_age(spark, scratch, f"{scratch}/{out}", **kw).collect())
    expected = [(104, None, None, 50, 2, 25.0), (110, 2, 15.0, 70, 3, 23.33)]
    assert run("out") == expected
    assert run("out") == expected  # the same backlog adds nothing
    assert restatement.rejected(spark, f"{scratch}/out").count() == 1
    add("backlog_messages_2", [login(110, 50, 5)])
    assert run("out") == [(104, None, None, 50, 2, 25.0), (110, 2, 15.0, 120, 4, 30.0)]
    with pytest.raises(Exception, match="bad envelope"):
        run("strict", strict=True)


def test_daily_snapshots_in_one_folder_go_on_from_each_other(spark, sf001, scratch):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 8)
    snapshot_jobs.daily_snapshot_accumulate(spark, sf001, first, f"{scratch}/all")
    got = rows(snapshot_jobs.daily_snapshot_accumulate(spark, sf001, second, f"{scratch}/all"))
    backfilled = snapshot_jobs.snapshot_backfill(spark, sf001).where(F.col("snapshot_date") == F.lit(second)).select("id", "value")
    assert got == rows(backfilled)
    dates = snapshot_jobs.snapshot_as_of(spark, "no tables are read", "snowball", first, dt.date(2024, 1, 9), f"{scratch}/all")
    assert {r.target_date.day: r.as_of_date and r.as_of_date.day for r in dates.collect()} == {1: None, **{d: 1 for d in range(2, 9)}, 9: 8}
