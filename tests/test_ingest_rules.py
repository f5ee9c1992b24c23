"""Envelope, payload and publish-time rules on hand-made records."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions.rounding import ratio_round2
from ledgerline.functions.timefmt import parse_leading_datetime
from ledgerline.operators import ingest
from ledgerline.sources.tables import RAW_MESSAGES

SEP = "\u0010"
LOGIN = "topic://default.User_LoginSucceeded"


def envelope(payload: str, published: str = "2024-03-04 10:00:00", queue: str = LOGIN, n_fields: int = 12,
             msg_id: str = "m1") -> str:
    # made-up envelope fields for the test
    fields = [queue, "User_LoginSucceeded", "User_LoginSucceeded", msg_id, "EVENT", "authsvc",
              published, "", "1", "1", "app=test", payload]
    if n_fields < 12:
        fields = fields[:n_fields - 1] + [fields[-1]]
    elif n_fields > 12:
        fields = fields[:11] + ["extra"] * (n_fields - 12) + [fields[-1]]
    return SEP.join(fields)


def raw(spark, values):
    ts = dt.datetime(2024, 3, 4, 10, 0, 1)
    rows = [(None, v, "acct_events", 0, i, ts, "a") for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RAW_MESSAGES)


def test_envelope_validity_and_rejects(spark):
    good = envelope('U30300{"a":1}')
    values = [good, good + SEP + SEP, envelope('U30300{"a":1}', n_fields=11),
              envelope('U30300{"a":1}', n_fields=13), envelope(""), envelope("abc")]
    df = raw(spark, values)
    parsed = ingest.parse_envelopes(df)
    assert sorted(r.kafka_offset for r in parsed.collect()) == [0, 1]
    rej = {r.kafka_offset: (r.reason, r.n_fields) for r in ingest.envelope_rejects(df).collect()}
    assert rej == {2: ("field_count", 11), 3: ("field_count", 13), 4: ("field_count", 11),
                   5: ("short_payload", 12)}
    assert parsed.count() + len(rej) == df.count()


def test_payload_decoding_fallbacks(spark):
    values = [envelope('U30300{"a":1}'), envelope("XXXXXXhello"), envelope("U30300{oops"),
              envelope("U80000[1,2]"), envelope('U80000{"a":1} trailing')]
    dec = ingest.decode_payloads(ingest.parse_envelopes(raw(spark, values)))
    got = {r.kafka_offset: (r.payload_json, r.payload_text) for r in dec.collect()}
    assert got == {0: ('{"a":1}', None), 1: (None, "hello"), 2: (None, "{oops"), 3: (None, "[1,2]"),
                   4: (None, '{"a":1} trailing')}


def test_publish_time_parsing(spark):
    cases = [("2016-03-30 00:45:04", "America/Los_Angeles", 1459323904),
             ("2016-03-30 00:45:04.123", "UTC", 1459298704),
             ("2016-3-5 1:2:3", "UTC", 1457139723),
             ("2024-03-04 02:44:21 PST", "UTC", 1709520261),
             ("bad", "UTC", None), ("2016-02-30 00:00:00", "UTC", None), ("2024-03-04 25:00:00", "UTC", None),
             ("", "UTC", None), ("1709648499", "UTC", None)]
    for text, zone, want in cases:
        row = spark.range(1).select(
            F.unix_seconds(parse_leading_datetime(F.lit(text), zone)).alias("s")).first()
        assert row.s == want, text


def test_prefix_filter_is_exact(spark):
    values = [envelope("U30300{}"), " " + envelope("U30300{}"), envelope("U30300{}", queue=LOGIN.lower()),
              envelope("U30300{}", queue=LOGIN + ".v2")]
    kept = ingest.filter_events(raw(spark, values))
    assert sorted(r.kafka_offset for r in kept.collect()) == [0, 3]


def test_ratio_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(201, 200), (-201, 200), (101, 4), (-7, 1), (1, 3), (2, 3)], "s long, n long")
    got = [r.v for r in df.select(ratio_round2(F.col("s"), F.col("n")).alias("v")).collect()]
    assert got == [1.01, -1.01, 25.25, -7.0, 0.33, 0.67]


def test_sizing_scales_with_input():
    from ledgerline.session import sizing_for
    small = sizing_for(10 * 2**20, 8)
    large = sizing_for(100 * 2**40, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
