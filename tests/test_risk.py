"""Takeover scoring and sybil grouping on made-up signups and logins."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerline.operators import risk
from ledgerline.sources.tables import RAW_MESSAGES, STORE_CELLS

SEP = "\u0010"
PREFIX = {"login": "topic://default.User_LoginSucceeded", "signup": "topic://default.User_NewAccountCreated",
          "rejected": "topic://default.User_LoginRejected", "email": "topic://User.EmailChanged"}
NAME = {"login": "User_LoginSucceeded", "signup": "User_NewAccountCreated", "rejected": "User_LoginRejected",
        "email": "EmailChanged"}


def message(kind, account, t, ip, ua="", city="X", flow="web"):
    # made-up event for the test
    payload = {"event_info": {"ip": ip, "ua": ua, "city": city},
               "account": {"account_number": account, "time_created": 1_600_000_000, "last_time_opened": t - 100}}
    if kind == "signup":
        payload["signup"] = {"flow": flow}
    when = dt.datetime.fromtimestamp(t, dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    fields = [PREFIX[kind], NAME[kind], NAME[kind], f"m{account}{t}", "EVENT", "svc", when, "", "1", "1", "app",
              "U30300" + json.dumps(payload)]
    return SEP.join(fields)


def raw(spark, msgs):
    ts = dt.datetime(2024, 3, 4)
    return spark.createDataFrame([(None, m, "acct_events", 0, i, ts, "a") for i, m in enumerate(msgs)], RAW_MESSAGES)


def test_takeover_signals(spark):
    t = 1_709_600_000
    msgs = [message("login", 1, t, "10.0.0.1"),
            message("login", 1, t + 86_400, "10.0.0.1"),
            message("rejected", 1, t + 2 * 86_400 - 60, "10.9.9.9"),
            message("login", 1, t + 2 * 86_400, "10.9.9.9", ua="curl/8.4.0"),
            message("email", 1, t + 2 * 86_400 + 30, "10.9.9.9")]
    cells = spark.createDataFrame([("cnt:acct:1", "counter", "total", 1, "42")], STORE_CELLS)
    rows = {r.published_s - t: r for r in risk.account_takeover_scoring(raw(spark, msgs), cells).collect()}
    assert rows[0].reasons == [] and rows[86_400].reasons == []
    hot = rows[2 * 86_400]
    assert set(hot.reasons) == {"new_ip", "recent_failures", "credential_change", "automation_agent"}
    assert hot.risk_score > rows[0].risk_score and hot.activity == 42 and hot.recent_failures == 1


def test_sybil_groups_share_fingerprints(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    t = 1_709_600_000
    msgs = [message("signup", 1, t, "10.1.1.1"), message("signup", 2, t + 5, "10.1.1.2"),   # same /24, same burst
            message("signup", 3, t + 9_000, "10.1.1.2"),                                     # same address as 2
            message("signup", 4, t + 50, "10.7.7.7", ua="Dev/1", city="C"),
            message("signup", 5, t + 60, "10.8.8.8", ua="Dev/1", city="C"),                # same device burst
            message("signup", 6, t + 70, "10.6.6.6")]                                        # alone
    got = {int(r.account_id): (int(r.group_id), r.n_accounts)
           for r in risk.sybil_signup_clusters(raw(spark, msgs)).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 2), 5: (4, 2)}


def test_connected_groups_long_chain(spark, scratch):
    spark.sparkContext.setCheckpointDir(scratch)
    edges = spark.createDataFrame([(i, f"k{i // 2}") for i in range(400)] + [(i, f"j{(i + 1) // 2}") for i in range(400)],
                                  "account_id long, fp string")
    groups = risk.connected_groups(edges)
    assert groups.select(F.countDistinct("group_id")).first()[0] == 1
    assert groups.agg(F.min("group_id")).first()[0] == 0
