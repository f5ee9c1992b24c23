"""Jobs without a reference statement, checked against direct computations in Python."""

from __future__ import annotations

import json
from collections import defaultdict

import pyarrow.parquet as pq

from ledgerline.plans import messages as M
from ledgerline.plans import messages_sql as MS

from .compare import duck


def _profile_lines(base):
    return [r["line"] for r in pq.read_table(f"{base}/profile_json.parquet").to_pylist()]


def _exact_ages(base):
    rows = duck(base).execute("WITH " + MS._ENVELOPES + """
        SELECT published_s - (published_s % 3600) AS h, age_s, account_id FROM logins
        WHERE published_s IS NOT NULL""").fetchall()
    ages, accounts = defaultdict(list), defaultdict(set)
    for h, age, acct in rows:
        if age is not None:
            ages[h].append(age)
        if acct is not None:
            accounts[h].add(acct)
    return ages, accounts


def test_quantiles_within_rank_bound(spark, data_root):
    base = f"{data_root}/sf0.01"
    ages, _ = _exact_ages(base)
    for r in M.login_age_quantiles(spark, base).collect():
        vals = sorted(ages[r.hour_s])
        assert r.n == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_or_below = sum(v <= got for v in vals) / len(vals)
            below = sum(v < got for v in vals) / len(vals)
            assert below - 0.01 <= q <= at_or_below + 0.01


def test_distinct_accounts_within_five_percent(spark, data_root):
    base = f"{data_root}/sf0.01"
    _, accounts = _exact_ages(base)
    for r in M.approx_active_accounts(spark, base).collect():
        exact = len(accounts[r.hour_s])
        assert abs(r.approx_accounts - exact) <= 0.05 * exact


def _payloads(base):
    rows = duck(base).execute("WITH " + MS._ENVELOPES + " SELECT message_id, pj FROM events WHERE pj IS NOT NULL")
    return rows.fetchall()


def _leaves(node, path, out):
    if isinstance(node, dict):
        for k, v in node.items():
            _leaves(v, f"{path}.{k}" if path else k, out)
    elif isinstance(node, list):
        for i, v in enumerate(node):
            _leaves(v, f"{path}[{i}]", out)
    elif node is None:
        out.append((path, ""))
    elif isinstance(node, bool):
        out.append((path, "true" if node else "false"))
    else:
        out.append((path, node if isinstance(node, str) else str(node)))
