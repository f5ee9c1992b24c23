"""Data-quality jobs: reference SQL and the percentile rank bound."""

from __future__ import annotations

import pytest

from ledgerline.plans import quality as Q
from ledgerline.plans import quality_sql as QS

from .compare import assert_same, duck


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(Q.redelivery_report, QS.REDELIVERY_REPORT_SQL),
                                     (Q.envelope_quality_by_source, QS.ENVELOPE_QUALITY_BY_SOURCE_SQL)],
                         ids=["redelivery_report", "envelope_quality_by_source"])
def test_matches_sql(spark, data_root, which, job, sql):
    base = f"{data_root}/{which}"
    assert_same(job(spark, base), duck(base), sql)


def test_lateness_percentiles_within_rank_bound(spark, data_root):
    base = f"{data_root}/sf0.01"
    con = duck(base)
    exact = {}
    from ledgerline.plans.messages_sql import _ENVELOPES
    rows = con.execute("WITH " + _ENVELOPES + """
        SELECT published_s - (published_s % 3600) AS h, CAST(floor(epoch(arrival_ts)) AS BIGINT) - published_s AS l
        FROM events WHERE published_s IS NOT NULL""").fetchall()
    for h, late in rows:
        exact.setdefault(h, []).append(late)
    for r in Q.late_arrival_profile(spark, base).collect():
        vals = sorted(exact[r.hour_s])
        assert r.n == len(vals) and r.max_late_s == vals[-1]
        assert r.early == sum(v < 0 for v in vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            at_or_below = sum(v <= got for v in vals) / len(vals)
            below = sum(v < got for v in vals) / len(vals)
            assert below - 0.01 <= q <= at_or_below + 0.01
