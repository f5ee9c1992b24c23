"""Message jobs against independent DuckDB statements, on the small and the odd tables."""

from __future__ import annotations

import pytest

from ledgerline.plans import messages as M
from ledgerline.plans import messages_sql as S
from ledgerline.streaming import jobs as J

from .compare import assert_same, duck

CASES = [
    (M.login_age, S.LOGIN_AGE_SQL),
    (M.login_age_totals, S.LOGIN_AGE_TOTALS_SQL),
    (M.trailing_login_age, S.TRAILING_LOGIN_AGE_SQL),
    (M.message_name_counts, S.MESSAGE_NAME_COUNTS_SQL),
    (M.envelope_rejects, S.ENVELOPE_REJECTS_SQL),
    (M.decode_payloads, S.DECODE_PAYLOADS_SQL),
    (M.assign_event_time, S.ASSIGN_EVENT_TIME_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, which, job, sql):
    base = f"{data_root}/{which}"
    assert_same(job(spark, base), duck(base), sql)


MORE = [
    (M.ingest_typed_events, S.INGEST_TYPED_EVENTS_SQL),
    (M.login_age_monitor_result, S.LOGIN_AGE_MONITOR_SQL),
    (M.login_age_arrival_buckets, S.LOGIN_AGE_ARRIVAL_BUCKETS_SQL),
    (J.stream_tumbling_totals, S.STREAM_TUMBLING_TOTALS_SQL),
    (J.read_messages, S.READ_MESSAGES_SQL),
    (J.tap_stream, S.TAP_STREAM_SQL),
]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_sql(spark, data_root, which, job, sql):
    base = f"{data_root}/{which}"
    assert_same(job(spark, base), duck(base), sql)
