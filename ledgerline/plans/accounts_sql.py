"""Reference SQL (DuckDB dialect) for the signup-login jobs, used to test them.

The matcher is stated with a plain per-account ``lag`` over the single-kind buckets: a
login-only bucket matches when the account's previous single-kind bucket (or, before
any, a stored pending signup) is a signup.
"""

from .messages_sql import _ENVELOPES

_ACCOUNTS = "WITH " + _ENVELOPES + r""",
account_events AS (
    SELECT account_id,
           CASE WHEN starts_with(msg_value, 'topic://default.User_NewAccountCreated') THEN 'signup' ELSE 'login' END AS kind,
           CASE WHEN starts_with(msg_value, 'topic://default.User_NewAccountCreated') THEN created_s ELSE published_s END
               AS event_time_s,
           published_s, arrival_ts, cluster, topic, kafka_partition, kafka_offset
    FROM events
    WHERE (starts_with(msg_value, 'topic://default.User_NewAccountCreated')
           OR starts_with(msg_value, 'topic://default.User_LoginSucceeded'))
      AND pj IS NOT NULL AND account_id IS NOT NULL
),
kept AS (SELECT * FROM account_events WHERE event_time_s IS NOT NULL),
ranked AS (
    SELECT published_s - (published_s % 2) AS bucket_s, account_id, kind, event_time_s,
           row_number() OVER (PARTITION BY published_s - (published_s % 2), account_id, kind
                              ORDER BY arrival_ts DESC, cluster DESC, topic DESC, kafka_partition DESC,
                                       kafka_offset DESC) AS rn,
           count(*) OVER (PARTITION BY published_s - (published_s % 2), account_id, kind) AS n_events
    FROM kept WHERE published_s IS NOT NULL
),
latest AS (SELECT bucket_s, account_id, kind, event_time_s AS time_s, n_events FROM ranked WHERE rn = 1),
stored_latest AS (
    SELECT row_key, arg_max(value, version) AS value FROM store_cells
    WHERE family = 'temp_record' AND qualifier = 'create_time' GROUP BY row_key
),
pending AS (
    SELECT CAST(row_key AS DECIMAL(20,0)) AS account_id, CAST(value AS BIGINT) AS created_s
    FROM stored_latest
    WHERE regexp_full_match(row_key, '[0-9]+') AND length(row_key) <= 20
      AND regexp_full_match(value, '-?[0-9]+') AND try_cast(value AS BIGINT) IS NOT NULL
),
pairs AS (
    SELECT bucket_s, account_id,
           max(time_s) FILTER (WHERE kind = 'signup') AS signup_s,
           max(time_s) FILTER (WHERE kind = 'login') AS login_s,
           count(*) AS kinds
    FROM latest GROUP BY bucket_s, account_id
),
states AS (
    SELECT account_id, bucket_s AS ord, bucket_s AS set_bucket_s,
           CASE WHEN signup_s IS NOT NULL THEN 'S' ELSE 'L' END AS state,
           coalesce(signup_s, login_s) AS t
    FROM pairs WHERE kinds = 1
    UNION ALL
    SELECT account_id, -4611686018427387904 AS ord, NULL AS set_bucket_s, 'S' AS state, created_s AS t FROM pending
),
lagged AS (
    SELECT *, lag(state) OVER (PARTITION BY account_id ORDER BY ord) AS prev_state,
              lag(t) OVER (PARTITION BY account_id ORDER BY ord) AS prev_t
    FROM states
),
matches AS (
    SELECT account_id, bucket_s, signup_s AS created_s, login_s FROM pairs WHERE kinds = 2
    UNION ALL
    SELECT account_id, set_bucket_s AS bucket_s, prev_t AS created_s, t AS login_s
    FROM lagged WHERE state = 'L' AND prev_state = 'S'
)
"""

ACCOUNT_EVENTS_SQL = _ACCOUNTS + """
SELECT account_id, kind, event_time_s, published_s, arrival_ts, cluster, topic, kafka_partition, kafka_offset
FROM kept
"""

LATEST_PER_ACCOUNT_SQL = _ACCOUNTS + "SELECT bucket_s, account_id, kind, time_s, n_events FROM latest"

MATCH_SIGNUP_LOGIN_SQL = _ACCOUNTS + """
SELECT account_id, bucket_s, signup_s AS created_s, login_s FROM pairs WHERE kinds = 2
"""

UNMATCHED_ACCOUNTS_SQL = _ACCOUNTS + """
SELECT l.bucket_s, l.account_id, l.kind, l.time_s
FROM latest l JOIN pairs p ON l.bucket_s = p.bucket_s AND l.account_id = p.account_id
WHERE p.kinds = 1
"""

LOOKUP_PENDING_SQL = _ACCOUNTS + """
SELECT l.account_id, l.bucket_s, p.created_s, l.time_s AS login_s
FROM latest l JOIN pending p ON l.account_id = p.account_id
WHERE l.kind = 'login'
"""

SIGNUP_LOGIN_MATCHER_SQL = _ACCOUNTS + "SELECT account_id, bucket_s, created_s, login_s FROM matches"

PENDING_SIGNUPS_AFTER_SQL = _ACCOUNTS + """
SELECT account_id, arg_max(t, ord) AS created_s, arg_max(set_bucket_s, ord) AS set_bucket_s
FROM states GROUP BY account_id HAVING arg_max(state, ord) = 'S'
"""

SIGNUP_LATENCY_TOTALS_SQL = _ACCOUNTS + """
SELECT bucket_s, CAST(sum(login_s - created_s) AS BIGINT) AS latency_sum, count(*) AS n
FROM matches GROUP BY bucket_s
"""
