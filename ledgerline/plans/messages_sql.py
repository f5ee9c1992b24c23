"""Reference SQL (DuckDB dialect) for the message jobs, used to test them.

Each statement runs over views named after the input tables and states what the job
returns independently of the Spark code: DuckDB's own JSON validator and timestamp
parser stand in for the Spark expressions.
"""

# Envelope split, validity, payload decoding and publish time for every raw record.
_ENVELOPES = r"""
parts AS (
    SELECT *, string_split(regexp_replace(msg_value, chr(16) || '+$', ''), chr(16)) AS f
    FROM raw_messages
),
envelopes AS (
    SELECT msg_key, msg_value, topic, kafka_partition, kafka_offset, arrival_ts, cluster,
           f[3] AS message_name, f[4] AS message_id, f[5] AS message_type, f[7] AS time_published,
           f[8] AS time_consumed, f[12] AS payload_raw
    FROM parts WHERE len(f) = 12 AND length(f[12]) >= 6
),
decoded AS (
    SELECT *, substr(payload_raw, 1, 6) AS marker, substr(payload_raw, 7) AS body,
           regexp_extract(time_published,
               '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})',
               ['y', 'mo', 'd', 'h', 'mi', 's']) AS t
    FROM envelopes
),
timed AS (
    SELECT *,
        CASE WHEN marker IN ('U30300', 'U80000') AND json_valid(body) AND json_type(body) = 'OBJECT'
             THEN body END AS pj,
        try_strptime(printf('%04d-%02d-%02d %02d:%02d:%02d',
                            try_cast(t.y AS INT), try_cast(t.mo AS INT), try_cast(t.d AS INT),
                            try_cast(t.h AS INT), try_cast(t.mi AS INT), try_cast(t.s AS INT)),
                     '%Y-%m-%d %H:%M:%S') AS pts
    FROM decoded
),
events AS (
    SELECT *, CAST(epoch(pts) AS BIGINT) AS published_s,
        CASE WHEN regexp_full_match(json_extract_string(pj, '$.account.time_created'), '-?[0-9]+')
             THEN try_cast(json_extract_string(pj, '$.account.time_created') AS BIGINT) END AS created_s,
        CASE WHEN regexp_full_match(json_extract_string(pj, '$.account.account_number'), '-?[0-9]+')
             THEN try_cast(json_extract_string(pj, '$.account.account_number') AS DECIMAL(20,0)) END AS account_id
    FROM timed
),
logins AS (
    SELECT *, published_s - created_s AS age_s,
           published_s - (published_s % 2) AS bucket_s
    FROM events WHERE starts_with(msg_value, 'topic://default.User_LoginSucceeded')
)
"""

LOGIN_AGE_SQL = "WITH " + _ENVELOPES + """
SELECT message_id, account_id, published_s, bucket_s, age_s,
       cluster, topic, kafka_partition, kafka_offset
FROM logins
"""

LOGIN_AGE_TOTALS_SQL = "WITH " + _ENVELOPES + """
SELECT bucket_s, coalesce(sum(age_s), 0)::BIGINT AS all_time, count(age_s)::BIGINT AS all_num
FROM logins WHERE bucket_s IS NOT NULL GROUP BY bucket_s
"""

# Trailing sums over a closed 120 s range and the exact half-away-from-zero mean.
TRAILING_LOGIN_AGE_SQL = "WITH " + _ENVELOPES + """,
totals AS (
    SELECT bucket_s, coalesce(sum(age_s), 0)::HUGEINT AS all_time, count(age_s)::HUGEINT AS all_num
    FROM logins WHERE bucket_s IS NOT NULL GROUP BY bucket_s
),
trail AS (
    SELECT bucket_s, all_num,
        sum(all_time) OVER (ORDER BY bucket_s RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS tt,
        sum(all_num) OVER (ORDER BY bucket_s RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS tn
    FROM totals
)
SELECT bucket_s, tt::BIGINT AS trailing_time, tn::BIGINT AS trailing_num,
       sign(tt) * ((200 * abs(tt) + tn) // (2 * tn)) / 100.0 AS avg_time
FROM trail WHERE all_num > 0
"""

MESSAGE_NAME_COUNTS_SQL = "WITH " + _ENVELOPES + """
SELECT published_s - (published_s % 2) AS bucket_s, message_name, count(*) AS n
FROM events WHERE published_s IS NOT NULL GROUP BY ALL
"""

ENVELOPE_REJECTS_SQL = r"""
WITH parts AS (
    SELECT *, string_split(regexp_replace(msg_value, chr(16) || '+$', ''), chr(16)) AS f
    FROM raw_messages
)
SELECT cluster, topic, kafka_partition, kafka_offset, msg_value,
       CASE WHEN len(f) <> 12 THEN 'field_count' ELSE 'short_payload' END AS reason,
       len(f)::INT AS n_fields
FROM parts WHERE len(f) <> 12 OR length(f[12]) < 6
"""

DECODE_PAYLOADS_SQL = "WITH " + _ENVELOPES + """
SELECT message_id, message_name, marker, pj AS payload_json,
       CASE WHEN pj IS NULL THEN body END AS payload_text,
       cluster, topic, kafka_partition, kafka_offset
FROM events
"""

ASSIGN_EVENT_TIME_SQL = "WITH " + _ENVELOPES + """
SELECT message_id, time_published, published_s, timezone('UTC', pts) AS published_ts,
       cluster, topic, kafka_partition, kafka_offset
FROM events
"""

_KINDS = """
    CASE WHEN starts_with(msg_value, 'topic://default.User_LoginSucceeded') THEN 'login'
         WHEN starts_with(msg_value, 'topic://default.User_NewAccountCreated') THEN 'signup'
         WHEN starts_with(msg_value, 'topic://default.idicreditcardcreate2eventservice') THEN 'card_added'
         WHEN starts_with(msg_value, 'topic://User.EmailChanged') THEN 'email_changed'
         WHEN starts_with(msg_value, 'topic://User.PhoneChanged') THEN 'phone_changed'
         WHEN starts_with(msg_value, 'topic://User.AddressChanged') THEN 'address_changed' END
"""

INGEST_TYPED_EVENTS_SQL = "WITH " + _ENVELOPES + """,
kinded AS (SELECT *, """ + _KINDS + """ AS kind FROM events)
SELECT kind, message_id, message_name, published_s, pj AS payload_json,
       CASE WHEN pj IS NULL THEN body END AS payload_text, account_id,
       cluster, topic, kafka_partition, kafka_offset, arrival_ts
FROM kinded WHERE kind IS NOT NULL
"""

# Trailing means over fresh totals continued from totals stored under bucket-ms row keys.
LOGIN_AGE_MONITOR_SQL = "WITH " + _ENVELOPES + """,
fresh AS (
    SELECT bucket_s, coalesce(sum(age_s), 0)::HUGEINT AS all_time, count(age_s)::HUGEINT AS all_num
    FROM logins WHERE bucket_s IS NOT NULL GROUP BY bucket_s
),
cells AS (
    SELECT row_key, qualifier, arg_max(value, version) AS value FROM store_cells
    WHERE family = 'event_record' AND qualifier IN ('all_time', 'all_num') AND regexp_full_match(row_key, '[0-9]+')
    GROUP BY row_key, qualifier
),
stored AS (
    SELECT CAST(floor(try_cast(row_key AS BIGINT) / 1000) AS BIGINT) AS bucket_s,
           try_cast(max(value) FILTER (WHERE qualifier = 'all_time') AS BIGINT) AS t,
           try_cast(max(value) FILTER (WHERE qualifier = 'all_num') AS BIGINT) AS n,
           max(value) FILTER (WHERE qualifier = 'all_time') AS ts, max(value) FILTER (WHERE qualifier = 'all_num') AS ns
    FROM cells GROUP BY row_key
),
usable AS (
    SELECT bucket_s, t::HUGEINT AS all_time, n::HUGEINT AS all_num FROM stored
    WHERE bucket_s IS NOT NULL AND regexp_full_match(ts, '-?[0-9]+') AND regexp_full_match(ns, '-?[0-9]+')
      AND t IS NOT NULL AND n > 0 AND bucket_s NOT IN (SELECT bucket_s FROM fresh)
),
everything AS (
    SELECT bucket_s, all_time, all_num, true AS is_fresh FROM fresh
    UNION ALL SELECT bucket_s, all_time, all_num, false FROM usable
),
trail AS (
    SELECT *,
        sum(all_time) OVER (ORDER BY bucket_s RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS tt,
        sum(all_num) OVER (ORDER BY bucket_s RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS tn
    FROM everything
)
SELECT bucket_s, all_time::BIGINT AS all_time, all_num::BIGINT AS all_num, tt::BIGINT AS trailing_time,
       tn::BIGINT AS trailing_num, sign(tt) * ((200 * abs(tt) + tn) // (2 * tn)) / 100.0 AS avg_time
FROM trail WHERE is_fresh AND all_num > 0
"""

_WITH_BACKLOG = "FROM (SELECT * FROM raw_messages UNION ALL BY NAME SELECT * FROM backlog_messages)"

RESTATE_LOGIN_AGE_SQL = f"""
WITH published AS ({LOGIN_AGE_MONITOR_SQL}),
restated AS ({LOGIN_AGE_MONITOR_SQL.replace("FROM raw_messages", _WITH_BACKLOG)})
SELECT r.bucket_s, p.trailing_num AS old_num, p.avg_time AS old_avg, r.trailing_time, r.trailing_num, r.avg_time
FROM restated r LEFT JOIN published p ON p.bucket_s = r.bucket_s
WHERE p.bucket_s IS NULL OR r.trailing_time <> p.trailing_time OR r.trailing_num <> p.trailing_num
"""

LOGIN_AGE_ARRIVAL_BUCKETS_SQL = "WITH " + _ENVELOPES + """,
arrivals AS (
    SELECT CAST(floor(epoch(arrival_ts)) AS BIGINT) - (CAST(floor(epoch(arrival_ts)) AS BIGINT) % 2) AS bucket_s, age_s
    FROM logins
),
totals AS (
    SELECT bucket_s, coalesce(sum(age_s), 0)::HUGEINT AS all_time, count(age_s)::HUGEINT AS all_num
    FROM arrivals GROUP BY bucket_s
),
trail AS (
    SELECT bucket_s, all_num,
        sum(all_time) OVER (ORDER BY bucket_s RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS tt,
        sum(all_num) OVER (ORDER BY bucket_s RANGE BETWEEN 120 PRECEDING AND CURRENT ROW) AS tn
    FROM totals
)
SELECT bucket_s, tt::BIGINT AS trailing_time, tn::BIGINT AS trailing_num,
       sign(tt) * ((200 * abs(tt) + tn) // (2 * tn)) / 100.0 AS avg_time
FROM trail WHERE all_num > 0
"""

STREAM_TUMBLING_TOTALS_SQL = "WITH " + _ENVELOPES + """
SELECT to_timestamp(bucket_s) AS window_start, to_timestamp(bucket_s + 2) AS window_end,
       coalesce(sum(age_s), 0)::BIGINT AS all_time, count(age_s)::BIGINT AS all_num
FROM logins WHERE bucket_s IS NOT NULL GROUP BY bucket_s
"""

READ_MESSAGES_SQL = ("SELECT msg_key, msg_value, topic, kafka_partition, kafka_offset, arrival_ts, cluster "
                     "FROM raw_messages")

TAP_STREAM_SQL = "SELECT msg_key, msg_value FROM raw_messages"
