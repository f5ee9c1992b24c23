"""Reference SQL (DuckDB dialect) for the delivery, text, source and payload jobs."""

from .messages_sql import LOGIN_AGE_MONITOR_SQL, _ENVELOPES

_PROBE = r"""
probe AS (
    SELECT *, CAST(floor(epoch_us(arrival_ts) / 2000000) AS BIGINT) AS batch_id,
           string_split(rtrim(msg_value, ':'), ':') AS f
    FROM probe_messages
)
"""

DELIVERY_RECORDS_SQL = "WITH " + _PROBE + """
SELECT DISTINCT f[2] || ':' || f[1] || ':' || CAST(batch_id AS VARCHAR) AS row_key, 'direct' AS channel,
       'batch :' || f[2] AS value, batch_id
FROM probe WHERE len(f) >= 2
"""

DELIVERY_LOG_JOB_SQL = DELIVERY_RECORDS_SQL

BATCH_MESSAGE_COUNT_SQL = "WITH " + _PROBE + "SELECT batch_id, count(*) AS n FROM probe GROUP BY batch_id"

WORD_COUNT_SQL = """
WITH pieces AS (
    SELECT unnest(CASE WHEN regexp_full_match(text, ' +') THEN []::VARCHAR[]
                       ELSE string_split(rtrim(text, ' '), ' ') END) AS word
    FROM documents WHERE text IS NOT NULL
)
SELECT word, count(*) AS n FROM pieces GROUP BY word
"""

UNION_SOURCES_SQL = """
SELECT cluster AS source, msg_key, msg_value, topic, kafka_partition, kafka_offset, arrival_ts
FROM raw_messages WHERE cluster IN ('a', 'b')
"""

FILTER_EVENTS_SQL = """
SELECT 'login' AS kind, msg_value, msg_key, cluster, topic, kafka_partition, kafka_offset, arrival_ts
FROM raw_messages WHERE starts_with(msg_value, 'topic://default.User_LoginSucceeded')
"""

PARSE_ENVELOPES_SQL = r"""
WITH parts AS (
    SELECT *, string_split(regexp_replace(msg_value, chr(16) || '+$', ''), chr(16)) AS f FROM raw_messages
)
SELECT f[1] AS jms_queue_name, f[2] AS jms_message_name, f[3] AS message_name, f[4] AS message_id,
       f[5] AS message_type, f[6] AS service_name, f[7] AS time_published, f[8] AS time_consumed,
       f[9] AS current_page, f[10] AS total_pages, f[11] AS app_metadata, f[12] AS payload_raw,
       cluster, topic, kafka_partition, kafka_offset, arrival_ts
FROM parts WHERE len(f) = 12 AND length(f[12]) >= 6
"""

PAYLOAD_FIELDS_SQL = "WITH " + _ENVELOPES + r"""
SELECT message_id, message_name, account_id AS account_number, created_s AS time_created,
    CASE WHEN regexp_full_match(json_extract_string(pj, '$.account.last_time_opened'), '-?[0-9]+')
         THEN try_cast(json_extract_string(pj, '$.account.last_time_opened') AS BIGINT) END AS last_time_opened,
    CASE WHEN json_type(pj, '$.account.country') = 'VARCHAR' THEN json_extract_string(pj, '$.account.country') END
        AS country,
    CASE WHEN json_type(pj, '$.money.amount') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract(pj, '$.money.amount') AS BIGINT) END AS amount,
    CASE WHEN json_type(pj, '$.money.unit_amount') = 'VARCHAR'
         THEN try_cast(json_extract_string(pj, '$.money.unit_amount') AS DECIMAL(18,2)) END AS unit_amount,
    CASE WHEN json_type(pj, '$.money.currency_code') = 'VARCHAR'
         THEN json_extract_string(pj, '$.money.currency_code') END AS currency_code,
    CASE WHEN json_type(pj, '$.tags') = 'ARRAY' THEN json_extract_string(pj, '$.tags[*]') END AS tags,
    CASE WHEN json_type(pj, '$.riskResult.score') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN CAST(json_extract(pj, '$.riskResult.score') AS DOUBLE) END AS risk_score
FROM events WHERE pj IS NOT NULL
"""

PROFILE_MESSAGES_SQL = "WITH " + _ENVELOPES + r"""
SELECT message_id, message_name, message_type, time_published, time_consumed,
       CASE WHEN pj IS NOT NULL THEN 'record' ELSE 'text' END AS payload_kind,
       CASE WHEN pj IS NOT NULL THEN json_keys(pj) END AS payload_keys,
       CASE WHEN pj IS NOT NULL THEN list_contains(json_keys(pj), 'login') END AS has_login,
       CASE WHEN pj IS NOT NULL THEN list_contains(json_keys(pj), 'account') END AS has_account,
       account_id AS account_number, created_s AS time_created,
       CASE WHEN regexp_full_match(json_extract_string(pj, '$.account.last_time_opened'), '-?[0-9]+')
            THEN try_cast(json_extract_string(pj, '$.account.last_time_opened') AS BIGINT) END AS last_time_opened
FROM events
"""


PUBLISH_MESSAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bucket_s) - 1 AS VARCHAR) AS key,
       CAST(bucket_s AS VARCHAR) || ':' || printf('%.2f', avg_time) AS value
FROM (""" + LOGIN_AGE_MONITOR_SQL + ")"

PROFILES_BY_COUNTRY_REFERENCE_SQL = """
WITH docs AS (
    SELECT line FROM profile_json
    WHERE trim(line) <> '' AND json_valid(line) AND json_type(line) = 'OBJECT'
)
SELECT json_extract_string(line, '$.country') AS country, count(*) AS n_profiles,
       count(DISTINCT try_cast(json_extract(line, '$.account_number') AS BIGINT)) AS n_accounts
FROM docs GROUP BY 1
"""
