"""Reference SQL (DuckDB dialect) for the data-quality jobs, used to test them."""

from .messages_sql import _ENVELOPES

REDELIVERY_REPORT_SQL = r"""
WITH probe AS (
    SELECT string_split(rtrim(msg_value, ':'), ':') AS f, arrival_ts,
           CAST(floor(epoch_us(arrival_ts) / 2000000) AS BIGINT) AS batch_id
    FROM probe_messages
),
per_msg AS (
    SELECT f[2] AS sender, f[1] AS seq, count(DISTINCT batch_id) AS batches,
           epoch_us(max(arrival_ts)) - epoch_us(min(arrival_ts)) AS gap_us
    FROM probe WHERE len(f) >= 2 GROUP BY f[2], f[1]
)
SELECT sender, count(*) AS messages, count(*) FILTER (WHERE batches > 1) AS redelivered,
       CAST(sum(batches - 1) AS BIGINT) AS extra_deliveries, CAST(floor(max(gap_us) / 1000000) AS BIGINT) AS max_gap_s
FROM per_msg GROUP BY sender
"""

ENVELOPE_QUALITY_BY_SOURCE_SQL = "WITH " + _ENVELOPES + r""",
all_rows AS (
    SELECT cluster, topic, CAST(floor(epoch(arrival_ts)) AS BIGINT) - (CAST(floor(epoch(arrival_ts)) AS BIGINT) % 3600)
               AS hour_s,
           len(f) AS n, f[12] AS payload
    FROM parts
),
totals AS (
    SELECT cluster, topic, hour_s, count(*) AS records,
           count(*) FILTER (WHERE n <> 12) AS bad_field_count,
           count(*) FILTER (WHERE n = 12 AND length(payload) < 6) AS short_payload
    FROM all_rows GROUP BY cluster, topic, hour_s
),
valid AS (
    SELECT cluster, topic,
           CAST(floor(epoch(arrival_ts)) AS BIGINT) - (CAST(floor(epoch(arrival_ts)) AS BIGINT) % 3600) AS hour_s,
           count(*) FILTER (WHERE published_s IS NULL) AS bad_publish_time,
           count(*) FILTER (WHERE pj IS NULL) AS text_payload
    FROM events GROUP BY ALL
)
SELECT t.cluster, t.topic, t.hour_s, records, bad_field_count, short_payload,
       coalesce(bad_publish_time, 0) AS bad_publish_time, coalesce(text_payload, 0) AS text_payload
FROM totals t LEFT JOIN valid v ON t.cluster = v.cluster AND t.topic = v.topic AND t.hour_s = v.hour_s
"""
