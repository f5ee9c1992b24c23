"""Reference SQL (DuckDB dialect) for the keyed-store jobs, used to test them."""

_LATEST = """
latest AS (
    SELECT row_key, family, qualifier, arg_max(value, version) AS value
    FROM store_cells GROUP BY row_key, family, qualifier
),
m AS (SELECT *, lower(trim(op)) AS o FROM store_mutations)
"""

_INT = "regexp_full_match({v}, '-?[0-9]+') AND try_cast({v} AS BIGINT) IS NOT NULL"

ROWS_TO_CELLS_SQL = """
SELECT DISTINCT row_key, family, qualifier, version, value AS value_text,
    CASE WHEN qualifier IN ('create_time', 'login_time', 'all_time', 'all_num', 'total')
         THEN coalesce(CASE WHEN regexp_full_match(value, '-?[0-9]+') THEN try_cast(value AS BIGINT) END, 0)
    END AS value_long
FROM store_cells
"""

UPSERT_ROWS_SQL = "WITH " + _LATEST + """,
newest_put AS (
    SELECT row_key, family, qualifier, arg_max(value, seq) AS value
    FROM m WHERE o = 'put' AND value IS NOT NULL GROUP BY row_key, family, qualifier
)
SELECT coalesce(p.row_key, l.row_key) AS row_key, coalesce(p.family, l.family) AS family,
       coalesce(p.qualifier, l.qualifier) AS qualifier, coalesce(p.value, l.value) AS value
FROM latest l FULL OUTER JOIN newest_put p
  ON l.row_key = p.row_key AND l.family = p.family AND l.qualifier = p.qualifier
"""

SCAN_KEY_RANGE_SQL = "WITH " + _LATEST + """
SELECT row_key,
       max(value) FILTER (WHERE qualifier = 'all_time') AS all_time,
       max(value) FILTER (WHERE qualifier = 'all_num') AS all_num
FROM latest
WHERE family = 'event_record' AND qualifier IN ('all_time', 'all_num')
  AND row_key >= '1709500000000' AND row_key < '1709510400000'
GROUP BY row_key
"""

DELETE_BY_KEYS_SQL = """
SELECT c.* FROM store_cells c
WHERE NOT EXISTS (
    SELECT 1 FROM store_mutations m
    WHERE lower(trim(m.op)) = 'delete' AND m.row_key = c.row_key AND m.family = c.family
      AND m.qualifier = c.qualifier)
"""

PURGE_COLUMNS_SQL = """
SELECT * FROM store_cells
WHERE NOT ((family = 'event_record' AND qualifier IN ('create_time', 'login_time', 'all_time', 'all_num', 'avg_time'))
           OR (family = 'temp_record' AND qualifier = 'create_time'))
"""

PURGE_DELIVERY_CHANNEL_SQL = "SELECT * FROM store_cells WHERE family <> 'direct'"

INCREMENT_COUNTERS_SQL = "WITH " + _LATEST + """,
stored AS (
    SELECT row_key AS key,
           coalesce(CASE WHEN """ + _INT.format(v="value") + """ THEN CAST(value AS BIGINT) END, 0) AS t
    FROM latest WHERE family = 'counter' AND qualifier = 'total'
),
incs AS (
    SELECT row_key AS key, CAST(value AS BIGINT) AS t FROM m
    WHERE family = 'counter' AND qualifier = 'total' AND o = 'increment' AND """ + _INT.format(v="value") + """
)
SELECT key, CAST(sum(t) AS BIGINT) AS total FROM (SELECT * FROM stored UNION ALL SELECT * FROM incs) GROUP BY key
"""

APPLY_STORE_MUTATIONS_SQL = "WITH " + _LATEST + """,
resets AS (
    SELECT row_key, family, qualifier, max(seq) AS rseq FROM m
    WHERE (o = 'put' AND value IS NOT NULL) OR o = 'delete' GROUP BY row_key, family, qualifier
),
reset_rows AS (SELECT r.row_key, r.family, r.qualifier, r.rseq, m.o, m.value FROM resets r JOIN m ON m.seq = r.rseq),
incs AS (
    SELECT m.row_key, m.family, m.qualifier, sum(CAST(m.value AS HUGEINT)) AS s
    FROM m LEFT JOIN resets r ON m.row_key = r.row_key AND m.family = r.family AND m.qualifier = r.qualifier
    WHERE m.o = 'increment' AND """ + _INT.format(v="m.value") + """ AND (r.rseq IS NULL OR m.seq > r.rseq)
    GROUP BY m.row_key, m.family, m.qualifier
),
cells AS (
    SELECT row_key, family, qualifier FROM latest
    UNION SELECT row_key, family, qualifier FROM resets
    UNION SELECT row_key, family, qualifier FROM incs
),
based AS (
    SELECT c.row_key, c.family, c.qualifier, i.s,
           CASE WHEN rr.rseq IS NOT NULL THEN (CASE WHEN rr.o = 'put' THEN rr.value END) ELSE l.value END AS base
    FROM cells c
    LEFT JOIN reset_rows rr ON c.row_key = rr.row_key AND c.family = rr.family AND c.qualifier = rr.qualifier
    LEFT JOIN latest l ON c.row_key = l.row_key AND c.family = l.family AND c.qualifier = l.qualifier
    LEFT JOIN incs i ON c.row_key = i.row_key AND c.family = i.family AND c.qualifier = i.qualifier
)
SELECT row_key, family, qualifier, value FROM (
    SELECT row_key, family, qualifier,
           CASE WHEN s IS NOT NULL
                THEN CAST(coalesce(CASE WHEN """ + _INT.format(v="base") + """ THEN CAST(base AS HUGEINT) END, 0) + s AS VARCHAR)
                ELSE base END AS value
    FROM based)
WHERE value IS NOT NULL
"""

CELLS_TO_ROWS_SQL = "WITH " + _LATEST + """
SELECT row_key, family, map_from_entries(list({'k': qualifier, 'v': value})) AS cells
FROM latest GROUP BY row_key, family
"""
