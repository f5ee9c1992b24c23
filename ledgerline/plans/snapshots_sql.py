"""Reference SQL (DuckDB dialect) for the snapshot jobs, used to test them.

Defaults as in the jobs: the day is 2024-01-01, ``old`` is the snowball snapshot of the
latest snowball date before it and ``cur`` the daily snapshot of the day.
"""

_SNAP = r"""
lines AS (
    SELECT file_path, line,
           regexp_extract(file_path, '/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS layer,
           CAST(regexp_extract(file_path, '/([^/]+)/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 2) AS DATE) AS snapshot_date,
           string_split(rtrim(line, ','), ',') AS f
    FROM snapshot_lines
),
snap AS (SELECT layer, snapshot_date, f[1] AS id, f[2] AS value FROM lines WHERE len(f) >= 2),
prev AS (SELECT max(snapshot_date) AS d FROM lines WHERE layer = 'snowball' AND snapshot_date < DATE '2024-01-01'),
old AS (SELECT id, value FROM snap WHERE layer = 'snowball' AND snapshot_date = (SELECT d FROM prev)),
cur AS (SELECT id, value FROM snap WHERE layer = 'daily' AND snapshot_date = DATE '2024-01-01'),
merged AS (
    SELECT coalesce(o.id, c.id) AS id, CASE WHEN o.id IS NOT NULL THEN o.value ELSE c.value END AS value
    FROM old o FULL OUTER JOIN cur c ON o.id = c.id
),
merged_new AS (
    SELECT coalesce(o.id, c.id) AS id, CASE WHEN c.id IS NOT NULL THEN c.value ELSE o.value END AS value
    FROM old o FULL OUTER JOIN cur c ON o.id = c.id
)
"""

READ_SNAPSHOT_SQL = "WITH " + _SNAP + "SELECT layer, snapshot_date, id, value FROM snap"

SNAPSHOT_LINE_REJECTS_SQL = "WITH " + _SNAP + """
SELECT file_path, layer, snapshot_date, line FROM lines WHERE len(f) < 2
"""

SNAPSHOT_AS_OF_SQL = "WITH " + _SNAP + """,
targets AS (
    SELECT CAST(t AS DATE) AS target_date
    FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-11', INTERVAL 1 DAY) AS g(t)
),
daily_dates AS (SELECT DISTINCT snapshot_date FROM lines WHERE layer = 'daily')
SELECT target_date, (SELECT max(snapshot_date) FROM daily_dates WHERE snapshot_date < target_date) AS as_of_date
FROM targets
"""

ACCUMULATE_SNAPSHOT_SQL = "WITH " + _SNAP + "SELECT id, value FROM merged"

ACCUMULATE_SNAPSHOT_NEWEST_SQL = "WITH " + _SNAP + "SELECT id, value FROM merged_new"

SORT_SNAPSHOT_SQL = ACCUMULATE_SNAPSHOT_SQL

DIFF_SNAPSHOT_KEYS_SQL = "WITH " + _SNAP + """
SELECT (SELECT count(*) FROM cur ANTI JOIN merged USING (id)) AS left_only,
       (SELECT count(*) FROM merged ANTI JOIN cur USING (id)) AS right_only
"""


def _audit(new: str) -> str:
    return "WITH " + _SNAP + f""",
changed AS (SELECT n.* FROM {new} n ANTI JOIN old o ON n.id = o.id AND n.value = o.value)
SELECT
    (SELECT count(*) FROM cur ANTI JOIN {new} USING (id)) AS cur_not_new,
    (SELECT count(*) FROM ({new} ANTI JOIN cur USING (id)) x ANTI JOIN old USING (id)) AS new_not_cur_not_old,
    (SELECT count(*) FROM old ANTI JOIN {new} USING (id)) AS old_not_new,
    (SELECT count(*) FROM ({new} ANTI JOIN old USING (id)) x ANTI JOIN cur USING (id)) AS new_not_old_not_cur,
    (SELECT count(*) FROM changed) AS added_or_changed,
    (SELECT count(*) FROM changed ch ANTI JOIN cur c ON ch.id = c.id AND ch.value = c.value) AS unexplained,
    (SELECT count(*) FROM changed) - (SELECT count(*) FROM {new} ANTI JOIN old USING (id)) AS updated
"""


AUDIT_SNAPSHOT_SQL = _audit("merged")

AUDIT_SNAPSHOT_KEYS_SQL = ("SELECT cur_not_new, new_not_cur_not_old, old_not_new, new_not_old_not_cur FROM ("
                           + AUDIT_SNAPSHOT_SQL + ")")

AUDIT_SNAPSHOT_ROWS_SQL = "SELECT added_or_changed, unexplained FROM (" + AUDIT_SNAPSHOT_SQL + ")"

SNAPSHOT_CHURN_BY_DATE_SQL = "WITH " + _SNAP + """,
sets AS (
    SELECT snapshot_date, id, list_sort(list_distinct(list(value))) AS vals
    FROM snap WHERE layer = 'daily' GROUP BY snapshot_date, id
),
dates AS (
    SELECT snapshot_date AS d, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS p
    FROM (SELECT DISTINCT snapshot_date FROM snap WHERE layer = 'daily')
),
pairs AS (
    SELECT dates.d, dates.p, cur.vals AS cv, prev.vals AS pv
    FROM dates
    JOIN (SELECT d, p, id FROM dates JOIN sets ON sets.snapshot_date = dates.d
          UNION SELECT d, p, id FROM dates JOIN sets ON sets.snapshot_date = dates.p) ids
      ON ids.d = dates.d
    LEFT JOIN sets cur ON cur.snapshot_date = dates.d AND cur.id = ids.id
    LEFT JOIN sets prev ON prev.snapshot_date = dates.p AND prev.id = ids.id
    WHERE dates.p IS NOT NULL
)
SELECT d AS snapshot_date, p AS prev_date,
       count(*) FILTER (WHERE pv IS NULL) AS added,
       count(*) FILTER (WHERE cv IS NULL) AS dropped,
       count(*) FILTER (WHERE cv IS NOT NULL AND pv IS NOT NULL AND cv <> pv) AS changed,
       count(*) FILTER (WHERE cv IS NOT NULL AND pv IS NOT NULL AND cv = pv) AS unchanged
FROM pairs GROUP BY d, p
"""

DAILY_SNAPSHOT_ACCUMULATE_SQL = ACCUMULATE_SNAPSHOT_SQL

WRITE_SNAPSHOT_SQL = "WITH " + _SNAP + "SELECT id || ',' || value AS line FROM merged"

BOOTSTRAP_SNAPSHOT_SQL = "WITH " + _SNAP + """
SELECT line FROM lines WHERE layer = 'daily' AND snapshot_date = DATE '2024-01-01'
"""

# The cumulative history folded date by date with a recursive full outer join.
_BACKFILL = "WITH RECURSIVE " + _SNAP + """,
steps AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS step
          FROM (SELECT DISTINCT snapshot_date FROM snap WHERE layer = 'daily')),
daily AS (SELECT s.step, d.id, d.value FROM snap d JOIN steps s USING (snapshot_date) WHERE d.layer = 'daily'),
start_d AS (SELECT max(snapshot_date) AS d FROM lines WHERE layer = 'snowball'
            AND snapshot_date < (SELECT min(snapshot_date) FROM steps)),
cum(step, id, value) AS (
    SELECT 0, id, value FROM snap WHERE layer = 'snowball' AND snapshot_date = (SELECT d FROM start_d)
    UNION ALL
    SELECT * FROM (
        WITH c AS (SELECT * FROM cum), k AS (SELECT max(step) + 1 AS s FROM c WHERE step < (SELECT max(step) FROM steps))
        SELECT (SELECT s FROM k) AS step, coalesce(c.id, d.id) AS id,
               CASE WHEN c.id IS NOT NULL THEN c.value ELSE d.value END AS value
        FROM c FULL OUTER JOIN (SELECT * FROM daily WHERE step = (SELECT s FROM k)) d ON c.id = d.id
        WHERE (SELECT s FROM k) IS NOT NULL)
)
"""

SNAPSHOT_BACKFILL_SQL = _BACKFILL + """
SELECT s.snapshot_date, c.id, c.value FROM cum c JOIN steps s ON s.step = c.step
"""

AUDIT_ALL_DATES_SQL = _BACKFILL + """,
new_r AS (SELECT step, id, value FROM cum WHERE step > 0),
old_r AS (SELECT step + 1 AS step, id, value FROM cum),
cur_r AS (SELECT step, id, value FROM daily),
changed AS (SELECT n.* FROM new_r n ANTI JOIN old_r o ON n.step = o.step AND n.id = o.id AND n.value = o.value),
counts AS (
    SELECT s.step, s.snapshot_date,
        (SELECT count(*) FROM cur_r c WHERE c.step = s.step AND NOT EXISTS
            (SELECT 1 FROM new_r n WHERE n.step = s.step AND n.id = c.id)) AS cur_not_new,
        (SELECT count(*) FROM new_r n WHERE n.step = s.step
            AND NOT EXISTS (SELECT 1 FROM cur_r c WHERE c.step = s.step AND c.id = n.id)
            AND NOT EXISTS (SELECT 1 FROM old_r o WHERE o.step = s.step AND o.id = n.id)) AS new_not_cur_not_old,
        (SELECT count(*) FROM old_r o WHERE o.step = s.step AND NOT EXISTS
            (SELECT 1 FROM new_r n WHERE n.step = s.step AND n.id = o.id)) AS old_not_new,
        (SELECT count(*) FROM changed ch WHERE ch.step = s.step) AS added_or_changed,
        (SELECT count(*) FROM changed ch WHERE ch.step = s.step AND NOT EXISTS
            (SELECT 1 FROM cur_r c WHERE c.step = s.step AND c.id = ch.id AND c.value = ch.value)) AS unexplained,
        (SELECT count(*) FROM new_r n WHERE n.step = s.step AND NOT EXISTS
            (SELECT 1 FROM old_r o WHERE o.step = s.step AND o.id = n.id)) AS new_ids
    FROM steps s
)
SELECT snapshot_date, cur_not_new, new_not_cur_not_old, old_not_new, new_not_cur_not_old AS new_not_old_not_cur,
       added_or_changed, unexplained, added_or_changed - new_ids AS updated
FROM counts
"""

PREVIEW_SNAPSHOT_SQL = "WITH " + _SNAP + "SELECT id, value FROM merged ORDER BY id LIMIT 2400"
