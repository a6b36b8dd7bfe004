"""DuckDB reference SQL for the audit queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import CAPTURE_RUN
from feedmirror.sources.datasets import STORE_TABLES

MIRROR_DRIFT_AUDIT = f"""
SELECT l.hash_dc, l.d, l.vd, l.sm,
       CASE WHEN m.hash_dc IS NULL THEN 'missing' WHEN m.insert_date > l.insert_date THEN 'ahead'
            ELSE 'stale' END AS status,
       if(m.hash_dc IS NULL, NULL, concat_ws(',',
           if(l.po IS DISTINCT FROM m.po, 'po', NULL), if(l.pm IS DISTINCT FROM m.pm, 'pm', NULL),
           if(l.hash IS DISTINCT FROM m.hash, 'hash', NULL),
           if(l.deleted_flag != m.deleted_flag, 'deleted_flag', NULL))) AS differing,
       l.insert_date AS log_stamp, m.insert_date AS mirror_stamp
FROM {sql.latest_payments(sql.payment_versions("payment_delta"))} l
LEFT JOIN payment_mirror m ON {sql.null_safe_equals(sql.KEY, "l", "m")}
WHERE differing IS DISTINCT FROM ''"""

PAYMENT_LABEL_AUDIT = f"""
WITH versions AS (FROM payment_mirror UNION ALL FROM {sql.payment_versions("payment_delta")}),
checked AS (
    SELECT l.dws_job, l.hash_dc, l.d, l.vd, l.sm, l.insert_date, dws_act,
           CASE WHEN v.deleted_flag IS NULL AND m.insert_date > last_logged THEN 'wrong_clock'
                WHEN v.deleted_flag IS DISTINCT FROM 'N' THEN if(dws_act = 'I', NULL, 'missing_insert')
                WHEN dws_act = 'I' AND l.d IS NOT NULL AND l.vd IS NOT NULL THEN 'insert_of_live_row'
                WHEN dws_act IS NULL AND NOT ({sql.null_safe_equals("po, pm, hash", "l", "v")}) THEN 'unlabelled_update'
           END AS problem
    FROM (
        SELECT *, row_number() OVER () AS row_id, max(insert_date) OVER (PARTITION BY {sql.KEY}) AS last_logged
        FROM payment_delta) l
    LEFT JOIN payment_mirror m ON {sql.null_safe_equals(sql.KEY, "l", "m")}
    LEFT JOIN versions v ON {sql.null_safe_equals(sql.KEY, "l", "v")} AND v.insert_date < l.insert_date
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY v.insert_date DESC, v.po, v.pm, v.hash, v.table_name, v.hash_table, v.deleted_flag) = 1)
SELECT DISTINCT * FROM checked WHERE problem IS NOT NULL"""

WRONG_CLOCK_AUDIT = """
SELECT entity, dws_job, started_on::VARCHAR AS load_date, count(*) AS n_rows, max(insert_date) AS blocked_until
FROM (
    SELECT 'payment' AS entity, dws_job, insert_date FROM payment_mirror
    UNION ALL SELECT 'person', dws_job, insert_date FROM person_mirror)
JOIN (SELECT dws_job, timezone('Europe/Moscow', started_at)::DATE AS started_on FROM load_runs) USING (dws_job)
WHERE try_cast(insert_date[:10] AS DATE) > started_on + 1 GROUP BY ALL"""

SOURCE_FILE_FOOTPRINT = f"""
PIVOT ({" UNION ALL ".join(f"SELECT table_name, hash_table, 'n_{name}' AS held FROM {name}" for name in STORE_TABLES)})
ON held IN ({", ".join(f"'n_{name}'" for name in STORE_TABLES)}) USING count(*)"""

RUN_AUDIT = """
WITH logged AS (
    SELECT dws_job, 'payment' AS entity, dws_act, table_name FROM payment_delta
    UNION ALL SELECT dws_job, 'person', dws_act, table_name FROM person_delta),
expected AS (
    SELECT dws_job, unnest(['payment', 'person']) AS entity
    FROM (SELECT dws_job FROM logged UNION SELECT dws_job FROM load_runs))
SELECT dws_job, entity, timezone('Europe/Moscow', started_at)::DATE::VARCHAR AS load_date,
       count(table_name) AS n_rows, count(*) FILTER (dws_act = 'I') AS n_inserts,
       count(*) FILTER (dws_act = 'U') AS n_updates, count(*) FILTER (dws_act = 'D') AS n_deletes,
       count(table_name) FILTER (dws_act IS NULL) AS n_unchanged, count(DISTINCT table_name) AS n_files
FROM expected LEFT JOIN load_runs USING (dws_job) LEFT JOIN logged USING (dws_job, entity) GROUP BY ALL"""

STAGING_RECONCILIATION = """
SELECT date, table_name, coalesce(sum(a), 0)::BIGINT AS n_payments, coalesce(sum(b), 0)::BIGINT AS n_persons,
       sum(abs(coalesce(a, 0) - coalesce(b, 0)))::BIGINT AS n_unmatched,
       CASE WHEN n_payments = 0 THEN 'payments_missing' WHEN n_persons = 0 THEN 'persons_missing'
            WHEN n_unmatched = 0 THEN 'ok' ELSE 'mismatch' END AS status
FROM (SELECT date, table_name, hash_dc, count(*) AS a FROM payment_staging GROUP BY ALL)
FULL JOIN (SELECT date, table_name, hash_dc, count(*) AS b FROM person_staging GROUP BY ALL)
    USING (date, table_name, hash_dc)
GROUP BY date, table_name"""

SENDER_VOLUME_AUDIT = """
WITH volumes AS (
    SELECT string_split(table_name, '_')[2] AS sender, date, count(*) AS n FROM payment_staging GROUP BY ALL
), levels AS (
    SELECT date, median(level) AS level
    FROM (SELECT date, n / median(n) OVER (PARTITION BY sender) AS level FROM volumes) GROUP BY date
)
SELECT s.sender, l.date, coalesce(n, 0) AS n_rows,
       median(n / level) OVER (PARTITION BY s.sender) * level AS expected_rows,
       CASE WHEN n IS NULL THEN 'missing' WHEN round(n / expected_rows, 6) * 1.4 < 1 THEN 'low'
            WHEN round(n / expected_rows, 6) > 1.4 THEN 'high' ELSE 'ok' END AS status
FROM (SELECT DISTINCT sender FROM volumes) s CROSS JOIN levels l
LEFT JOIN volumes v ON v.sender IS NOT DISTINCT FROM s.sender AND v.date = l.date"""

SNAPSHOT_DELETION_PREVIEW = f"""
SELECT po, count(*) AS n_live, count(*) FILTER (vanishes) AS n_vanishing,
       coalesce(sum(sm) FILTER (vanishes), 0) AS vanishing_sm, n_vanishing / n_live AS vanishing_share
FROM (
    SELECT *, NOT EXISTS (
        FROM {sql.on_date("payment_staging", CAPTURE_RUN)} s WHERE {sql.null_safe_equals(sql.KEY, "s", "m")}) AS vanishes
    FROM {sql.LIVE_PAYMENTS} m)
GROUP BY po"""

DUPLICATE_CONFLICT_SUMMARY = f"""
SELECT date, kind, cross_file, count(*) AS n_groups, sum(size)::BIGINT AS n_rows, sum(sm * (size - 1)) AS dropped_sm
FROM (
    SELECT date, sm, count(*) AS size, if(count(DISTINCT row(po, pm, hash)) > 1, 'conflict', 'repeat') AS kind,
           count(DISTINCT table_name) > 1 AS cross_file
    FROM payment_staging GROUP BY date, {sql.KEY} HAVING count(*) > 1)
GROUP BY ALL"""

# Exact Jaccard similarity of every pair of files that share a payment.
FILE_SIMILARITIES = f"""
WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS size
    FROM (SELECT DISTINCT table_name, {sql.KEY} FROM payment_staging))
SELECT a.table_name AS file_a, b.table_name AS file_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM contents a JOIN contents b ON {sql.null_safe_equals(sql.KEY, "a", "b")} AND a.table_name < b.table_name
GROUP BY a.table_name, b.table_name, a.size, b.size"""
