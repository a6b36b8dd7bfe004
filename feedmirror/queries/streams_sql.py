"""DuckDB reference SQL for the expected final results of the streaming queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import SALT, SYSTEM_ID

_ARRIVAL = "timezone('Europe/Moscow', arrived_at)"
_STAGED = sql.staged_records(f"{_ARRIVAL}::DATE", "file_name", SALT, SYSTEM_ID)
_PAYMENT_MIRROR = sql.latest_payments(
    "payment_mirror", sql.payment_versions("payment_delta")
)

STREAM_FEED_INGEST = f"SELECT {sql.STAGED_PAYMENT} FROM {_STAGED}"

# Exclude `dws_job` and `hash`, which depend on how the files are split into micro-batches.
STREAMED_PAYMENT_STATES = f"""
SELECT * EXCLUDE (hash) FROM (
    SELECT * EXCLUDE (dws_job) FROM payment_mirror
    UNION ALL SELECT 'N', strftime({_ARRIVAL}, '%Y-%m-%d %H:%M:%S'), {sql.PAYMENT} FROM {_STAGED})
QUALIFY row_number() OVER (
    PARTITION BY {sql.KEY} ORDER BY insert_date DESC, po, pm, table_name, hash_table, deleted_flag) = 1"""

STREAM_PAYMENT_MIRROR = f"FROM {_PAYMENT_MIRROR}"

STREAM_PERSON_MIRROR = (
    f"FROM {sql.latest_persons('person_mirror', sql.person_versions('person_delta'))}"
)

STREAM_OFFICE_TOTALS = f"""
SELECT po, count(*) AS n_payments, sum(sm) AS total_sm FROM {_PAYMENT_MIRROR} WHERE deleted_flag = 'N' GROUP BY po"""

STREAM_CHANGE_ALERTS = f"""
SELECT DISTINCT
       CASE WHEN m.hash_dc IS NULL OR (m.deleted_flag = 'Y' AND m.insert_date < s.date || ' 03:00:00') THEN 'I'
            WHEN m.deleted_flag = 'N' AND NOT ({sql.null_safe_equals("po, pm, hash", "s", "m")}) THEN 'U' END AS dws_act,
       s.hash_dc, s.d, s.vd, s.sm, s.po, s.pm, s.hash
FROM payment_staging s LEFT JOIN payment_mirror m USING ({sql.KEY}) WHERE dws_act IS NOT NULL"""

STREAM_PAYMENT_PERSON_JOIN = f"""
SELECT DISTINCT dws_job, {sql.KEY}, nk FROM payment_delta JOIN person_delta USING (dws_job, hash_dc)"""

STREAM_ARRIVAL_WINDOWS = f"""
SELECT {sql.SENDER} AS sender, strftime(timezone('UTC', arrived_at), '%Y-%m-%d %H:00:00') AS window_start,
       count(*) AS n_records, count(*) FILTER (coalesce(gn, '') IN ('', 'None')) AS n_no_number,
       count(*) FILTER (dc IS NULL) AS n_no_document
FROM feed_records GROUP BY ALL"""

STREAM_DELIVERY_SESSIONS = f"""
WITH files AS (
    SELECT {sql.SENDER} AS sender, timezone('UTC', arrived_at) AS arrival, octet_length(content) AS size
    FROM feed_files WHERE ends_with(file_name, '.xml') AND len(string_split(file_name, '_')) >= 4),
marked AS (
    SELECT *, arrival > lag(arrival) OVER (PARTITION BY sender ORDER BY arrival) + INTERVAL 60 MINUTE AS is_start
    FROM files)
SELECT sender, min(arrival) AS first_at, max(arrival) AS last_at, count(*) AS n_files, sum(size)::BIGINT AS n_bytes
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY sender ORDER BY arrival) AS session FROM marked)
GROUP BY sender, session"""
