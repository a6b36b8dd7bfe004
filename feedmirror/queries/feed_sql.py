"""DuckDB SQL equivalents of the file and record queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import DAILY_RUN, FIRST_FILE_LOAD

FILE_MANIFEST = f"""
SELECT file_name, string_split(file_name, '_')[1] AS prefix, day::VARCHAR AS file_date,
       replace(file_name, '.xml', '_raw') AS table_name, octet_length(content) AS n_bytes,
       CASE WHEN NOT ends_with(file_name, '.xml') THEN 'skip'
            WHEN prefix = 'SZN' AND day + 1 = DATE '{DAILY_RUN.load_date}' THEN 'load'
            WHEN prefix = 'PFR' AND day + 1 = DATE '{DAILY_RUN.load_date}' THEN 'fetch_only'
            WHEN prefix = 'SZN' AND day + 7 = DATE '{DAILY_RUN.load_date}' THEN 'expire'
            ELSE 'skip' END AS action
FROM (SELECT *, {sql.FILE_DAY} AS day FROM feed_files)"""

FILE_CHECKSUMS = """
SELECT file_name, md5(content) AS hash_table, count(*) OVER (PARTITION BY md5(content)) AS n_copies,
       first_value(file_name) OVER (PARTITION BY md5(content) ORDER BY arrived_at, file_name) AS first_file,
       file_name != first_file AS is_redelivery
FROM feed_files"""

FEED_BATCH_GATE = f"""
SELECT day::DATE::VARCHAR AS load_date, count(DISTINCT file_name) AS n_files,
       count(*) FILTER (NOT well_formed) AS n_malformed, count(record_no) AS n_records,
       count(record_no) FILTER (NOT {sql.IS_VALID}) AS n_invalid,
       CASE WHEN n_files = 0 THEN 'no_files' WHEN n_malformed > 0 THEN 'malformed_file'
            WHEN n_invalid > 0 THEN 'invalid_record' ELSE 'ok' END AS verdict
FROM generate_series(DATE '{FIRST_FILE_LOAD}', DATE '{DAILY_RUN.load_date}', INTERVAL 1 DAY) days(day)
LEFT JOIN (FROM xml_rows WHERE {sql.IS_FEED_FILE}) ON {sql.FILE_DAY} + 1 = day::DATE
GROUP BY day"""

BUSINESS_DATES = f"""
SELECT file_name, strftime(local_time, '%Y-%m-%d %H:%M:%S') AS local_stamp, local_time::DATE::VARCHAR AS local_date,
       strftime(local_time::DATE - 1, '%y%m%d') AS yesterday_token,
       strftime(local_time::DATE - 7, '%y%m%d') AS week_ago_token,
       day::VARCHAR AS file_date, (local_time::DATE - day)::INTEGER AS lag_days, lag_days > 1 AS too_late
FROM (SELECT file_name, timezone('Europe/Moscow', arrived_at) AS local_time, {sql.FILE_DAY} AS day FROM feed_files)"""

MISSING_DELIVERIES = f"""
WITH delivered AS (
    SELECT DISTINCT {sql.SENDER} AS sender, {sql.FILE_DAY} AS day FROM feed_files WHERE {sql.IS_FEED_FILE}),
expected AS (
    SELECT sender, unnest(generate_series(min(day), (SELECT max(day) FROM delivered), INTERVAL 1 DAY))::DATE AS day
    FROM delivered GROUP BY sender)
SELECT e.sender, e.day::VARCHAR AS missing_date, max(d.day)::VARCHAR AS last_delivered
FROM expected e JOIN delivered d ON e.sender = d.sender AND d.day <= e.day
GROUP BY e.sender, e.day HAVING max(d.day) < e.day"""

READ_FEED_ARCHIVE = """
SELECT * EXCLUDE (well_formed) FROM xml_rows WHERE ends_with(file_name, '.xml') AND record_no IS NOT NULL"""

TYPED_RECORDS = f"""
SELECT file_name, record_no, vd, {sql.whole("po")} AS po, gn, nm_f, nm_i, nm_o, dc, {sql.finite("sm")} AS sm, ad,
       {sql.whole("pm")} AS pm, d
FROM (FROM {sql.FLAT_RECORDS} WHERE {sql.IS_VALID})"""

RECORD_FAULTS = f"""
SELECT file_name, record_no, field,
       CASE WHEN field IN ('po', 'pm', 'sm', 'dc') AND value IS NULL THEN 'missing'
            WHEN field IN ('po', 'pm') AND {sql.whole("value")} IS NULL THEN 'not_a_number'
            WHEN field = 'sm' AND {sql.finite("value")} IS NULL THEN 'not_a_number'
            WHEN strlen(value) > width THEN 'too_long' END AS fault,
       strlen(value)::INTEGER AS n_bytes
FROM (FROM {sql.FLAT_RECORDS} UNPIVOT INCLUDE NULLS (value FOR field IN (po, pm, sm, dc, gn, nm_f, nm_i, nm_o, ad)))
LEFT JOIN (VALUES ('gn', 20), ('nm_f', 100), ('nm_i', 100), ('nm_o', 100), ('dc', 200), ('ad', 500))
    widths(field, width) USING (field)
WHERE fault IS NOT NULL"""

FEED_FIELD_PROFILE = rf"""
SELECT {sql.SENDER} AS sender, field, count(*) AS n_rows, count(*) FILTER (value IS NULL) AS n_null,
       count(*) FILTER (value = '') AS n_empty,
       count(*) FILTER (regexp_matches(value, '^[ \t\r\n]|[ \t\r\n]$')) AS n_padded,
       count(DISTINCT value) AS n_distinct, max(strlen(value))::INTEGER AS max_bytes
FROM {sql.FLAT_RECORDS} UNPIVOT INCLUDE NULLS (value FOR field IN (vd, po, gn, nm_f, nm_i, nm_o, dc, sm, ad, pm, d))
GROUP BY ALL"""
