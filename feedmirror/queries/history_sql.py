"""DuckDB SQL equivalents of the history queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import (
    RESTORE_TIMESTAMP,
    RETRACTED_LOAD,
    WEEK_AFTER_RESTORE,
)

_LOGGED = sql.payment_versions("payment_delta")

PAYMENT_MIRROR_AS_OF = f"""
WITH versions AS (FROM (FROM payment_mirror UNION ALL FROM {_LOGGED}) WHERE insert_date <= '{RESTORE_TIMESTAMP}')
FROM {sql.latest_payments("versions")}"""

PERSON_MIRROR_AS_OF = f"""
WITH versions AS (
    FROM (FROM person_mirror UNION ALL FROM {sql.person_versions("person_delta")})
    WHERE insert_date <= '{RESTORE_TIMESTAMP}')
FROM {sql.latest_persons("versions")}"""

PAYMENT_LOAD_RETRACTION = f"""
WITH kept AS (FROM payment_delta WHERE date != '{RETRACTED_LOAD}'),
repaired AS {sql.latest_payments("payment_mirror", sql.payment_versions("kept"))},
wrong AS ({sql.latest_payments("payment_mirror", _LOGGED)} EXCEPT FROM repaired)
SELECT if(r.hash_dc IS NULL, 'remove', 'restore') AS repair,
       r.* REPLACE (w.hash_dc AS hash_dc, w.d AS d, w.vd AS vd, w.sm AS sm)
FROM wrong w LEFT JOIN repaired r ON {sql.null_safe_equals(sql.KEY, "w", "r")}"""

PERSON_LOAD_RETRACTION = f"""
WITH kept AS (FROM person_delta WHERE date != '{RETRACTED_LOAD}'),
repaired AS {sql.latest_persons("person_mirror", sql.person_versions("kept"))},
present AS {sql.latest_persons("person_mirror", sql.person_versions("person_delta"))}
SELECT 'restore' AS repair, * FROM (FROM repaired EXCEPT FROM present)
UNION ALL BY NAME
SELECT 'remove' AS repair, hash, hash_dc FROM present p
ANTI JOIN repaired r ON p.hash IS NOT DISTINCT FROM r.hash AND (p.hash IS NOT NULL OR p.hash_dc = r.hash_dc)"""

PAYMENT_NET_CHANGES = f"""
WITH until AS (FROM (FROM payment_mirror UNION ALL FROM {_LOGGED}) WHERE insert_date <= '{WEEK_AFTER_RESTORE}'),
since AS (FROM until WHERE insert_date <= '{RESTORE_TIMESTAMP}')
SELECT CASE WHEN e.hash_dc IS NULL THEN if(l.deleted_flag = 'N', 'I', NULL) WHEN l.deleted_flag = 'Y' THEN 'D'
            WHEN NOT ({sql.null_safe_equals("po, pm, hash", "l", "e")}) THEN 'U' END AS dws_act,
       l.hash_dc, l.d, l.vd, l.sm, e.po AS known_po, e.pm AS known_pm, e.hash AS known_hash,
       l.po, l.pm, l.hash, l.insert_date
FROM {sql.latest_payments("until")} l
LEFT JOIN (FROM {sql.latest_payments("since")} WHERE deleted_flag = 'N') e ON {sql.null_safe_equals(sql.KEY, "l", "e")}
WHERE dws_act IS NOT NULL"""

PAYMENT_VERSION_HISTORY = f"""
WITH sightings AS (
    SELECT *, row(po, pm, hash, deleted_flag) AS state FROM {_LOGGED}
    QUALIFY row_number() OVER (PARTITION BY {sql.KEY}, insert_date ORDER BY po, pm, hash, deleted_flag) = 1),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY {sql.KEY} ORDER BY insert_date) AS is_start
    FROM sightings),
numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY {sql.KEY} ORDER BY insert_date)::INTEGER AS version_no
    FROM marked),
versions AS (
    SELECT {sql.KEY}, version_no, po, pm, hash, deleted_flag,
           min(insert_date) AS valid_from, max(insert_date) AS last_seen
    FROM numbered GROUP BY ALL)
SELECT *, lead(valid_from) OVER (PARTITION BY {sql.KEY} ORDER BY version_no) AS valid_to FROM versions"""

PERSON_ADDRESS_HISTORY = f"""
WITH sightings AS (SELECT nk, insert_date, min(ad) AS ad FROM {sql.PERSON_VERSIONS} WHERE ad IS NOT NULL GROUP BY ALL),
moves AS (FROM sightings QUALIFY ad IS DISTINCT FROM lag(ad) OVER (PARTITION BY nk ORDER BY insert_date))
SELECT nk, (row_number() OVER stays)::INTEGER AS stay_no, ad, insert_date AS valid_from,
       lead(insert_date) OVER stays AS valid_to
FROM moves WINDOW stays AS (PARTITION BY nk ORDER BY insert_date)"""

PERSON_FIELD_CHANGES = f"""
WITH sightings AS (
    SELECT nk, field, insert_date, min(value) AS value
    FROM {sql.PERSON_VERSIONS} UNPIVOT (value FOR field IN (gn, nm_f, nm_i, nm_o, ad)) GROUP BY ALL)
SELECT nk, field, later.insert_date, earlier.insert_date AS previous_date,
       earlier.value AS old_value, later.value AS new_value
FROM sightings later JOIN sightings earlier USING (nk, field)
WHERE earlier.insert_date < later.insert_date
QUALIFY row_number() OVER (PARTITION BY nk, field, later.insert_date ORDER BY earlier.insert_date DESC) = 1
    AND old_value != new_value"""
