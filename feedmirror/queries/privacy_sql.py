"""DuckDB reference SQL for the expected results of the privacy queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import NEXT_SALT, SALT
from feedmirror.schemas import PERSONAL_DATA
from feedmirror.sources.datasets import STORE_TABLES

_NUMBER = "nullif(nullif(gn, ''), 'None')"

PSEUDONYMIZE_RECORDS = f"""
SELECT file_name, record_no, vd, po, sm, pm, d, sha512('{SALT}' || {_NUMBER}) AS hash, sha512('{SALT}' || dc) AS hash_dc
FROM feed_records"""

PSEUDONYM_AUDIT = f"""
SELECT date, table_name, count(*) AS n_rows,
       count(*) FILTER (hash IS DISTINCT FROM sha512('{SALT}' || {_NUMBER})) AS n_bad_hash,
       count(*) FILTER (hash_dc IS DISTINCT FROM sha512('{SALT}' || dc)) AS n_bad_hash_dc,
       count(*) FILTER ({_NUMBER} IS NULL) AS n_no_number
FROM person_staging GROUP BY ALL"""

PSEUDONYM_REPAIR = f"""
WITH documents AS (SELECT hash_dc, sha512('{SALT}' || min(dc)) AS right_hash_dc FROM person_staging GROUP BY hash_dc),
numbers AS (SELECT hash, sha512('{SALT}' || min({_NUMBER})) AS right_hash FROM person_staging GROUP BY hash)
SELECT s.* REPLACE (
    coalesce(right_hash_dc, s.hash_dc) AS hash_dc,
    if(s.hash IN ('', sha512('{SALT}'), sha512('{SALT}None')), NULL, coalesce(right_hash, s.hash)) AS hash)
FROM payment_staging s LEFT JOIN documents USING (hash_dc) LEFT JOIN numbers USING (hash)"""

SALT_ROTATION = f"""
WITH persons AS (
    SELECT gn, dc, hash, hash_dc FROM {sql.PERSON_VERSIONS} UNION ALL SELECT gn, dc, hash, hash_dc FROM person_staging)
SELECT m.* REPLACE (
    sha512('{NEXT_SALT}' || (SELECT min({_NUMBER}) FROM persons p WHERE p.hash = m.hash)) AS hash,
    sha512('{NEXT_SALT}' || (SELECT min(dc) FROM persons p WHERE p.hash_dc = m.hash_dc)) AS hash_dc)
FROM payment_mirror m SEMI JOIN persons USING (hash_dc)"""

STORE_SALT_ROTATION = f"""
WITH payments AS ({SALT_ROTATION}),
rehashed AS (
    SELECT * REPLACE (
        {_NUMBER} AS gn, sha512('{NEXT_SALT}' || {_NUMBER}) AS hash, sha512('{NEXT_SALT}' || dc) AS hash_dc)
    FROM person_mirror)
SELECT 'payment' AS entity, * FROM {sql.latest_payments("payments")}
UNION ALL BY NAME
SELECT 'person' AS entity, * EXCLUDE ({", ".join(PERSONAL_DATA)}) FROM {sql.latest_persons("rehashed")}"""

_ERASURE_COUNTS_TEMPLATE = """
SELECT '{table}' AS table_label, count(*) AS n_before, count(*) - count(erasable.hash_dc) AS n_after,
       count(DISTINCT erasable.hash_dc) AS n_documents
FROM {table} LEFT JOIN erasable USING (hash_dc)"""

ERASE_DELETED_PERSONS = f"""
WITH erasable AS (SELECT hash_dc FROM person_mirror GROUP BY hash_dc HAVING bool_and(deleted_flag = 'Y'))
{" UNION ALL ".join(_ERASURE_COUNTS_TEMPLATE.format(table=table) for table in STORE_TABLES)}"""

REIDENTIFICATION_RISK = f"""
SELECT po, count(*) AS n_payments, count(DISTINCT row(vd, d)) AS n_cells, count(*) FILTER (size = 1) AS n_alone,
       count(*) FILTER (size < 5) AS n_at_risk, min(size) AS min_size
FROM (SELECT *, count(DISTINCT hash_dc) OVER (PARTITION BY po, vd, d) AS size FROM {sql.LIVE_PAYMENTS})
GROUP BY po"""
