"""DuckDB reference SQL for the expected results of the person queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.schemas import PERSONAL_DATA

PAYMENTS_WITH_PERSON_KEY = f"""
WITH documents AS (
    SELECT hash_dc, first(nk ORDER BY insert_date DESC, nk) AS nk, count(DISTINCT nk) AS n FROM person_mirror
    GROUP BY ALL),
numbers AS (
    SELECT hash, first(nk ORDER BY insert_date DESC, nk) AS nk, count(DISTINCT nk) AS n FROM person_mirror
    WHERE hash != '' GROUP BY ALL)
SELECT {sql.KEY}, po, coalesce(documents.nk, numbers.nk) AS nk,
       CASE WHEN documents.n > 0 THEN 'document' WHEN numbers.n > 0 THEN 'number' ELSE 'none' END AS linked_by,
       coalesce(documents.n, numbers.n, 0) AS n_keys
FROM {sql.LIVE_PAYMENTS} LEFT JOIN documents USING (hash_dc) LEFT JOIN numbers USING (hash)"""

PAYMENT_PERSON_AS_OF = f"""
SELECT p.dws_job, p.insert_date, p.hash_dc, d, vd, sm, nk, v.insert_date AS person_stamp
FROM (SELECT *, row_number() OVER () AS row_id FROM payment_delta) p
LEFT JOIN (SELECT DISTINCT hash_dc, insert_date, nk FROM {sql.PERSON_VERSIONS}) v
    ON p.hash_dc = v.hash_dc AND v.insert_date <= p.insert_date
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY v.insert_date DESC, nk) = 1"""

PAYMENTS_AFTER_DELETION = f"""
WITH flags AS (
    SELECT hash_dc, insert_date AS deleted_at, min(deleted_flag) AS deleted_flag
    FROM (
        SELECT hash_dc, insert_date, deleted_flag FROM person_mirror
        UNION ALL SELECT hash_dc, insert_date, if(dws_act = 'D', 'Y', 'N') FROM person_delta)
    GROUP BY ALL)
SELECT hash_dc, deleted_at, count(*) FILTER (NOT is_resent) AS n_payments, sum(if(is_resent, 0, sm)) AS total_sm,
       count(*) FILTER (is_resent) AS n_resent, sum(if(is_resent, sm, 0)) AS resent_sm, max(seen) AS last_seen
FROM (
    SELECT p.{sql.KEY}, deleted_at, max(insert_date) AS seen,
           coalesce(length(trim(d)) = 10
                    AND try_strptime(trim(d), ['%Y-%m-%d', '%d.%m.%Y'])::DATE::VARCHAR < deleted_at[:10],
                    false) AS is_resent
    FROM payment_delta p ASOF JOIN flags f ON p.hash_dc = f.hash_dc AND insert_date >= deleted_at
    WHERE dws_act IS DISTINCT FROM 'D' AND deleted_flag = 'Y' GROUP BY ALL)
GROUP BY ALL"""

KEY_LINK_CONFLICTS = f"""
SELECT hash_dc, count(*) AS n_links, count(DISTINCT nk) AS n_keys, count(DISTINCT hash) AS n_numbers,
       if(n_keys > 1, 'several_keys', 'one_key') AS kind,
       (SELECT count(*) FROM {sql.LIVE_PAYMENTS} p WHERE p.hash_dc = m.hash_dc) AS n_payments,
       (SELECT coalesce(sum(sm), 0) FROM {sql.LIVE_PAYMENTS} p WHERE p.hash_dc = m.hash_dc) AS total_sm
FROM person_mirror m GROUP BY hash_dc HAVING n_links > 1"""

ORPHAN_PAYMENTS = f"""
SELECT hash_dc, if(hash_dc IN (SELECT hash_dc FROM person_mirror), 'deleted', 'unknown') AS reason,
       count(*) AS n_payments, sum(sm) AS total_sm, max(insert_date) AS last_seen
FROM {sql.LIVE_PAYMENTS} ANTI JOIN (FROM person_mirror WHERE deleted_flag = 'N') USING (hash_dc) GROUP BY hash_dc"""

PERSON_MONTHLY_TOTALS = f"""
SELECT nk, month, count(*) AS n_payments, sum(sm) AS total_sm,
       if(month IS NULL, NULL, sum(sum(sm)) OVER (PARTITION BY nk ORDER BY month)) AS running_sm
FROM (SELECT *, {sql.MONTH} AS month FROM {sql.LIVE_PAYMENTS})
LEFT JOIN (SELECT hash_dc, first(nk ORDER BY insert_date DESC, nk) AS nk FROM person_mirror GROUP BY ALL)
    USING (hash_dc)
GROUP BY nk, month"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE {sql.clusters(sql.PERSON_VERSIONS)}
SELECT DISTINCT hash_dc, cluster_id, count(DISTINCT hash_dc) OVER cluster AS n_documents,
       count(DISTINCT nullif(hash, '')) OVER cluster AS n_numbers, count(DISTINCT nk) OVER cluster AS n_keys
FROM {sql.PERSON_VERSIONS} JOIN clusters USING (hash_dc) WINDOW cluster AS (PARTITION BY cluster_id)"""

SURROGATE_KEY_SUCCESSION = f"""
WITH RECURSIVE
ranks AS (SELECT nk, row_number() OVER (ORDER BY max(insert_date), nk) AS rank FROM {sql.PERSON_VERSIONS} GROUP BY nk),
numbers AS (SELECT DISTINCT nk, rank, hash FROM {sql.PERSON_VERSIONS} JOIN ranks USING (nk) WHERE hash != ''),
successors AS (
    SELECT a.nk, arg_max(b.nk, b.rank) AS next_nk FROM numbers a JOIN numbers b USING (hash)
    WHERE b.rank > a.rank GROUP BY ALL),
walk(nk, reached, hops) AS (
    SELECT nk, nk, 0 FROM ranks
    UNION ALL SELECT walk.nk, next_nk, hops + 1 FROM walk JOIN successors ON reached = successors.nk)
SELECT nk, next_nk, arg_max(reached, hops) AS current_nk, max(hops) AS n_hops
FROM walk LEFT JOIN successors USING (nk) GROUP BY ALL"""

LASTING_KEY_LINK = f"""
SELECT hash_dc, nk, current_nk
FROM (SELECT hash_dc, first(nk ORDER BY insert_date DESC, nk) AS nk FROM {sql.PERSON_VERSIONS} GROUP BY ALL)
JOIN ({SURROGATE_KEY_SUCCESSION}) USING (nk)"""

_LATEST_VALUES = ", ".join(
    f"first({column} ORDER BY insert_date DESC, {column}) FILTER ({column} != '') AS {column}"
    for column in PERSONAL_DATA
)

GOLDEN_PERSON_RECORDS = f"""
WITH RECURSIVE {sql.clusters(sql.PERSON_VERSIONS)}
SELECT cluster_id, first(nk ORDER BY insert_date, nk) AS nk, {_LATEST_VALUES}, max(insert_date) AS last_seen
FROM {sql.PERSON_VERSIONS} JOIN clusters USING (hash_dc) GROUP BY cluster_id"""

RESOLVED_PERSON_TOTALS = f"""
WITH RECURSIVE
evidence AS (SELECT hash_dc, hash FROM {sql.PERSON_VERSIONS} UNION ALL SELECT hash_dc, hash FROM payment_mirror),
{sql.clusters("evidence")}
SELECT cluster_id, count(*) AS n_payments, count(DISTINCT hash_dc) AS n_paid_documents, sum(sm) AS total_sm
FROM {sql.LIVE_PAYMENTS} JOIN clusters USING (hash_dc) GROUP BY cluster_id"""


def _normalize_text(column: str) -> str:
    return rf"trim(regexp_replace(lower({column}), '[ \t\r\n]+', ' ', 'g'), ' ') AS {column}"


def _encode_single_byte(column: str) -> str:
    """Encode each character as its first position in the two names, since DuckDB's `levenshtein` counts bytes."""
    byte_expr = "chr(instr(a.nm_f || b.nm_f, letter)::INTEGER)"
    return f"array_to_string([{byte_expr} FOR letter IN regexp_extract_all({column}, '.')], '')"


SIMILAR_PERSON_PAIRS = f"""
WITH people AS (
    FROM (SELECT nk, {_normalize_text("nm_f")}, {_normalize_text("nm_i")}, {_normalize_text("ad")} FROM person_mirror WHERE deleted_flag = 'N')
    WHERE nm_f != '' AND nm_i != '' AND ad != '')
SELECT a.nk AS nk_a, b.nk AS nk_b,
       min(levenshtein({_encode_single_byte("a.nm_f")}, {_encode_single_byte("b.nm_f")}))::INTEGER AS distance
FROM people a JOIN people b USING (nm_i, ad) WHERE a.nk < b.nk GROUP BY ALL HAVING distance <= 2"""
