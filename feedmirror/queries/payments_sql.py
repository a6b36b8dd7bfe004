"""DuckDB SQL equivalents of the payment reports."""

from feedmirror.functions.spelling import CYRILLIC_HOMOGLYPHS, LATIN_LETTERS
from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import AUDIT_SEED

OFFICE_PAYMENT_ROLLUP = f"""
SELECT (3 - grouping(po) - grouping(vd) - grouping(month))::INTEGER AS level, po, vd, month,
       count(*) AS n_payments, count(DISTINCT hash_dc) AS n_recipients, sum(sm) AS total_sm
FROM (SELECT *, {sql.MONTH} AS month FROM {sql.LIVE_PAYMENTS}) GROUP BY ROLLUP (po, vd, month)"""

LARGEST_PAYMENTS_PER_OFFICE = f"""
SELECT po, row_number() OVER (PARTITION BY po ORDER BY sm DESC, hash_dc, d, vd)::INTEGER AS place, {sql.KEY}
FROM {sql.LIVE_PAYMENTS} QUALIFY place <= 10"""

CORRECTED_AMOUNTS = f"""
SELECT hash_dc, d, vd, count(DISTINCT sm) AS n_amounts, max(sm) FILTER (place = 1) AS latest_sm,
       max(insert_date) AS latest_stamp, sum(sm) FILTER (place > 1) AS superseded_sm
FROM (
    SELECT *, row_number() OVER (PARTITION BY hash_dc, d, vd ORDER BY insert_date DESC, sm DESC) AS place
    FROM {sql.LIVE_PAYMENTS} WHERE d IS NOT NULL AND vd IS NOT NULL)
GROUP BY ALL HAVING n_amounts > 1"""

CROSS_DOCUMENT_DOUBLE_PAYMENTS = f"""
SELECT hash, d, vd, sm, count(DISTINCT hash_dc) AS n_documents,
       first(hash_dc ORDER BY insert_date DESC, hash_dc) AS current_hash_dc, sm * (n_documents - 1) AS excess_sm
FROM {sql.LIVE_PAYMENTS} WHERE hash != '' AND d != '' AND vd != ''
GROUP BY hash, d, vd, sm HAVING n_documents > 1"""

RESPELLED_DOUBLE_PAYMENTS = f"""
SELECT hash_dc, try_strptime(trim(d), ['%Y-%m-%d', '%d.%m.%Y'])::DATE::VARCHAR AS day,
       translate(upper(trim(vd)), '{CYRILLIC_HOMOGLYPHS}', '{LATIN_LETTERS}') AS kind, sm,
       count(*) AS n_spellings, max(insert_date) AS last_seen, sm * (count(*) - 1) AS excess_sm
FROM {sql.LIVE_PAYMENTS} WHERE length(trim(d)) = 10 AND day IS NOT NULL AND kind != ''
GROUP BY hash_dc, day, kind, sm HAVING n_spellings > 1"""

PAYMENT_GAPS = f"""
SELECT hash_dc, vd, month AS paid_before, lead(month) OVER (PARTITION BY hash_dc, vd ORDER BY month) AS paid_after,
       (date_diff('month', (month || '-01')::DATE, (paid_after || '-01')::DATE) - 1)::INTEGER AS n_missing
FROM (SELECT DISTINCT hash_dc, vd, {sql.MONTH} AS month FROM {sql.LIVE_PAYMENTS})
WHERE month IS NOT NULL QUALIFY n_missing > 0"""

AMOUNT_OUTLIERS = f"""
SELECT {sql.KEY}, count(*) OVER series AS n_series, median(sm) OVER series AS median_sm
FROM {sql.LIVE_PAYMENTS} WINDOW series AS (PARTITION BY hash_dc, vd)
QUALIFY n_series >= 4 AND abs(sm - median_sm) > abs(median_sm) / 2"""

PAYMENT_AUDIT_SAMPLE = f"""
SELECT {sql.KEY}, po, count(*) OVER (PARTITION BY po) AS n_office, n_office / least(n_office, 20) AS weight
FROM (
    SELECT *, sha512(concat('{AUDIT_SEED}|', hash_dc, '|', d, '|', vd, '|', round(sm * 100)::HUGEINT)) AS ticket
    FROM {sql.LIVE_PAYMENTS})
QUALIFY row_number() OVER (PARTITION BY po ORDER BY ticket, {sql.KEY}) <= 20"""
