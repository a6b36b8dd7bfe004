"""DuckDB SQL equivalents of the change data capture queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import CAPTURE_RUN, MERGE_RUN
from feedmirror.runs import Run, date_range

_PAYMENTS = sql.labelled_payments("payment_staging", "payment_mirror", CAPTURE_RUN)
_PERSONS = sql.labelled_persons("person_staging", "person_mirror", CAPTURE_RUN)

# The SQL must be unrolled per load date, so the backfill statements only cover the sample feed's staged dates.
_STAGED_RUNS = [
    Run.catching_up(day) for day in date_range("2021-05-21", CAPTURE_RUN.load_date)
]

PAYMENT_DELTA_CAPTURE = f"FROM {sql.deduplicated_payments(_PAYMENTS)}"

PAYMENT_DUPLICATES_LOG = f"SELECT * EXCLUDE (date) FROM {_PAYMENTS} QUALIFY count(*) OVER (PARTITION BY {sql.KEY}) > 1"

PERSON_DELTA_CAPTURE = f"FROM {sql.deduplicated_persons(_PERSONS)}"

PERSON_DUPLICATES_LOG = f"""
SELECT dws_job, insert_date, {sql.over_person_window("row_number()", sql.PAIR_ORDER)} = 1 AS effective_flag,
       0 AS algorithm_ncode, nk, deleted_flag, default_flag, {sql.PERSON}
FROM {_PERSONS} QUALIFY {sql.over_person_window("count(*)")} > 1"""

PAYMENT_SNAPSHOT_DELTA = f"""
FROM {sql.deduplicated_payments(sql.labelled_payments("payment_staging", "payment_mirror", CAPTURE_RUN, True))}
UNION ALL
SELECT '{CAPTURE_RUN.job_id}', 'D', '{CAPTURE_RUN.stamp}', {sql.PAYMENT}, '{CAPTURE_RUN.load_date}'
FROM {sql.LIVE_PAYMENTS} m ANTI JOIN {sql.on_date("payment_staging", CAPTURE_RUN)} s ON {sql.null_safe_equals(sql.KEY, "s", "m")}"""

PERSON_SNAPSHOT_DELTA = f"""
WITH pairs AS (
    FROM {_PERSONS}
    UNION ALL
    SELECT nk, '{CAPTURE_RUN.job_id}', 'D', 'I', '{CAPTURE_RUN.stamp}', deleted_flag, default_flag, {sql.PERSON},
           '{CAPTURE_RUN.load_date}'
    FROM person_mirror ANTI JOIN {sql.on_date("person_staging", CAPTURE_RUN)} USING (hash_dc)
    WHERE deleted_flag = 'N')
FROM {sql.deduplicated_persons("pairs")}"""

PAYMENT_MIRROR_MERGE = f"""
FROM {sql.latest_payments("payment_mirror", sql.payment_versions(sql.restamped("payment_delta", MERGE_RUN)))}"""

PERSON_MIRROR_MERGE = f"""
FROM {sql.latest_persons("person_mirror", sql.person_versions(sql.restamped("person_delta", MERGE_RUN)))}"""

PAYMENT_MIRROR_REBUILD = (
    f"FROM {sql.latest_payments(sql.payment_versions('payment_delta'))}"
)

PERSON_MIRROR_REBUILD = (
    f"FROM {sql.latest_persons(sql.person_versions('person_delta'))}"
)

PAYMENT_BACKFILL = f"""
WITH {sql.payment_loads("payment_staging", _STAGED_RUNS)}
{" UNION ALL ".join(f"FROM payment_delta_{index + 1}" for index in range(len(_STAGED_RUNS)))}"""

PERSON_BACKFILL = f"WITH {sql.person_loads('person_staging', _STAGED_RUNS)} FROM person_mirror_{len(_STAGED_RUNS)}"

KEYED_TABLE_CHANGE_CAPTURE = """
WITH survivors AS (
    SELECT user_id, ts::DATE::VARCHAR AS date, event_type AS sent_type, value AS sent_value,
           count(*) OVER (PARTITION BY user_id, ts::DATE) AS n_rows
    FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ts::DATE ORDER BY ts DESC, event_id, event_type, value) = 1)
SELECT user_id, date,
       CASE WHEN row_number() OVER so_far = 1 THEN 'I'
            WHEN sent_type IS DISTINCT FROM last_value(sent_type IGNORE NULLS) OVER earlier THEN 'U' END AS dws_act,
       last_value(sent_type IGNORE NULLS) OVER so_far AS event_type,
       last_value(sent_value IGNORE NULLS) OVER so_far AS value, n_rows
FROM survivors
WINDOW so_far AS (PARTITION BY user_id ORDER BY date),
       earlier AS (PARTITION BY user_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
