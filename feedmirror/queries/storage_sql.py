"""DuckDB reference SQL for the expected results of the storage maintenance queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import CAPTURE_RUN, TOMBSTONE_CUTOFF

STAGING_PARTITION_RECOVERY = """
SELECT date, count(*) AS n_rows, count(DISTINCT table_name) AS n_files,
       count(*) FILTER (hash IS NULL) AS n_null_hash, sum(sm) AS total_sm
FROM payment_staging GROUP BY date"""

STAGING_DAY_REPLACE = f"""
SELECT * FROM payment_staging WHERE date != '{CAPTURE_RUN.load_date}'
UNION ALL SELECT DISTINCT * FROM {sql.on_date("payment_staging", CAPTURE_RUN)}"""

MIRROR_TOMBSTONE_PURGE = f"FROM payment_mirror WHERE deleted_flag != 'Y' OR insert_date >= '{TOMBSTONE_CUTOFF}'"

WRONG_CLOCK_REPAIR = """
SELECT m.* REPLACE (
    if(try_cast(insert_date[:10] AS DATE) > started::DATE + 1, strftime(started, '%Y-%m-%d %H:%M:%S'), insert_date)
    AS insert_date)
FROM payment_mirror m
LEFT JOIN (SELECT dws_job, timezone('Europe/Moscow', started_at) AS started FROM load_runs) USING (dws_job)"""

DELTA_LOG_COMPACTION = f"""
FROM (SELECT DISTINCT * FROM payment_delta)
QUALIFY dws_act IS NOT NULL OR insert_date = max(insert_date) OVER (PARTITION BY {sql.KEY})"""

PERSON_STAGING_DATABASE_APPEND = f"FROM {sql.on_date('person_staging', CAPTURE_RUN)}"

PERSON_MIRROR_DATABASE_RELOAD = (
    f"FROM {sql.latest_persons(sql.person_versions('person_delta'))}"
)
