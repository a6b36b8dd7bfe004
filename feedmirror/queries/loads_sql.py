"""DuckDB SQL equivalents of the load queries."""

from feedmirror.queries import sql_fragments as sql
from feedmirror.queries.defaults import DAILY_RUN, FIRST_FILE_LOAD, SALT, SYSTEM_ID
from feedmirror.runs import Run, date_range

_STAGED = f"staged AS MATERIALIZED {sql.staged_records(f'({sql.FILE_DAY} + 1)', sql.FILE_DAY, SALT, SYSTEM_ID)}"
_TODAY = sql.on_date("staged", DAILY_RUN)
_DAILY = f"WITH {_STAGED}, {sql.payment_loads('staged', [DAILY_RUN])}, {sql.person_loads('staged', [DAILY_RUN])}"
_MISSED_RUNS = [
    Run.catching_up(day) for day in date_range(FIRST_FILE_LOAD, DAILY_RUN.load_date)
]

INGEST_PAYMENTS = f"WITH {_STAGED} SELECT {sql.STAGED_PAYMENT} FROM {_TODAY}"

INGEST_PERSONS = f"WITH {_STAGED} SELECT {sql.STAGED_PERSON} FROM {_TODAY}"

DAILY_LOAD_PAYMENTS = f"{_DAILY} FROM payment_mirror_1"

DAILY_LOAD_PERSONS = f"{_DAILY} FROM person_mirror_1"

DAILY_LOAD_PERSON_DATABASE = (
    f"{_DAILY} SELECT nk, hash_dc, dws_job, insert_date FROM person_mirror_1"
)

DAILY_LOAD = f"""
{_DAILY},
stored(entity, layer, hash_dc, dws_act) AS (
    SELECT 'payment', 'staging', hash_dc, NULL FROM {_TODAY}
    UNION ALL SELECT 'payment', 'delta', hash_dc, dws_act FROM payment_delta_1
    UNION ALL SELECT 'payment', 'duplicates', hash_dc, NULL FROM {_TODAY}
        QUALIFY count(*) OVER (PARTITION BY {sql.KEY}) > 1
    UNION ALL SELECT 'payment', 'mirror', hash_dc, NULL FROM payment_mirror_1
    UNION ALL SELECT 'person', 'staging', hash_dc, NULL FROM {_TODAY}
    UNION ALL SELECT 'person', 'delta', hash_dc, dws_act FROM person_delta_1
    UNION ALL SELECT 'person', 'duplicates', hash_dc, NULL
        FROM {sql.labelled_persons("staged", "person_mirror", DAILY_RUN)}
        QUALIFY {sql.over_person_window("count(*)")} > 1
    UNION ALL SELECT 'person', 'mirror', hash_dc, NULL FROM person_mirror_1
    UNION ALL SELECT entity, unnest(['staging', 'delta', 'duplicates', 'mirror']), NULL, NULL
        FROM (VALUES ('payment'), ('person')) entities(entity))
SELECT entity, layer, count(hash_dc) AS n_rows, count(DISTINCT hash_dc) AS n_documents,
       if(layer = 'delta', count(*) FILTER (dws_act = 'I'), NULL) AS n_inserts,
       if(layer = 'delta', count(*) FILTER (dws_act = 'U'), NULL) AS n_updates
FROM stored GROUP BY entity, layer"""

DAILY_LOAD_RESTART = f"""
{_DAILY}
SELECT 'payment' AS entity, hash_dc, hash, d, vd, sm, dws_act, table_name, dws_job, insert_date FROM payment_delta_1
UNION ALL
SELECT 'person', hash_dc, hash, NULL, NULL, NULL, dws_act, table_name, dws_job, insert_date FROM person_delta_1"""

FEED_BACKFILL = f"WITH {_STAGED}, {sql.payment_loads('staged', _MISSED_RUNS)} FROM payment_mirror_{len(_MISSED_RUNS)}"

KEY_LINK_VIEW = "SELECT nk, hash_dc, dws_job, insert_date FROM person_mirror"


def _describe_table_sql(label: str, query: str, dated: bool = False) -> str:
    partitioning = "'date', count(DISTINCT date)" if dated else "NULL, NULL"
    columns = f"(SELECT string_agg(column_name, ',' ORDER BY column_name) FROM (DESCRIBE {query}))"
    return f"SELECT '{label}', {columns}, {partitioning}, count(*) FROM ({query})"


CREATE_STORE = f"""
FROM (
    {_describe_table_sql("payment_staging", "FROM payment_staging", dated=True)}
    UNION ALL {_describe_table_sql("payment_delta", "FROM payment_delta", dated=True)}
    UNION ALL {_describe_table_sql("payment_duplicates", "SELECT * EXCLUDE (date) FROM payment_delta WHERE false")}
    UNION ALL {_describe_table_sql("payment_mirror", "FROM payment_mirror")}
    UNION ALL {_describe_table_sql("person_staging", "FROM person_staging", dated=True)}
    UNION ALL {_describe_table_sql("person_delta", "FROM person_delta", dated=True)}
    UNION ALL {_describe_table_sql("person_mirror", "FROM person_mirror")}
    UNION ALL {_describe_table_sql(
        "person_duplicates", "SELECT *, true AS effective_flag, 0 AS algorithm_ncode FROM person_mirror WHERE false"
    )}
) described(table_label, column_names, partition_column, n_partitions, n_rows)"""
