"""Shared DuckDB SQL fragments for the reference queries.

The SQL is deliberately naive, using window functions and all-pairs joins, so that it is an independent
check on the Spark plans. DuckDB supports neither SHA-512 nor XML. Statements that need them expect a `sha512`
function and an `xml_rows` table with the same schema as the output of `read_xml_records`.
"""

from feedmirror.runs import Run

KEY = "hash_dc, d, vd, sm"
PAYMENT = "vd, po, sm, pm, d, hash, table_name, hash_table, hash_dc"
PERSON = "gn, nm_f, nm_i, nm_o, dc, ad, hash, table_name, hash_table, hash_dc"
PAYMENT_TIE_BREAKERS = "po, pm, hash, table_name, hash_table"

LIVE_PAYMENTS = "(FROM payment_mirror WHERE deleted_flag = 'N')"
PERSON_VERSIONS = f"""(
    SELECT nk, insert_date, {PERSON} FROM person_mirror UNION ALL SELECT nk, insert_date, {PERSON} FROM person_delta
)"""
FLAT_RECORDS = "(SELECT * EXCLUDE (nm), nm.f AS nm_f, nm.i AS nm_i, nm.o AS nm_o FROM feed_records)"

SENDER = "string_split(file_name, '_')[2]"
FILE_DAY = """(CASE WHEN regexp_full_match(string_split(file_name, '_')[3], '[0-9]{6}')
    THEN try_strptime('20' || string_split(file_name, '_')[3], '%Y%m%d')::DATE END)"""
IS_FEED_FILE = f"(ends_with(file_name, '.xml') AND starts_with(file_name, 'SZN_') AND {FILE_DAY} IS NOT NULL)"
MONTH = """(CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(d AS DATE) IS NOT NULL
    THEN d[:7] END)"""


def null_safe_equals(columns: str, left: str, right: str) -> str:
    """Build a null-safe equality condition on `columns` between two table aliases."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}"
        for name in columns.split(", ")
    )


def whole(column: str) -> str:
    return rf"try_cast(regexp_extract({column}, '^\s*([+-]?[0-9]+)\s*$', 1) AS INTEGER)"


def finite(column: str) -> str:
    pattern = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"
    number = f"try_cast(regexp_extract({column}, '{pattern}', 1) AS DOUBLE)"
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


IS_VALID = f"""(dc IS NOT NULL AND {finite("sm")} IS NOT NULL
    AND {whole("po")} IS NOT NULL AND {whole("pm")} IS NOT NULL)"""


def on_date(table: str, run: Run) -> str:
    return f"(FROM {table} WHERE date = '{run.load_date}')"


def restamped(table: str, run: Run) -> str:
    return f"(SELECT * REPLACE ('{run.job_id}' AS dws_job, '{run.stamp}' AS insert_date) FROM {on_date(table, run)})"


def labelled_payments(
    staging: str, mirror: str, run: Run, null_safe: bool = False
) -> str:
    join_condition = null_safe_equals(KEY, "s", "m") + (
        "" if null_safe else " AND s.d IS NOT NULL AND s.vd IS NOT NULL"
    )
    coalesced_columns = ", ".join(
        f"coalesce(s.{name}, m.{name}) AS {name}" for name in PAYMENT.split(", ")
    )
    return f"""(
        SELECT '{run.job_id}' AS dws_job,
               CASE WHEN m.hash_dc IS NULL OR (m.deleted_flag = 'Y' AND m.insert_date < '{run.stamp}') THEN 'I'
                    WHEN m.deleted_flag = 'N' AND NOT ({null_safe_equals("po, pm, hash", "s", "m")}) THEN 'U' END AS dws_act,
               '{run.stamp}' AS insert_date, {coalesced_columns}, s.date
        FROM {on_date(staging, run)} s LEFT JOIN {mirror} m ON {join_condition}
    )"""


def deduplicated_payments(changes: str) -> str:
    return f"(FROM {changes} QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY {PAYMENT_TIE_BREAKERS}, dws_act) = 1)"


def payment_versions(change_log: str) -> str:
    return f"(SELECT dws_job, if(dws_act = 'D', 'Y', 'N') AS deleted_flag, insert_date, {PAYMENT} FROM {change_log})"


def latest_payments(*tables: str) -> str:
    return f"""(
        FROM ({" UNION ALL ".join(f"FROM {table}" for table in tables)})
        QUALIFY row_number() OVER (
            PARTITION BY {KEY} ORDER BY insert_date DESC, {PAYMENT_TIE_BREAKERS}, deleted_flag, dws_job) = 1
    )"""


def labelled_persons(staging: str, mirror: str, run: Run) -> str:
    coalesced_columns = ", ".join(
        f"coalesce(s.{name}, m.{name}) AS {name}" for name in PERSON.split(", ")
    )
    seed = """concat('{"date":"', s.date, '",', '"hash":"' || s.hash || '",', '"hash_dc":"', s.hash_dc, '"}')"""
    generated_key = (
        f"regexp_replace(md5({seed}), "
        + r"'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5')"
    )
    return f"""(
        SELECT coalesce(m.nk, {generated_key}) AS nk, '{run.job_id}' AS dws_job,
               CASE WHEN m.hash_dc IS NULL OR (m.deleted_flag = 'Y' AND m.insert_date < '{run.stamp}') THEN 'I'
                    WHEN s.hash IS NOT DISTINCT FROM m.hash AND s.ad IS DISTINCT FROM m.ad THEN 'U' END AS dws_act,
               'I' AS dws_uniact, '{run.stamp}' AS insert_date, m.deleted_flag, m.default_flag, {coalesced_columns}, s.date
        FROM {on_date(staging, run)} s LEFT JOIN {mirror} m ON s.hash_dc = m.hash_dc
    )"""


PAIR_ORDER = f"dws_act IS NOT DISTINCT FROM 'D', {PERSON}, nk, dws_act, deleted_flag, default_flag"


def over_person_window(function: str, order_by: str = "") -> str:
    """Build a window expression partitioned by number hash, or by document hash when the number hash is null."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"""if(hash IS NULL, {function} OVER (PARTITION BY hash_dc {order_clause}),
                                {function} OVER (PARTITION BY hash {order_clause}))"""


def deduplicated_persons(changes: str) -> str:
    return (
        f"(FROM {changes} QUALIFY {over_person_window('row_number()', PAIR_ORDER)} = 1)"
    )


def person_versions(change_log: str) -> str:
    return f"(SELECT nk, dws_job, 'N' AS deleted_flag, 'N' AS default_flag, insert_date, {PERSON} FROM {change_log})"


def latest_persons(*tables: str) -> str:
    order_by = f"insert_date DESC, {PERSON}, nk, deleted_flag, default_flag, dws_job"
    union_sql = " UNION ALL ".join(f"FROM {table}" for table in tables)
    return f"(FROM ({union_sql}) QUALIFY {over_person_window('row_number()', order_by)} = 1)"


def payment_loads(staging: str, runs: list[Run]) -> str:
    """Build the CTEs `payment_delta_N` and `payment_mirror_N` for loads applied sequentially."""
    ctes = ["payment_mirror_0 AS (FROM payment_mirror)"]
    for index, run in enumerate(runs, start=1):
        prev_mirror = f"payment_mirror_{index - 1}"
        delta = f"payment_delta_{index}"
        ctes.append(
            f"{delta} AS MATERIALIZED {deduplicated_payments(labelled_payments(staging, prev_mirror, run))}"
        )
        ctes.append(
            f"payment_mirror_{index} AS MATERIALIZED {latest_payments(prev_mirror, payment_versions(delta))}"
        )
    return ",\n".join(ctes)


def person_loads(staging: str, runs: list[Run]) -> str:
    """Build the CTEs `person_delta_N` and `person_mirror_N` for loads applied sequentially."""
    ctes = ["person_mirror_0 AS (FROM person_mirror)"]
    for index, run in enumerate(runs, start=1):
        prev_mirror = f"person_mirror_{index - 1}"
        delta = f"person_delta_{index}"
        ctes.append(
            f"{delta} AS MATERIALIZED {deduplicated_persons(labelled_persons(staging, prev_mirror, run))}"
        )
        ctes.append(
            f"person_mirror_{index} AS MATERIALIZED {latest_persons(prev_mirror, person_versions(delta))}"
        )
    return ",\n".join(ctes)


def staged_records(
    load_date: str, validation_key: str, salt: str, system_id: str
) -> str:
    """Select feed records in the staging schema, rejecting any `validation_key` group with a validation error."""
    return f"""(
        SELECT vd, {whole("po")} AS po, {finite("sm")} AS sm, {whole("pm")} AS pm, d,
               nullif(nullif(gn, ''), 'None') AS gn, nm_f, nm_i, nm_o, dc, ad,
               sha512('{salt}' || nullif(nullif(gn, ''), 'None')) AS hash, sha512('{salt}' || dc) AS hash_dc,
               replace(file_name, '.xml', '_raw') AS table_name, hash_table, 2 AS snapshot,
               {FILE_DAY}::VARCHAR AS creation_date, false AS deleted_flag, '{system_id}' AS system_id,
               {load_date}::VARCHAR AS date, arrived_at
        FROM (
            FROM xml_rows JOIN (SELECT file_name, arrived_at, md5(content) AS hash_table FROM feed_files)
                USING (file_name)
            WHERE {IS_FEED_FILE}
            QUALIFY bool_and(well_formed AND (record_no IS NULL OR {IS_VALID})) OVER (PARTITION BY {validation_key})
        )
        WHERE record_no IS NOT NULL
    )"""


STAGED_PAYMENT = f"{PAYMENT}, snapshot, creation_date, deleted_flag, system_id, date"
STAGED_PERSON = f"{PERSON}, snapshot, creation_date, deleted_flag, date, system_id"


def clusters(table: str) -> str:
    """Build recursive CTEs that compute connected components as `clusters(hash_dc, cluster_id)`."""
    return f"""
        pairings AS (SELECT DISTINCT hash_dc, hash FROM {table}),
        links AS (
            SELECT DISTINCT a.hash_dc AS a, b.hash_dc AS b FROM pairings a JOIN pairings b USING (hash)
            WHERE hash != ''),
        reached(hash_dc, other) AS (
            SELECT hash_dc, hash_dc FROM pairings
            UNION SELECT hash_dc, b FROM reached JOIN links ON other = a),
        clusters AS (SELECT hash_dc, min(other) AS cluster_id FROM reached GROUP BY ALL)"""
