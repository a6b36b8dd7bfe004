"""Data quality and reconciliation checks for loads."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    inline,
    isnull,
    lit,
    median,
    struct,
    when,
)

from feedmirror.functions.dates import to_local_date
from feedmirror.functions.file_names import sender
from feedmirror.functions.pseudonyms import Salt, normalize_personal_number
from feedmirror.functions.text import fingerprint
from feedmirror.operators.changes import PAYMENTS, live
from feedmirror.operators.joins import null_safe_join
from feedmirror.operators.similar_sets import find_similar_sets
from feedmirror.operators.stamps import is_misdated
from feedmirror.schemas import PAYMENT_KEY

NEAR_DUPLICATE_THRESHOLD = 0.8


def compute_daily_control_totals(payment_staging: DataFrame) -> DataFrame:
    """Compute control totals for each load date."""
    return payment_staging.groupBy("date").agg(
        count("*").alias("n_rows"),
        count_distinct("table_name").alias("n_files"),
        count_if(isnull("hash")).alias("n_null_hash"),
        F.sum("sm").alias("total_sm"),
    )


def check_sender_volumes(payment_staging: DataFrame, factor: float = 1.4) -> DataFrame:
    """Compare each sender's row count per load with `expected_rows` and flag it as `missing`, `low`, `high` or `ok`.

    A count within `factor` of the expected value is `ok`. The expected value is the sender's baseline volume times
    the load's relative volume across all senders. Both are medians, so neither a full resend by every sender nor
    one sender's anomaly raises false alerts for the others.
    """
    volumes = payment_staging.groupBy(sender("table_name").alias("sender"), "date").agg(
        count("*").alias("n_rows")
    )
    sender_window = Window.partitionBy("sender")
    normalized = volumes.withColumn(
        "level", col("n_rows") / median("n_rows").over(sender_window)
    )
    # There is only one level per load date, so the collected array stays small.
    levels = (
        normalized.groupBy("date")
        .agg(median("level").alias("level"))
        .agg(collect_list(struct("*")))
    )
    senders = volumes.select("sender").distinct()
    sender_dates = senders.withColumn("levels", levels.scalar()).select(
        "sender", inline("levels")
    )

    row_count, level = col("n_rows"), col("level")
    expected = (
        median(when(row_count > 0, row_count / level)).over(sender_window) * level
    )
    ratio = F.round(row_count / col("expected_rows"), 6)
    status = (
        when(row_count == 0, "missing")
        .when(ratio * factor < 1, "low")
        .when(ratio > factor, "high")
    )
    return (
        null_safe_join(sender_dates, volumes, ["sender", "date"], "left")
        .fillna({"n_rows": 0})
        .select("sender", "date", "n_rows", expected.alias("expected_rows"))
        .withColumn("status", status.otherwise("ok"))
    )


def count_snapshot_deletes(snapshot: DataFrame, payment_mirror: DataFrame) -> DataFrame:
    """Count the active payments per office that a full snapshot would delete. A high share suggests a missing file."""
    snapshot_keys = (
        snapshot.select(*PAYMENT_KEY).distinct().withColumn("is_sent", lit(True))
    )
    by_office = null_safe_join(
        live(payment_mirror), snapshot_keys, PAYMENT_KEY, "left"
    ).groupBy("po")
    delete_totals = by_office.agg(
        count("*").alias("n_live"),
        expr("count_if(is_sent IS NULL) AS n_vanishing"),
        expr("sum(IF(is_sent, 0, sm)) AS vanishing_sm"),
    )
    return delete_totals.withColumn("vanishing_share", expr("n_vanishing / n_live"))


def compute_run_totals(
    runs: DataFrame, payment_delta: DataFrame, person_delta: DataFrame
) -> DataFrame:
    """Count the rows each run wrote to the payment and person change logs, with zeros where it wrote none."""
    payments = payment_delta.selectExpr(
        "dws_job", "'payment' AS entity", "dws_act", "table_name"
    )
    persons = person_delta.selectExpr(
        "dws_job", "'person' AS entity", "dws_act", "table_name"
    )
    counts = struct(
        expr("count(*) AS n_rows"),
        expr("count_if(dws_act = 'I') AS n_inserts"),
        expr("count_if(dws_act = 'U') AS n_updates"),
        expr("count_if(dws_act = 'D') AS n_deletes"),
        expr("count_if(dws_act IS NULL) AS n_unchanged"),
        expr("count(DISTINCT table_name) AS n_files"),
    )
    per_entity = (
        payments.union(persons).groupBy("dws_job", "entity").agg(counts.alias("counts"))
    )
    per_job = (
        per_entity.groupBy("dws_job")
        .pivot("entity", ["payment", "person"])
        .agg(first("counts"))
    )
    run_dates = runs.select(
        "dws_job", to_local_date("started_at").cast("string").alias("load_date")
    )
    return (
        per_job.join(run_dates, "dws_job", "full")
        .unpivot(["dws_job", "load_date"], None, "entity", "counts")
        .select("dws_job", "entity", "load_date", "counts.*")
        .fillna(0)
    )


def audit_future_dated_rows(
    runs: DataFrame, mirrors: Mapping[str, DataFrame]
) -> DataFrame:
    """Count mirror rows dated well after their run's start, per entity and run, and show when they unblock updates."""
    timestamps = reduce(
        DataFrame.union,
        (
            df.select(lit(entity).alias("entity"), "dws_job", "insert_date")
            for entity, df in mirrors.items()
        ),
    )
    return (
        timestamps.groupBy(*timestamps.columns)
        .count()
        .join(runs, "dws_job")
        .filter(is_misdated())
        .groupBy(
            "entity",
            "dws_job",
            to_local_date("started_at").cast("string").alias("load_date"),
        )
        .agg(
            F.sum("count").alias("n_rows"), F.max("insert_date").alias("blocked_until")
        )
    )


def count_rows_by_source_file(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows by source file, with one `n_<name>` column per table."""
    sources = reduce(
        DataFrame.union,
        (
            df.select("table_name", "hash_table", lit(name).alias("holder"))
            for name, df in tables.items()
        ),
    )
    counts = (count_if(col("holder") == name).alias(f"n_{name}") for name in tables)
    return sources.groupBy("table_name", "hash_table").agg(*counts)


def reconcile_staging(
    payment_staging: DataFrame, person_staging: DataFrame
) -> DataFrame:
    """Check, per load date and file, that payment and person staging have equal row counts for every document."""
    grain = ["date", "table_name", "hash_dc"]
    combined = payment_staging.selectExpr(
        *grain, "1 AS payments", "0 AS persons"
    ).union(person_staging.selectExpr(*grain, "0 AS payments", "1 AS persons"))
    per_document = combined.groupBy(*grain).agg(
        F.sum("payments").alias("payments"), F.sum("persons").alias("persons")
    )
    status = (
        when(col("n_payments") == 0, "payments_missing")
        .when(col("n_persons") == 0, "persons_missing")
        .when(col("n_unmatched") == 0, "ok")
        .otherwise("mismatch")
    )
    per_file = per_document.groupBy("date", "table_name").agg(
        F.sum("payments").alias("n_payments"),
        F.sum("persons").alias("n_persons"),
        expr("sum(abs(payments - persons)) AS n_unmatched"),
    )
    return per_file.withColumn("status", status)


def count_duplicate_conflicts(payment_staging: DataFrame) -> DataFrame:
    """Count duplicate groups per load date, as `conflict` if a tracked column differs and `repeat` otherwise."""
    tracked = struct(*PAYMENTS.tracked)
    groups = payment_staging.groupBy("date", *PAYMENT_KEY).agg(
        count("*").alias("size"),
        when(F.min(tracked) == F.max(tracked), "repeat")
        .otherwise("conflict")
        .alias("kind"),
        (F.min("table_name") != F.max("table_name")).alias("cross_file"),
    )
    return (
        groups.filter("size > 1")
        .groupBy("date", "kind", "cross_file")
        .agg(
            count("*").alias("n_groups"),
            F.sum("size").alias("n_rows"),
            expr("sum(sm * (size - 1)) AS dropped_sm"),
        )
    )


def check_pseudonyms(person_staging: DataFrame, salt: Salt) -> DataFrame:
    """Count, per load date and file, the stored hashes that differ from those recomputed from the plaintext."""
    personal_number = normalize_personal_number()
    return person_staging.groupBy("date", "table_name").agg(
        count("*").alias("n_rows"),
        count_if(~col("hash").eqNullSafe(salt.hash(personal_number))).alias(
            "n_bad_hash"
        ),
        count_if(~col("hash_dc").eqNullSafe(salt.hash(col("dc")))).alias(
            "n_bad_hash_dc"
        ),
        count_if(personal_number.isNull()).alias("n_no_number"),
    )


def find_near_duplicate_files(
    payment_staging: DataFrame, threshold: float = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Find pairs of files with nearly the same payments, which a checksum comparison would miss."""
    fingerprints = payment_staging.select("table_name", fingerprint(*PAYMENT_KEY))
    return find_similar_sets(fingerprints, threshold).toDF(
        "file_a", "file_b", "similarity"
    )
