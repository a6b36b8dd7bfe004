"""Join payments to person keys. Only hashes and keys are read from the person side, never plaintext personal data.

A document can appear in several person rows, so the person side is always deduplicated to one row per document
before a join. Otherwise the join would fan out and duplicate payments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    struct,
    substring,
    when,
)

from feedmirror.functions.aggregates import (
    descending_timestamp_key,
    latest_non_null_value,
)
from feedmirror.functions.dates import parse_year_month
from feedmirror.functions.spelling import normalize_date
from feedmirror.operators.changes import live, soft_delete_flag
from feedmirror.operators.history import join_as_of
from feedmirror.operators.hot_keys import HotKeys
from feedmirror.operators.joins import prefilter_by_keys
from feedmirror.operators.persons import key_link
from feedmirror.schemas import PAYMENT_KEY


def attach_person_key(payment_mirror: DataFrame, person_mirror: DataFrame) -> DataFrame:
    """Add the person key to each live payment, matching by `document`, or by `number` if the document has changed."""

    def build_key_lookup(join_key: str) -> DataFrame:
        link = struct(_latest_person_key(), count_distinct("nk").alias("n_keys"))
        return person_mirror.groupBy(join_key).agg(link.alias(f"by_{join_key}"))

    payments = live(payment_mirror)
    joined_by_document = HotKeys.find(payments, ["hash_dc"]).join(
        payments, build_key_lookup("hash_dc"), "left"
    )
    joined = HotKeys.find(payments, ["hash"]).join(
        joined_by_document, build_key_lookup("hash").filter("hash != ''"), "left"
    )
    linked_by = (
        when(isnotnull("by_hash_dc"), "document")
        .when(isnotnull("by_hash"), "number")
        .otherwise("none")
    )
    return joined.select(
        *PAYMENT_KEY,
        "po",
        expr("coalesce(by_hash_dc.nk, by_hash.nk) AS nk"),
        linked_by.alias("linked_by"),
        expr("coalesce(by_hash_dc.n_keys, by_hash.n_keys, 0) AS n_keys"),
    )


def attach_person_key_as_of(
    payment_delta: DataFrame, person_versions: DataFrame
) -> DataFrame:
    """Join each payment in the delta log to its document's person key as of the time the payment was logged."""
    columns = ["dws_job", "insert_date", *PAYMENT_KEY]
    versions = person_versions.withColumn("person_stamp", col("insert_date"))
    joined = join_as_of(
        payment_delta.select(*columns),
        versions,
        ["hash_dc"],
        "insert_date",
        ["nk", "person_stamp"],
    )
    return joined.select(*columns, "nk", "person_stamp")


def find_payments_after_deletion(
    payment_delta: DataFrame, person_mirror: DataFrame, person_delta: DataFrame
) -> DataFrame:
    """Aggregate, per document and deletion, the payments sent while its latest person record was marked deleted.

    Payments dated before the deletion date were already due, so they count as resends and are totalled separately.
    """
    is_resent = (
        normalize_date().cast("string") < substring("deleted_at", 1, 10)
    ).eqNullSafe(True)
    deletion_flags = person_mirror.select(
        "hash_dc", "insert_date", "deleted_flag"
    ).union(person_delta.select("hash_dc", "insert_date", soft_delete_flag()))
    payments = payment_delta.filter("dws_act IS DISTINCT FROM 'D'").select(
        *PAYMENT_KEY, "insert_date"
    )
    candidates = prefilter_by_keys(
        payments, deletion_flags.filter("deleted_flag = 'Y'"), ["hash_dc"]
    )
    flag_history = deletion_flags.withColumn("deleted_at", col("insert_date"))
    joined = join_as_of(
        candidates,
        flag_history,
        ["hash_dc"],
        "insert_date",
        ["deleted_flag", "deleted_at"],
    )
    return (
        joined.filter("deleted_flag = 'Y'")
        .groupBy(*PAYMENT_KEY, "deleted_at")
        .agg(F.max("insert_date").alias("last_seen"))
        .groupBy("hash_dc", "deleted_at")
        .agg(
            count_if(~is_resent).alias("n_payments"),
            F.sum(when(is_resent, 0.0).otherwise(col("sm"))).alias("total_sm"),
            count_if(is_resent).alias("n_resent"),
            F.sum(when(is_resent, col("sm")).otherwise(0.0)).alias("resent_sm"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def find_ambiguous_documents(
    person_mirror: DataFrame, payment_mirror: DataFrame
) -> DataFrame:
    """Return documents that appear in multiple person rows, with their live payment totals."""
    link_counts = person_mirror.groupBy("hash_dc").agg(
        count("*").alias("n_links"),
        count_distinct("nk").alias("n_keys"),
        count("hash").alias("n_numbers"),
    )
    conflicts = link_counts.filter("n_links > 1").withColumn(
        "kind", expr("IF(n_keys > 1, 'several_keys', 'one_key')")
    )
    payment_totals = aggregate_payments_by_document(payment_mirror).drop("last_seen")
    return conflicts.join(payment_totals, "hash_dc", "left").fillna(
        0, ["n_payments", "total_sm"]
    )


def find_orphan_payments(
    payment_mirror: DataFrame, person_mirror: DataFrame
) -> DataFrame:
    """Return payment totals for documents whose person is `unknown` or `deleted`."""
    person_status = person_mirror.groupBy("hash_dc").agg(
        expr("any(deleted_flag = 'N') AS has_live_person")
    )
    return (
        aggregate_payments_by_document(payment_mirror)
        .join(person_status, "hash_dc", "left")
        .filter("has_live_person IS NOT TRUE")
        .withColumn("reason", expr("IF(has_live_person IS NULL, 'unknown', 'deleted')"))
        .select("hash_dc", "reason", "n_payments", "total_sm", "last_seen")
    )


def aggregate_monthly_payments(
    payment_mirror: DataFrame, person_mirror: DataFrame
) -> DataFrame:
    """Compute monthly and running totals per person key.

    Unmatched payments are grouped under a null key, and undated payments under a null month.
    """
    document_totals = (
        live(payment_mirror)
        .groupBy("hash_dc", parse_year_month("d").alias("month"))
        .agg(count("*").alias("n_payments"), F.sum("sm").alias("total_sm"))
    )
    person_totals = (
        document_totals.join(
            get_latest_document_keys(key_link(person_mirror)), "hash_dc", "left"
        )
        .groupBy("nk", "month")
        .agg(
            F.sum("n_payments").alias("n_payments"), F.sum("total_sm").alias("total_sm")
        )
    )
    running_window = Window.partitionBy("nk").orderBy(asc_nulls_last("month"))
    return person_totals.withColumn(
        "running_sm", when(isnotnull("month"), F.sum("total_sm").over(running_window))
    )


def get_latest_document_keys(persons: DataFrame) -> DataFrame:
    """Return each document with the key of its latest person row."""
    return persons.groupBy("hash_dc").agg(_latest_person_key())


def aggregate_payments_by_document(payment_mirror: DataFrame) -> DataFrame:
    """Compute the count, total amount and latest timestamp of live payments per document."""
    return (
        live(payment_mirror)
        .groupBy("hash_dc")
        .agg(
            count("*").alias("n_payments"),
            F.sum("sm").alias("total_sm"),
            F.max("insert_date").alias("last_seen"),
        )
    )


def _latest_person_key() -> Column:
    return latest_non_null_value("nk", descending_timestamp_key("insert_date")).alias(
        "nk"
    )
