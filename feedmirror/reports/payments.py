"""Reports on current payments. Each takes the payment mirror and ignores its tombstones."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    format_string,
    grouping_id,
    lead,
    least,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from feedmirror.functions.aggregates import (
    descending_timestamp_key,
    latest_non_null_value,
)
from feedmirror.functions.dates import parse_year_month
from feedmirror.functions.spelling import normalize_date, normalize_kind
from feedmirror.operators.changes import live
from feedmirror.operators.groups import ascending, top_n_per_key
from feedmirror.operators.hot_keys import HotKeys
from feedmirror.operators.joins import null_safe_join
from feedmirror.operators.medians import with_group_median
from feedmirror.schemas import PAYMENT_KEY
from feedmirror.session import select_constants

# A series is all payments of one kind to one recipient.
SERIES_KEY = ("hash_dc", "vd")


def build_office_rollup(mirror: DataFrame) -> DataFrame:
    """Roll up payments, recipients and amounts by office, kind and month, from `level` 3 to the grand total at 0."""
    per_recipient = (
        live(mirror)
        .groupBy("po", "vd", parse_year_month("d").alias("month"), "hash_dc")
        .agg(count("*").alias("payments"), F.sum("sm").alias("amount"))
    )
    # Spark's rollup returns no grand total for empty input, so always add a placeholder row with zero payments.
    placeholder = select_constants(mirror.sparkSession, lit(0).alias("payments"))
    totals = (
        per_recipient.unionByName(placeholder, allowMissingColumns=True)
        .rollup("po", "vd", "month")
        .agg(
            (3 - bit_count(grouping_id())).alias("level"),
            F.sum("payments").alias("n_payments"),
            count_distinct("hash_dc").alias("n_recipients"),
            F.sum("amount").alias("total_sm"),
        )
    )
    return totals.filter("n_payments > 0 OR level = 0").select(
        "level", "po", "vd", "month", "n_payments", "n_recipients", "total_sm"
    )


def get_top_payments_per_office(mirror: DataFrame, n: int = 10) -> DataFrame:
    order_by = [desc("sm"), *ascending("hash_dc", "d", "vd")]
    return top_n_per_key(live(mirror), ["po"], order_by, n).select(
        "po", "place", *PAYMENT_KEY
    )


def find_corrections(mirror: DataFrame) -> DataFrame:
    """Find payments stored with multiple amounts. The amount is part of the key, so a correction adds a row."""
    group_keys = ["hash_dc", "d", "vd"]
    payments = live(mirror).filter("d IS NOT NULL AND vd IS NOT NULL")
    corrected = (
        payments.groupBy(*group_keys)
        .agg(
            count("*").alias("n_amounts"),
            F.max(struct("insert_date", "sm")).alias("latest"),
        )
        .filter("n_amounts > 1")
        .selectExpr(
            *group_keys,
            "n_amounts",
            "latest.sm AS latest_sm",
            "latest.insert_date AS latest_stamp"
        )
    )
    # Sum the superseded amounts directly: subtracting a very large latest amount from the total would lose precision.
    superseded = (
        HotKeys.find(payments, group_keys)
        .join(payments, corrected)
        .filter("sm != latest_sm")
    )
    return superseded.groupBy(*corrected.columns).agg(
        F.sum("sm").alias("superseded_sm")
    )


def find_cross_document_duplicates(mirror: DataFrame) -> DataFrame:
    """Find payments duplicated across documents of the same personal number, with the overpaid amount."""
    groups = (
        live(mirror)
        .filter("hash != '' AND d != '' AND vd != ''")
        .groupBy("hash", "d", "vd", "sm")
        .agg(
            count("*").alias("n_documents"),
            latest_non_null_value(
                "hash_dc", descending_timestamp_key("insert_date")
            ).alias("current_hash_dc"),
        )
    )
    return groups.filter("n_documents > 1").withColumn(
        "excess_sm", expr("sm * (n_documents - 1)")
    )


def find_format_variant_duplicates(mirror: DataFrame) -> DataFrame:
    """Find payments stored more than once because their date or kind was formatted differently."""
    normalized = live(mirror).select(
        "hash_dc",
        normalize_date().cast("string").alias("day"),
        normalize_kind().alias("kind"),
        "sm",
        "insert_date",
    )
    groups = (
        normalized.dropna()
        .groupBy("hash_dc", "day", "kind", "sm")
        .agg(count("*").alias("n_spellings"), F.max("insert_date").alias("last_seen"))
    )
    return groups.filter("n_spellings > 1").withColumn(
        "excess_sm", expr("sm * (n_spellings - 1)")
    )


def find_payment_gaps(mirror: DataFrame) -> DataFrame:
    """Find each gap of unpaid months between two paid months of a series."""
    paid = (
        live(mirror)
        .select(*SERIES_KEY, parse_year_month("d").alias("paid_before"))
        .distinct()
        .dropna(subset="paid_before")
    )
    return (
        paid.withColumn(
            "paid_after",
            lead("paid_before").over(
                Window.partitionBy(*SERIES_KEY).orderBy("paid_before")
            ),
        )
        .withColumn(
            "n_missing", _month_number("paid_after") - _month_number("paid_before") - 1
        )
        .filter("n_missing > 0")
    )


def find_outliers(
    mirror: DataFrame, min_series_size: int = 4, tolerance: float = 0.5
) -> DataFrame:
    """Find payments that deviate from their series median by more than `tolerance` times that median."""
    return (
        with_group_median(live(mirror).select(*PAYMENT_KEY), SERIES_KEY, "sm")
        .filter(col("group_size") >= min_series_size)
        .filter(F.abs(col("sm") - col("median")) > F.abs("median") * tolerance)
        .withColumnsRenamed({"group_size": "n_series", "median": "median_sm"})
    )


def draw_audit_sample(
    mirror: DataFrame, seed: str, n_per_office: int = 20
) -> DataFrame:
    """Draw a uniform sample of payments, stratified by office, with weights that sum to the office's payment count.

    The payments with the smallest SHA-512 hash of seed and key are selected, so the sample is reproducible.
    """
    payments = live(mirror).select(*PAYMENT_KEY, "po")
    cents = F.round(col("sm") * 100)
    cents_str = coalesce(
        cents.try_cast("long").cast("string"), format_string("%.0f", cents)
    )
    key_parts = (coalesce(name, lit("")) for name in ("hash_dc", "d", "vd"))
    hashed = payments.withColumn(
        "ticket", sha2(concat_ws("|", lit(seed), *key_parts, cents_str), 512)
    )
    sampled = top_n_per_key(
        hashed, ["po"], ascending("ticket", *PAYMENT_KEY), n_per_office
    )
    office_counts = payments.groupBy("po").agg(count("*").alias("n_office"))
    weight = col("n_office") / least("n_office", lit(n_per_office))
    return null_safe_join(sampled, office_counts, ["po"]).select(
        *payments.columns, "n_office", weight.alias("weight")
    )


def compute_reidentification_risk(mirror: DataFrame, k: int = 5) -> DataFrame:
    """Measure k-anonymity per office: count payments whose (kind, date) group has fewer than `k` recipients."""
    groups = (
        live(mirror)
        .groupBy("po", "vd", "d")
        .agg(count("*").alias("rows"), count_distinct("hash_dc").alias("size"))
    )

    def count_rows_in_groups_below(min_size: int) -> Column:
        return F.sum(when(col("size") < min_size, col("rows")).otherwise(0))

    return groups.groupBy("po").agg(
        F.sum("rows").alias("n_payments"),
        count("*").alias("n_cells"),
        count_rows_in_groups_below(2).alias("n_alone"),
        count_rows_in_groups_below(k).alias("n_at_risk"),
        F.min("size").alias("min_size"),
    )


def _month_number(month_col: str) -> Column:
    return substring(month_col, 1, 4).cast("int") * 12 + substring(
        month_col, 6, 2
    ).cast("int")
