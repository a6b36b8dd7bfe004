"""Reports on the current payments."""

from pyspark.sql import DataFrame, SparkSession

from feedmirror.queries.defaults import AUDIT_SEED
from feedmirror.reports import payments
from feedmirror.sources.datasets import read_table


def office_payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments, recipients and amounts by office, payment type and month, with subtotals."""
    return payments.build_office_rollup(read_table(spark, data_dir, "payment_mirror"))


def largest_payments_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each office's ten largest payments."""
    return payments.get_top_payments_per_office(
        read_table(spark, data_dir, "payment_mirror")
    )


def corrected_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments recorded with multiple amounts and report the latest amount and the superseded total."""
    return payments.find_corrections(read_table(spark, data_dir, "payment_mirror"))


def cross_document_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments recorded for one personal number under different documents."""
    return payments.find_cross_document_duplicates(
        read_table(spark, data_dir, "payment_mirror")
    )


def respelled_double_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments whose keys differ only in date format or payment type spelling."""
    return payments.find_format_variant_duplicates(
        read_table(spark, data_dir, "payment_mirror")
    )


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing months in recurring payments."""
    return payments.find_payment_gaps(read_table(spark, data_dir, "payment_mirror"))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier amounts relative to the median for each recipient and payment type."""
    return payments.find_outliers(read_table(spark, data_dir, "payment_mirror"))


def payment_audit_sample(
    spark: SparkSession, data_dir: str, seed: str = AUDIT_SEED
) -> DataFrame:
    """Draw a weighted sample of payments, stratified by office, that an auditor can reproduce independently."""
    return payments.draw_audit_sample(
        read_table(spark, data_dir, "payment_mirror"), seed
    )
