"""Data quality audits of load output."""

from pyspark.sql import DataFrame, SparkSession

from feedmirror.operators.changes import PAYMENTS, filter_by_load_date
from feedmirror.operators.log import find_inconsistent_labels, find_mirror_drift
from feedmirror.queries.defaults import CAPTURE_RUN
from feedmirror.reports import load_audits
from feedmirror.sources.datasets import STORE_TABLES, read_table, read_tables


def mirror_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments whose mirror state differs from their latest delta log entry."""
    return find_mirror_drift(
        PAYMENTS, *read_tables(spark, data_dir, "payment_mirror", "payment_delta")
    )


def payment_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find change labels that contradict the payment's previous state and would mislead consumers of the log."""
    return find_inconsistent_labels(
        PAYMENTS, *read_tables(spark, data_dir, "payment_mirror", "payment_delta")
    )


def wrong_clock_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count future-dated mirror rows per run. Subsequent loads cannot update these rows."""
    runs, payments, persons = read_tables(
        spark, data_dir, "load_runs", "payment_mirror", "person_mirror"
    )
    return load_audits.audit_future_dated_rows(
        runs, {"payment": payments, "person": persons}
    )


def source_file_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per source file in each table, to assess the impact when a sender recalls a file."""
    return load_audits.count_rows_by_source_file(
        {name: read_table(spark, data_dir, name) for name in STORE_TABLES}
    )


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each run wrote to the two delta logs, including runs that wrote nothing."""
    return load_audits.compute_run_totals(
        *read_tables(spark, data_dir, "load_runs", "payment_delta", "person_delta")
    )


def staging_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the payment and person branches staged the same records for each source file."""
    return load_audits.reconcile_staging(
        *read_tables(spark, data_dir, "payment_staging", "person_staging")
    )


def sender_volume_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag unusually low or high payment volumes per sender and load, for example due to missing files."""
    return load_audits.check_sender_volumes(
        read_table(spark, data_dir, "payment_staging")
    )


def snapshot_deletion_preview(
    spark: SparkSession, data_dir: str, load_date: str = CAPTURE_RUN.load_date
) -> DataFrame:
    """Show per office what would be deleted if a staged day were applied as a full snapshot."""
    staging, mirror = read_tables(spark, data_dir, "payment_staging", "payment_mirror")
    return load_audits.count_snapshot_deletes(
        filter_by_load_date(staging, load_date), mirror
    )


def duplicate_conflict_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicates as identical or conflicting, and sum the amount dropped by deduplication."""
    return load_audits.count_duplicate_conflicts(
        read_table(spark, data_dir, "payment_staging")
    )


def near_duplicate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were resent with small changes."""
    return load_audits.find_near_duplicate_files(
        read_table(spark, data_dir, "payment_staging")
    )
