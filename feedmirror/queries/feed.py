"""Queries over delivered feed files and their raw records."""

from pyspark.sql import DataFrame, SparkSession

from feedmirror import schemas
from feedmirror.plans.archive import archive_files, type_records
from feedmirror.queries import scratch
from feedmirror.queries.defaults import DAILY_RUN, FIRST_FILE_LOAD
from feedmirror.reports import deliveries, record_quality
from feedmirror.sources.datasets import read_table


def file_manifest(
    spark: SparkSession, data_dir: str, load_date: str = DAILY_RUN.load_date
) -> DataFrame:
    """Determine the daily run's action for each delivered file from its file name."""
    return deliveries.build_manifest(
        read_table(spark, data_dir, "feed_files"), load_date
    )


def file_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each file's checksum and flag redeliveries under a different name."""
    return deliveries.flag_redeliveries(read_table(spark, data_dir, "feed_files"))


def feed_batch_gate(
    spark: SparkSession,
    data_dir: str,
    first_load: str = FIRST_FILE_LOAD,
    last_load: str = DAILY_RUN.load_date,
) -> DataFrame:
    """Validate each load date's batch of files and report the reason for any failure."""
    return deliveries.validate_batches(
        read_table(spark, data_dir, "feed_files"), first_load, last_load
    )


def business_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's local arrival time and date tokens, flagging files that arrived too late to load."""
    return deliveries.flag_late_deliveries(read_table(spark, data_dir, "feed_files"))


def missing_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing delivery dates for each known sender."""
    return deliveries.find_missing_days(read_table(spark, data_dir, "feed_files"))


def read_feed_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all XML files into one table of untyped records, quarantining malformed files."""
    records = scratch.file_table(spark, "records", schemas.TEXT_RECORDS)
    malformed = scratch.file_table(spark, "malformed-files", schemas.QUARANTINED_FILES)
    archive_files(read_table(spark, data_dir, "feed_files"), records, malformed)
    return records.read()


def typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the archived records and cast their fields, quarantining invalid records."""
    valid = scratch.file_table(spark, "valid-records", schemas.TYPED_RECORDS)
    quarantine = scratch.file_table(
        spark, "invalid-records", schemas.QUARANTINED_RECORDS
    )
    type_records(read_table(spark, data_dir, "feed_records"), valid, quarantine)
    return valid.read()


def record_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List fields that would fail a load or exceed a person table's column width, omitting their values."""
    return record_quality.find_field_errors(read_table(spark, data_dir, "feed_records"))


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field per sender to identify sources of missing, padded or oversized values."""
    return record_quality.profile_fields(read_table(spark, data_dir, "feed_records"))
