"""Point-in-time and history queries over the change logs."""

from pyspark.sql import DataFrame, SparkSession

from feedmirror.identity import timelines
from feedmirror.operators import log
from feedmirror.operators.changes import PAYMENTS
from feedmirror.operators.persons import PERSONS
from feedmirror.plans.maintenance import restore_mirror
from feedmirror.queries import scratch
from feedmirror.queries.defaults import (
    RESTORE_TIMESTAMP,
    RETRACTED_LOAD,
    WEEK_AFTER_RESTORE,
)
from feedmirror.schemas import PAYMENT_MIRROR, PERSON_MIRROR
from feedmirror.sources.datasets import read_person_versions, read_table, read_tables


def payment_mirror_as_of(
    spark: SparkSession, data_dir: str, moment: str = RESTORE_TIMESTAMP
) -> DataFrame:
    """Restore the payment mirror as of a timestamp into a separate table."""
    mirror, delta = read_tables(spark, data_dir, "payment_mirror", "payment_delta")
    restored = scratch.store(spark).payments.side_table(
        "mirror_restored", PAYMENT_MIRROR
    )
    restore_mirror(PAYMENTS, mirror, delta, moment, restored)
    return restored.read()


def person_mirror_as_of(
    spark: SparkSession, data_dir: str, moment: str = RESTORE_TIMESTAMP
) -> DataFrame:
    """Restore the person mirror as of a timestamp, for use with the payment mirror from the same point in time."""
    mirror, delta = read_tables(spark, data_dir, "person_mirror", "person_delta")
    restored = scratch.store(spark).persons.side_table("mirror_restored", PERSON_MIRROR)
    restore_mirror(PERSONS, mirror, delta, moment, restored)
    return restored.read()


def payment_load_retraction(
    spark: SparkSession, data_dir: str, load_date: str = RETRACTED_LOAD
) -> DataFrame:
    """Compute the payment mirror repairs needed to roll back one bad load date."""
    mirror, delta = read_tables(spark, data_dir, "payment_mirror", "payment_delta")
    return log.compute_retraction_repairs(PAYMENTS, mirror, delta, load_date)


def person_load_retraction(
    spark: SparkSession, data_dir: str, load_date: str = RETRACTED_LOAD
) -> DataFrame:
    """Compute the person mirror repairs needed to roll back one bad load date."""
    mirror, delta = read_tables(spark, data_dir, "person_mirror", "person_delta")
    return log.compute_person_retraction_repairs(mirror, delta, load_date)


def payment_net_changes(
    spark: SparkSession,
    data_dir: str,
    since: str = RESTORE_TIMESTAMP,
    until: str = WEEK_AFTER_RESTORE,
) -> DataFrame:
    """Return the net payment changes between two timestamps so a consumer can sync incrementally."""
    mirror, delta = read_tables(spark, data_dir, "payment_mirror", "payment_delta")
    return log.net_changes(PAYMENTS, mirror, delta, since, until)


def payment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the payment change log into SCD Type 2 versions with validity periods."""
    return log.version_history(PAYMENTS, read_table(spark, data_dir, "payment_delta"))


def person_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's address history with validity periods."""
    return timelines.build_address_history(read_person_versions(spark, data_dir))


def person_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field-level changes to each person's personal number, name and address."""
    return timelines.detect_field_changes(read_person_versions(spark, data_dir))
