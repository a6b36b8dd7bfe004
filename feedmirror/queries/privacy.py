"""Pseudonymization, erasure and re-identification risk queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedmirror.functions.pseudonyms import Salt
from feedmirror.operators.records import prepare_records_for_release
from feedmirror.plans import erasure, rotation
from feedmirror.queries import scratch
from feedmirror.queries.defaults import NEXT_SALT, SALT
from feedmirror.reports.load_audits import check_pseudonyms
from feedmirror.reports.payments import compute_reidentification_risk
from feedmirror.schemas import PAYMENT_MIRROR, PERSONAL_DATA
from feedmirror.session import create_scratch_folder
from feedmirror.sources.datasets import STORE_TABLES, read_table, read_tables


def pseudonymize_records(
    spark: SparkSession, data_dir: str, salt: str = SALT
) -> DataFrame:
    """Return the archived records for release, with salted hashes in place of all personal data."""
    return prepare_records_for_release(
        read_table(spark, data_dir, "feed_records"), Salt(spark, salt)
    )


def pseudonym_audit(spark: SparkSession, data_dir: str, salt: str = SALT) -> DataFrame:
    """Count the stored hashes that do not match their plaintext values, per file."""
    return check_pseudonyms(
        read_table(spark, data_dir, "person_staging"), Salt(spark, salt)
    )


def pseudonym_repair(spark: SparkSession, data_dir: str, salt: str = SALT) -> DataFrame:
    """Repair incorrect hashes in both staging tables and return the updated payment staging table."""
    store = scratch.store_with_tables(
        spark, data_dir, "payment_staging", "person_staging"
    )
    rotation.repair_staged_pseudonyms(store, Salt(spark, salt))
    return store.payments.staging.read()


def salt_rotation(
    spark: SparkSession, data_dir: str, new_salt: str = NEXT_SALT
) -> DataFrame:
    """Rehash the payment mirror with a new salt, quarantining payments whose document is unknown."""
    payments = read_table(spark, data_dir, "payment_mirror")
    persons = read_tables(
        spark, data_dir, "person_mirror", "person_delta", "person_staging"
    )
    rotated = scratch.versioned_table(spark, "rotated-mirror", PAYMENT_MIRROR)
    quarantine = scratch.versioned_table(spark, "unknown-documents", PAYMENT_MIRROR)
    rotation.rotate_payments(
        payments,
        rotation.build_hash_mapping(persons, Salt(spark, new_salt)),
        rotated,
        quarantine,
    )
    return rotated.read()


def store_salt_rotation(
    spark: SparkSession, data_dir: str, new_salt: str = NEXT_SALT
) -> DataFrame:
    """Migrate both mirrors to a new store with a new salt and return their rows without plaintext personal data."""
    source = scratch.store_with_tables(
        spark,
        data_dir,
        "payment_mirror",
        "person_mirror",
        "person_delta",
        "person_staging",
    )
    target = scratch.store(spark)
    rotation.rotate_store(source, target, Salt(spark, new_salt))
    payments, persons = (
        branch.mirror.read().select(lit(branch.entity.name).alias("entity"), "*")
        for branch in target
    )
    return payments.unionByName(persons.drop(*PERSONAL_DATA), allowMissingColumns=True)


def erase_deleted_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-delete the documents of soft-deleted persons from a store and return erasure counts per table."""
    store = scratch.store_with_tables(spark, data_dir, *STORE_TABLES)
    report = erasure.erase_deleted_persons(
        store, create_scratch_folder(spark, "erasure")
    )
    return report.filter(col("table_label").isin(*STORE_TABLES))


def reidentification_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments per office that could be re-identified by office, payment type and date."""
    return compute_reidentification_risk(read_table(spark, data_dir, "payment_mirror"))
