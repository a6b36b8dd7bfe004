"""Payment-to-person linkage and entity resolution queries."""

from pyspark.sql import DataFrame, SparkSession

from feedmirror.identity import clusters, key_links
from feedmirror.identity.lookalikes import find_probable_duplicates
from feedmirror.queries import scratch
from feedmirror.sources.datasets import read_person_versions, read_table, read_tables


def payments_with_person_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the person key to each active payment, joining on document with a fallback to personal number."""
    return key_links.attach_person_key(
        *read_tables(spark, data_dir, "payment_mirror", "person_mirror")
    )


def payment_person_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the person key to each logged payment using an as-of join on its document."""
    change_log = read_table(spark, data_dir, "payment_delta")
    return key_links.attach_person_key_as_of(
        change_log, read_person_versions(spark, data_dir)
    )


def payments_after_deletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments sent after their person record was deleted, which may need to be recovered."""
    tables = read_tables(
        spark, data_dir, "payment_delta", "person_mirror", "person_delta"
    )
    return key_links.find_payments_after_deletion(*tables)


def key_link_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents with an ambiguous person key mapping and the payments that would fan out in a plain join."""
    return key_links.find_ambiguous_documents(
        *read_tables(spark, data_dir, "person_mirror", "payment_mirror")
    )


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active payments whose document matches no active person."""
    return key_links.find_orphan_payments(
        *read_tables(spark, data_dir, "payment_mirror", "person_mirror")
    )


def person_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and running totals per person key, without personal data."""
    return key_links.aggregate_monthly_payments(
        *read_tables(spark, data_dir, "payment_mirror", "person_mirror")
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that are transitively linked to one person by shared personal numbers."""
    return clusters.build_document_clusters(read_person_versions(spark, data_dir))


def surrogate_key_succession(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each surrogate key to its final successor."""
    return clusters.build_key_lineage(read_person_versions(spark, data_dir))


def lasting_key_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map documents, including superseded ones, to their holder's current key, with one row per document."""
    return clusters.map_documents_to_current_keys(read_person_versions(spark, data_dir))


def golden_person_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one golden record per resolved person to the person store and return the table."""
    table = scratch.store(spark).persons.side_table(
        "golden_records", clusters.GOLDEN_RECORD_SCHEMA
    )
    table.replace(clusters.golden_records(read_person_versions(spark, data_dir)))
    return table.read()


def resolved_person_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active payments per resolved person across all their documents and personal numbers."""
    mirror = read_table(spark, data_dir, "payment_mirror")
    return clusters.aggregate_payments_by_cluster(
        mirror, read_person_versions(spark, data_dir)
    )


def similar_person_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate persons with the same address and given name and a fuzzy surname match."""
    return find_probable_duplicates(read_table(spark, data_dir, "person_mirror"))
