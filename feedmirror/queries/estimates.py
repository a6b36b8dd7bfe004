"""Approximate queries based on sketches and Bloom filters."""

from pyspark.sql import DataFrame, SparkSession

from feedmirror.queries import scratch
from feedmirror.reports import estimates
from feedmirror.sources.datasets import read_table


def approx_recipients_per_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of documents and personal numbers per office across all staged loads."""
    return estimates.estimate_recipients_per_office(
        read_table(spark, data_dir, "payment_staging")
    )


def approx_rolling_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the change log and use them to estimate daily, weekly and cumulative recipient counts."""
    sketches = estimates.build_daily_recipient_sketches(
        read_table(spark, data_dir, "payment_delta")
    )
    return estimates.estimate_rolling_recipients(
        scratch.stored(sketches, "daily-sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per load date and payment type to detect data drift."""
    return estimates.estimate_amount_quantiles(
        read_table(spark, data_dir, "payment_staging")
    )


def heavy_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among a load's documents and personal numbers, such as trustee accounts."""
    return estimates.find_frequent_identifiers(
        read_table(spark, data_dir, "payment_staging")
    )


def new_payment_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a Bloom filter of the mirror's keys and probe it to identify staged payments that are definitely new."""
    bloom_filter = estimates.build_payment_bloom_filter(
        read_table(spark, data_dir, "payment_mirror")
    )
    staging = read_table(spark, data_dir, "payment_staging")
    return estimates.probe_payment_bloom_filter(
        staging, scratch.stored(bloom_filter, "key-filter")
    )
