"""Helpers shared by all operators for reading the `text` column of a documents table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    unhex,
)

_ROW_OVERHEAD_BYTES = 16


def sanitize_text(column_name: str = "text") -> Column:
    """Convert nulls in a text column to empty strings and replace invalid UTF-8 sequences."""
    return make_valid_utf8(coalesce(column_name, lit(""))).alias("text")


def select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("long"), sanitize_text())


def estimate_text_bytes(documents: DataFrame) -> int:
    """Estimate the in-memory size of the texts, including a per-row overhead that also applies to empty texts."""
    n_rows, n_bytes = documents.agg(count("*"), F.sum(octet_length("text"))).first()
    return _ROW_OVERHEAD_BYTES * n_rows + (n_bytes or 0)


def text_digest() -> Column:
    """Return the SHA-256 digest of the sanitized text, which identifies exact duplicates."""
    return unhex(sha2(sanitize_text(), 256)).alias("digest")


def deduplicate_by_digest(
    df: DataFrame, digest_column: str, *order_by: Column
) -> DataFrame:
    """Keep one row per digest. Tasks deduplicate locally before the shuffle, which a join on the digest reuses."""
    row_number = F.row_number().over(
        Window.partitionBy(digest_column).orderBy(*order_by, digest_column)
    )
    return df.withColumn("place", row_number).filter("place = 1").drop("place")
