"""Salted hashes for pseudonymising personal numbers and identity documents."""

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, concat, sha2, when

# Sentinel values that senders use for a missing personal number.
MISSING_NUMBER_VALUES = ("", "None")


class Salt:
    """The secret salt used to compute all pseudonyms.

    It is passed to queries as a one-row table, never as a literal, which keeps it out of query plans and therefore
    out of event logs and error messages.
    """

    def __init__(self, spark: SparkSession, secret: str):
        if not secret:
            raise ValueError("the salt must not be empty")
        self._table = spark.createDataFrame(pa.table({"salt": [secret.encode()]}))

    def hash(self, text: Column) -> Column:
        """Return the lowercase hex SHA-512 of the salt followed by the raw UTF-8 text, or null for null input."""
        return sha2(concat(self._table.scalar(), text.cast("binary")), 512)


def normalize_personal_number(col_name: str = "gn") -> Column:
    """Replace missing-number sentinels with null, so people without a personal number do not match each other."""
    number = col(col_name)
    return when(~number.isin(*MISSING_NUMBER_VALUES), number)
