"""Data quality reports on raw records. They expose names, counts and lengths, but never field values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    count,
    isnull,
    lit,
    octet_length,
    struct,
    when,
)

from feedmirror.functions.file_names import sender
from feedmirror.operators.records import (
    REQUIRED_FIELDS,
    flatten_records,
    parsed_numbers,
)
from feedmirror.schemas import RECORD_FIELDS

# The smallest column width, in bytes, that the relational person tables declare for each field.
FIELD_WIDTHS = {"gn": 20, "nm_f": 100, "nm_i": 100, "nm_o": 100, "dc": 200, "ad": 500}


def find_field_errors(records: DataFrame) -> DataFrame:
    """Return one row per field that fails validation as `missing`, `not_a_number` or `too_long`."""
    numeric_cols = parsed_numbers()

    def check_field(name: str) -> Column:
        error = when(isnull(name), "missing" if name in REQUIRED_FIELDS else None)
        if name in numeric_cols:
            error = error.when(numeric_cols[name].isNull(), "not_a_number")
        else:
            error = error.when(octet_length(name) > FIELD_WIDTHS[name], "too_long")
        return struct(error.alias("fault"), octet_length(name).alias("n_bytes")).alias(
            name
        )

    checks = flatten_records(records).select(
        "file_name", "record_no", *map(check_field, [*numeric_cols, *FIELD_WIDTHS])
    )
    return (
        checks.unpivot(["file_name", "record_no"], None, "field", "check")
        .select("file_name", "record_no", "field", "check.*")
        .filter("fault IS NOT NULL")
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile each field per sender: counts of null, empty, padded and distinct values, and the maximum byte length."""
    fields = flatten_records(records).select(sender().alias("sender"), *RECORD_FIELDS)
    value_counts = (
        fields.unpivot("sender", None, "field", "value")
        .groupBy("sender", "field", "value")
        .count()
    )
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return value_counts.groupBy("sender", "field").agg(
        F.sum("count").alias("n_rows"),
        count_rows_where(value.isNull()).alias("n_null"),
        count_rows_where(value == "").alias("n_empty"),
        count_rows_where(value != btrim(value, lit(" \t\r\n"))).alias("n_padded"),
        count(value).alias("n_distinct"),
        F.max(octet_length(value)).alias("max_bytes"),
    )
