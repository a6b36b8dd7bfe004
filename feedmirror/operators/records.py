"""Transform raw feed records into staged rows: flatten, validate, cast and pseudonymize."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    when,
)

from feedmirror.functions import file_names
from feedmirror.functions.numbers import finite_number, whole_number
from feedmirror.functions.pseudonyms import Salt, normalize_personal_number

REQUIRED_FIELDS = ("po", "dc", "sm", "pm")

# Constant written to the `snapshot` column of every staged row.
SNAPSHOT_CODE = 2


def flatten_records(records: DataFrame) -> DataFrame:
    """Flatten the name struct `nm` into `nm_f`, `nm_i` and `nm_o`."""
    return records.withColumns(
        {f"nm_{part}": col(f"nm.{part}") for part in ("f", "i", "o")}
    ).drop("nm")


def parsed_numbers() -> dict[str, Column]:
    """Return expressions that parse a raw record's numeric fields. Missing or unparseable values become null."""
    return {
        "po": whole_number("po"),
        "sm": finite_number("sm"),
        "pm": whole_number("pm"),
    }


def cast_fields(records: DataFrame) -> DataFrame:
    return records.withColumns(parsed_numbers())


def first_failing_field() -> Column:
    """Return the name of the first null required field in a typed record, or null if the record is valid."""
    return coalesce(*(when(isnull(name), name) for name in REQUIRED_FIELDS))


def is_valid_record() -> Column:
    """Check that a raw record has a document and that all three numeric fields can be parsed."""
    return coalesce(*_raw_field_failures()).isNull()


def failing_fields() -> Column:
    """Return the names of all fields in a raw record that fail validation."""
    return array_compact(array(*_raw_field_failures()))


def _raw_field_failures() -> list[Column]:
    numeric_fields = parsed_numbers()
    return [
        when(isnull(numeric_fields.get(name, name)), name) for name in REQUIRED_FIELDS
    ]


def with_fault(parsed: DataFrame) -> DataFrame:
    """Cast parsed rows and add `fault`, the reason a row invalidates its file. It never includes field values."""
    error_message = concat(lit("invalid_record: "), first_failing_field())
    fault = when(~col("well_formed"), "malformed_file").when(
        isnotnull("record_no"), error_message
    )
    return cast_fields(parsed).withColumn("fault", fault)


def pseudonymize(records: DataFrame, salt: Salt) -> DataFrame:
    """Add the salted hashes `hash` and `hash_dc`. If the personal number is missing, `gn` and `hash` are null."""
    personal_number = normalize_personal_number()
    return records.withColumns(
        {
            "gn": personal_number,
            "hash": salt.hash(personal_number),
            "hash_dc": salt.hash(col("dc")),
        }
    )


def prepare_records_for_release(records: DataFrame, salt: Salt) -> DataFrame:
    """Pseudonymize archived records for release. Columns are allowlisted so that new fields cannot leak."""
    return pseudonymize(records, salt).select(
        "file_name", "record_no", "vd", "po", "sm", "pm", "d", "hash", "hash_dc"
    )


def add_lineage(records: DataFrame, load_date: Column, system_id: str) -> DataFrame:
    """Add lineage columns recording each row's source and load date."""
    return records.withColumns(
        {
            "table_name": file_names.source_label(),
            "creation_date": file_names.file_date().cast("string"),
            "date": load_date,
            "system_id": lit(system_id),
            "snapshot": lit(SNAPSHOT_CODE),
            "deleted_flag": lit(False),
        }
    )
