"""Explicit schemas for all tables. Schemas are never inferred, and columns are always resolved by name.

A feed record has these fields:

    vd  kind of payment     gn                personal number
    po  paying office       nm_f, nm_i, nm_o  surname, given name, patronymic
    sm  amount              dc                identity document
    pm  month               ad                address
    d   payment date, stored as received

Loading adds `hash` and `hash_dc` (pseudonyms of `gn` and `dc`), `table_name` and `hash_table` (label and
checksum of the source file), `date` (load date), `dws_job` (run ID), `insert_date` (run timestamp), `dws_act`
(I, U, D, or null for unchanged) and `nk` (a person's surrogate key). Dates and timestamps are ISO strings in
local time, so they can be sorted lexicographically.
"""

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAYMENT_KEY = ("hash_dc", "d", "vd", "sm")
PAYMENT_FIELDS = (
    "vd",
    "po",
    "sm",
    "pm",
    "d",
    "hash",
    "table_name",
    "hash_table",
    "hash_dc",
)
PERSONAL_DATA = ("gn", "nm_f", "nm_i", "nm_o", "dc", "ad")
PERSON_FIELDS = (*PERSONAL_DATA, "hash", "table_name", "hash_table", "hash_dc")
RECORD_FIELDS = ("vd", "po", "gn", "nm_f", "nm_i", "nm_o", "dc", "sm", "ad", "pm", "d")


def build_schema(names: Iterable[str], **type_overrides: DataType) -> StructType:
    """Build a schema of nullable columns, typed as strings unless listed in `type_overrides`."""
    return StructType(
        [StructField(name, type_overrides.get(name, StringType())) for name in names]
    )


def with_string_columns(schema: StructType, names: Iterable[str]) -> StructType:
    """Return `schema` with a string column appended for each of `names` not already present."""
    return StructType(
        [*schema, *build_schema(name for name in names if name not in schema.names)]
    )


_NUMERIC_TYPES = {"po": IntegerType(), "sm": DoubleType(), "pm": IntegerType()}
_STAGING_TYPES = {"snapshot": IntegerType(), "deleted_flag": BooleanType()}

PAYMENT_STAGING = build_schema(
    ["vd", "po", "sm", "pm", "d", "hash", "hash_dc", "table_name", "hash_table"]
    + ["snapshot", "creation_date", "deleted_flag", "system_id", "date"],
    **_NUMERIC_TYPES,
    **_STAGING_TYPES,
)
PAYMENT_DELTA = build_schema(
    ["dws_job", "dws_act", "insert_date", *PAYMENT_FIELDS, "date"], **_NUMERIC_TYPES
)
PAYMENT_DUPLICATES = build_schema(
    ["dws_job", "dws_act", "insert_date", *PAYMENT_FIELDS], **_NUMERIC_TYPES
)
PAYMENT_MIRROR = build_schema(
    ["dws_job", "deleted_flag", "insert_date", *PAYMENT_FIELDS], **_NUMERIC_TYPES
)

PERSON_STAGING = build_schema(
    [*PERSON_FIELDS, "snapshot", "creation_date", "deleted_flag", "date", "system_id"],
    **_STAGING_TYPES,
)
PERSON_DELTA = build_schema(
    [
        "nk",
        "dws_job",
        "dws_act",
        "dws_uniact",
        "insert_date",
        "deleted_flag",
        "default_flag",
    ]
    + [*PERSON_FIELDS, "date"]
)
PERSON_DUPLICATES = build_schema(
    [
        "dws_job",
        "insert_date",
        "effective_flag",
        "algorithm_ncode",
        "nk",
        "deleted_flag",
        "default_flag",
    ]
    + [*PERSON_FIELDS],
    effective_flag=BooleanType(),
    algorithm_ncode=IntegerType(),
)
PERSON_MIRROR = build_schema(
    ["nk", "dws_job", "deleted_flag", "default_flag", "insert_date", *PERSON_FIELDS]
)
KEY_LINK = build_schema(["nk", "hash_dc", "dws_job", "insert_date"])

FEED_FILES = build_schema(
    ["file_name", "arrived_at", "content"],
    arrived_at=TimestampType(),
    content=BinaryType(),
)
FEED_RECORDS = build_schema(
    [
        "file_name",
        "record_no",
        "arrived_at",
        "vd",
        "po",
        "gn",
        "nm",
        "dc",
        "sm",
        "ad",
        "pm",
        "d",
    ],
    record_no=IntegerType(),
    arrived_at=TimestampType(),
    nm=build_schema(["f", "i", "o"]),
)
TEXT_RECORDS = build_schema(
    ["file_name", "record_no", *RECORD_FIELDS], record_no=IntegerType()
)
TYPED_RECORDS = build_schema(
    TEXT_RECORDS.names, record_no=IntegerType(), **_NUMERIC_TYPES
)
QUARANTINED_RECORDS = StructType(
    [*TEXT_RECORDS, StructField("failing_fields", ArrayType(StringType()))]
)
QUARANTINED_FILES = build_schema(["file_name", "reason"])

_MATCH_CANDIDATE = build_schema(["nm_f", "nm_i", "nm_o", "dc", "ad"])
PERSON_PAIRS = build_schema(
    ["pair_id", "person_a", "person_b", "same_person"],
    pair_id=LongType(),
    person_a=_MATCH_CANDIDATE,
    person_b=_MATCH_CANDIDATE,
    same_person=IntegerType(),
)
LOAD_RUNS = build_schema(["dws_job", "started_at"], started_at=TimestampType())
