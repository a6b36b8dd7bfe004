"""Jobs for the record archive. Unlike a load, they quarantine invalid input instead of failing."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedmirror.functions.file_names import is_xml
from feedmirror.operators.records import (
    cast_fields,
    failing_fields,
    flatten_records,
    is_valid_record,
)
from feedmirror.session import cached, run_in_parallel, small_arrow_batches
from feedmirror.sources.tables import FileTable
from feedmirror.sources.xml_records import only_records, read_xml_records


def archive_files(files: DataFrame, records: FileTable, malformed: FileTable) -> None:
    """Archive the records of all XML files as text, and record the names of malformed files."""
    xml_files = files.filter(is_xml()).select("file_name", "content")
    with small_arrow_batches(files.sparkSession), cached(
        read_xml_records(xml_files)
    ) as parsed:
        records.append(only_records(parsed))
        malformed.append(
            parsed.filter("NOT well_formed").withColumn("reason", lit("malformed_file"))
        )


def type_records(raw: DataFrame, valid: FileTable, quarantine: FileTable) -> None:
    """Write valid records with numeric fields cast, and quarantine the rest as is with their `failing_fields`."""
    records = flatten_records(raw)
    writes = [
        partial(valid.append, cast_fields(records.filter(is_valid_record()))),
        partial(
            quarantine.append,
            records.filter(~is_valid_record()).withColumn(
                "failing_fields", failing_fields()
            ),
        ),
    ]
    run_in_parallel(raw.sparkSession, writes)
