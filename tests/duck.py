"""DuckDB helpers for independently validating Spark results."""

import atexit
import hashlib
import math
from functools import cache
from pathlib import Path
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import duckdb
import pyarrow as pa

from feedmirror.schemas import RECORD_FIELDS

_XML_ROW_SCHEMA = pa.schema(
    [("file_name", pa.string()), ("well_formed", pa.bool_()), ("record_no", pa.int32())]
    + [(name, pa.string()) for name in RECORD_FIELDS]
)


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a connection with a view per dataset table, a `sha512` UDF and the `xml_rows` table."""
    connection = duckdb.connect()
    atexit.register(connection.close)
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    connection.create_function(
        "sha512", lambda text: hashlib.sha512(text.encode()).hexdigest(), [str], str
    )
    files = connection.execute("SELECT file_name, content FROM feed_files").fetchall()
    rows = [
        {"file_name": name, **row}
        for name, content in files
        for row in _parse_feed_file(content)
    ]
    connection.register("xml_rows", pa.Table.from_pylist(rows, _XML_ROW_SCHEMA))
    return connection


def fetch(data_dir: str, query: str) -> list[tuple]:
    return connect(data_dir).execute(query).fetchall()


def assert_matches_sql(actual: pa.Table, data_dir: str, query: str) -> None:
    """Assert that columns, types and rows match the query result, ignoring order and with a tolerance for floats."""
    expected = connect(data_dir).sql(query).to_arrow_table()
    assert sorted(actual.column_names) == sorted(expected.column_names)
    expected = expected.select(actual.column_names)
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual.cast(expected.schema)), _sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual.column_names}\n{actual_row}\n{expected_row}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-7)
    return found == wanted


def _parse_feed_file(content: bytes) -> list[dict]:
    """Parse a feed file with a DOM parser, sharing no code with the library's reader."""
    try:
        records = _children(minidom.parseString(content).documentElement, "cl")
    except (ExpatError, LookupError):
        return [{"well_formed": False}]
    rows = [
        {
            "well_formed": True,
            "record_no": record_no,
            **{name: _get_field_text(record, name) for name in RECORD_FIELDS},
        }
        for record_no, record in enumerate(records, start=1)
    ]
    return rows or [{"well_formed": True}]


def _children(element, tag: str) -> list:
    return [child for child in element.childNodes if child.nodeName == tag]


def _get_field_text(record, field: str) -> str | None:
    matches = [record]
    for tag in field.split("_"):
        matches = [child for element in matches for child in _children(element, tag)]
    return (
        "".join(
            node.data
            for node in matches[0].childNodes
            if isinstance(node, minidom.Text)
        )
        if matches
        else None
    )
