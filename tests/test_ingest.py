import hashlib

import pytest
from feedmirror.sources.drop_folder import land_files, read_files
from tests.rows import table, values

DUE_FILE_NAME = "SZN_001_210216_1.xml"


def test_landed_files_round_trip_with_original_names(spark, tmp_path):
    files = [
        ("a (1)+%20.xml", b"1"),
        ("empty +%20я.xml", b""),
        ("x/../../y:%2F.xml", b"2"),
        ("я*[.gz", b"3"),
    ]
    land_files(
        table(spark, "file_name string, content binary", files), str(tmp_path / "drop")
    )
    assert (
        values(read_files(spark, str(tmp_path / "drop")), "file_name", "content")
        == files
    )
    assert [path.name for path in tmp_path.iterdir()] == ["drop"]
