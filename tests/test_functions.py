import hashlib
import uuid
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col

from feedmirror.functions import file_names
from feedmirror.functions.aggregates import descending_timestamp_key
from feedmirror.functions.dates import local_stamp, parse_year_month
from feedmirror.functions.pseudonyms import Salt, normalize_personal_number
from feedmirror.functions.spelling import normalize_date, normalize_kind
from feedmirror.functions.text import fingerprint, name_based_uuid, normalize_text
from tests.rows import table, values


def assert_maps(spark, expression, cases: dict, input_type: str = "string") -> None:
    inputs = table(spark, f"x {input_type}", [(value,) for value in cases])
    assert [row[0] for row in inputs.select(expression).collect()] == list(
        cases.values()
    )


def test_file_date_requires_valid_date_in_third_token(spark):
    valid_cases = {
        "SZN_1_210531_1.xml": date(2021, 5, 31),
        "__690101": date(2069, 1, 1),
    }
    invalid_cases = dict.fromkeys(
        [
            "SZN_1_210531.xml",
            "SZN_1.xml",
            "",
            "SZN_1_210229_1.xml",
            "SZN_1_2105311_1.xml",
        ]
    )
    assert_maps(spark, file_names.file_date("x"), valid_cases | invalid_cases)


def test_source_label_replaces_every_xml_extension(spark):
    assert_maps(
        spark,
        file_names.source_label("x"),
        {"a.xml.xml": "a_raw_raw", "a.XML": "a.XML", "axml": "axml"},
    )


def test_local_stamp_ignores_session_timezone_and_its_dst_transitions(spark):
    cases = {
        datetime(2021, 5, 31, 21, 0, 0, 999_999, UTC): "2021-06-01 00:00:00",
        datetime(2021, 3, 13, 23, 30, tzinfo=UTC): "2021-03-14 02:30:00",
        datetime(2012, 1, 1, tzinfo=UTC): "2012-01-01 04:00:00",
    }
    assert_maps(spark, local_stamp("x"), cases, "timestamp")


def test_parse_year_month_accepts_only_strict_iso_dates(spark):
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "2021-02-30",
            " 2021-02-01",
            "2021-02-01\n",
            "2021-2-1",
            "01.02.2021",
        ]
    )
    assert_maps(spark, parse_year_month("x"), {"2020-02-29": "2020-02"} | invalid_cases)


def test_normalizes_payment_kinds_and_dates(spark):
    assert_maps(spark, normalize_kind("x"), {" a1": "A1", "а1": "A1", " ": None})
    assert_maps(
        spark,
        normalize_date("x"),
        {"01.02.2021 ": date(2021, 2, 1), "30.02.2021": None},
    )


def test_normalize_text(spark):
    assert_maps(
        spark,
        normalize_text("x"),
        {"\tУл.  ТЕСТ\r\n": "ул. тест", " \n": None, "a b": "a b"},
    )


def test_descending_timestamp_key_reverses_sort_order_of_arbitrary_strings(spark):
    texts = ["", "a", "a\x00", "ab", "b", "я", "￭", "\U0001d54b"]
    ordered = table(spark, "x string", [(text,) for text in texts]).orderBy(
        descending_timestamp_key("x")
    )
    assert [row.x for row in ordered.collect()] == texts[::-1]


def test_hashes_distinguish_null_positions(spark):
    df = table(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    fingerprints, keys = zip(
        *values(df.select(fingerprint("a", "b"), name_based_uuid("a", "b")))
    )
    assert len(set(fingerprints)) == len(set(keys)) == 4
    assert {uuid.UUID(key).version for key in keys} == {3}


def test_pseudonyms_are_salted_hashes_of_raw_numbers(spark):
    expected_hashes = {
        text: hashlib.sha512(f"соль{text}".encode()).hexdigest()
        for text in ("007", " 007", "none", "Ж")
    }
    assert_maps(
        spark,
        Salt(spark, "соль").hash(normalize_personal_number("x")),
        expected_hashes | dict.fromkeys([None, "", "None"]),
    )


def test_salt_is_not_exposed_in_query_plans_or_config(spark, capsys):
    # Dummy secret for testing.
    salt = Salt(spark, "hunter2")
    spark.range(3).select(salt.hash(col("id").cast("string")).alias("hash")).explain(
        extended=True
    )
    output = capsys.readouterr().out + repr(salt) + repr(spark.conf.getAll)
    assert "sha2" in output
    assert "hunter2" not in output
    assert b"hunter2".hex() not in output.lower()


def test_empty_salt_is_rejected(spark):
    with pytest.raises(ValueError, match="empty"):
        Salt(spark, "")
