"""Test that the salt does not leak into logs or error messages. The secret here is a dummy value."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from feedmirror.queries.privacy import pseudonymize_records

SECRET = "made-up-secret"


def assert_salt_redacted(text: str) -> None:
    assert "sha2" in text
    assert SECRET not in text and SECRET.encode().hex() not in text.lower()


def test_analysis_exception_does_not_leak_salt(spark, sample_dir):
    with pytest.raises(AnalysisException) as exc_info:
        pseudonymize_records(spark, sample_dir, SECRET).select("no such column")
    assert_salt_redacted(str(exc_info.value))
