"""Test the change log label audit on the large-input code path."""

import re

from feedmirror.queries import audits, audits_sql
from tests.duck import assert_matches_sql
from tests.rows import get_final_plan


def test_label_audit_limits_shuffles_and_matches_sql(
    spark, odd_dir, every_input_is_large
):
    problems = audits.payment_label_audit(spark, odd_dir)
    assert len(re.findall(r"Exchange hashpartitioning", get_final_plan(problems))) <= 3
    assert_matches_sql(problems.toArrow(), odd_dir, audits_sql.PAYMENT_LABEL_AUDIT)
