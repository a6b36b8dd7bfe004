"""Test change alerts on the large-input code path."""

import re

from feedmirror.operators.changes import KeyedEntity
from feedmirror.queries import streams, streams_sql
from tests.duck import assert_matches_sql
from tests.rows import get_final_plan


def test_batches_are_shuffled_by_document_and_alerts_match_sql(
    spark, odd_dir, every_input_is_large, monkeypatch
):
    plans, original_match = [], KeyedEntity.match

    def match_spy(entity, staged, mirror):
        plans.append(get_final_plan(staged))
        return original_match(entity, staged, mirror)

    monkeypatch.setattr(KeyedEntity, "match", match_spy)
    alerts = streams.stream_change_alerts(spark, odd_dir)
    assert_matches_sql(alerts.toArrow(), odd_dir, streams_sql.STREAM_CHANGE_ALERTS)
    assert any(
        re.search(r"hashpartitioning\(hash_dc#\d+, \d+\)", plan) for plan in plans
    )
