"""Test building person mirror rows from streamed observations on the large-input code path."""

import re

from feedmirror import schemas
from feedmirror.streaming import persons
from tests.rows import TODAY, get_final_plan, person, table, values


def test_observations_are_not_shuffled_once_per_attribute(spark, every_input_is_large):
    observations = [
        person("1", "a", "old"),
        person("1", "a", None, insert_date=TODAY.stamp),
        person(None, "b", "own"),
    ]
    mirror = persons._build_mirror_rows(
        table(spark, schemas.PERSON_MIRROR, observations)
    )
    assert not re.search(r"hashpartitioning\([^)]*role#", get_final_plan(mirror))
    assert values(mirror, "hash_dc", "hash", "ad") == [
        ("a", "1", "old"),
        ("b", None, "own"),
    ]
