"""Test database tables using Spark's bundled Derby engine, embedded in the test JVM."""

import pytest

from feedmirror import schemas
from feedmirror.operators.persons import PERSONS
from feedmirror.queries import changes, scratch
from feedmirror.queries.defaults import CAPTURE_RUN
from feedmirror.sources.datasets import read_tables
from tests.rows import failing, person, table, values


@pytest.fixture
def database(spark):
    with scratch.person_database(spark, None) as person_db:
        person_db.create()
        yield person_db


def staged(spark, *rows):
    return table(spark, schemas.PERSON_STAGING, list(rows))


def test_edge_case_strings_and_duplicates_round_trip(spark, database):
    texts = [None, "", " padded ", "007", "Те́ст \U0001d54b\t\n'", "ж" * 40_000, ""]
    documents = ["", "0", "4000", "8000 ", "ffff", "я", "0"]
    df = staged(
        spark,
        *(person(text, document, text) for text, document in zip(texts, documents)),
    )
    database.staging.append(df)
    assert values(database.staging.read()) == values(df)


def test_replace_day_overwrites_only_target_date(spark, database):
    database.staging.append(
        staged(spark, person("1", "a", date="day 1"), person("2", "b", date="day 2"))
    )
    database.staging.replace_day(staged(spark, person("3", "c", date="day 2")), "day 2")
    assert values(database.staging.read(), "hash_dc") == [("a",), ("c",)]


def test_reload_is_atomic_and_preserves_table_definition(spark, database):
    def make_mirror(document: str):
        return table(spark, schemas.PERSON_MIRROR, [person("1", document)])

    database.database.transact(
        f"""ALTER TABLE {database.mirror.name} ADD CHECK ("hash_dc" <> 'forbidden')"""
    )
    database.mirror.reload(make_mirror("old"))
    with pytest.raises(Exception, match="simulated failure"):
        database.mirror.reload(failing(make_mirror("never computed")))
    with pytest.raises(Exception, match="check constraint"):
        database.mirror.reload(make_mirror("forbidden"))
    assert values(database.key_link.read(), "hash_dc") == [("old",)]
    database.mirror.reload(make_mirror("new"))
    assert values(database.key_link.read(), "hash_dc") == [("new",)]


def test_database_capture_matches_file_based_capture(spark, database, odd_dir):
    staging, mirror = read_tables(spark, odd_dir, "person_staging", "person_mirror")
    database.staging.append(staging)
    database.mirror.reload(mirror)
    for _ in range(2):
        database.capture_day(CAPTURE_RUN)
    delta = changes.person_delta_capture(spark, odd_dir)
    assert values(database.delta.read()) == values(delta) != []
    assert values(database.duplicates.read().drop("date")) == values(
        changes.person_duplicates_log(spark, odd_dir)
    )
    assert values(database.mirror.read()) == values(PERSONS.merge(mirror, delta))


def test_create_is_idempotent_and_indexes_load_date(spark, database):
    database.staging.append(staged(spark, person("1", "a")))
    database.create()
    assert database.staging.read().count() == 1
    database.create(afresh=True)
    assert database.staging.read().isEmpty() and database.key_link.read().isEmpty()
    for indexed_table in (database.staging, database.delta, database.duplicates):
        database.database.transact(f"DROP INDEX {indexed_table.name}_date")
