"""End-to-end tests for the CLI commands. All salts are dummy values."""

import pytest

from feedmirror import cli, schemas
from feedmirror.plans.erasure import ErasureIncomplete, erase_deleted_persons
from feedmirror.queries import scratch
from feedmirror.sources.store import BY_BATCH, Store
from tests.rows import person, table, values


@pytest.fixture(autouse=True)
def salt(monkeypatch):
    monkeypatch.setenv(cli.SALT_VARIABLE, "test-salt")


def location_args(store: Store) -> list[str]:
    return ["--payments", store.payments.root, "--persons", store.persons.root]


@pytest.fixture
def streamed(spark, store) -> Store:
    """Return a store with one active and one deleted person, loaded in two batches on the same day."""
    streaming_store = Store.at(
        spark, store.payments.root, store.persons.root, partition_by=BY_BATCH
    )
    rows = [person("1", "kept"), person("2", "gone")]
    for batch_id, row in enumerate(rows):
        streaming_store.persons.staging.replace_partition(
            table(spark, schemas.PERSON_STAGING, [row]), f"0{batch_id}"
        )
        streaming_store.persons.delta.replace_partition(
            table(spark, schemas.PERSON_DELTA, [row]), f"0{batch_id}"
        )
    for target_table in (
        streaming_store.persons.mirror,
        streaming_store.persons.sightings,
    ):
        target_table.replace(
            table(
                spark, schemas.PERSON_MIRROR, [rows[0], rows[1] | {"deleted_flag": "Y"}]
            ),
            "01",
        )
    return streaming_store


def test_erase_detects_streaming_store(streamed):
    assert cli.main(["erase", *location_args(streamed), "--request=1"]) == 0
    for layer in ("staging", "delta", "mirror", "sightings"):
        assert values(getattr(streamed.persons, layer).read(), "dc") == [("kept",)]


def test_incomplete_erasure_raises(store, streamed, tmp_path):
    with pytest.raises(ErasureIncomplete):
        erase_deleted_persons(store, str(tmp_path / "journal"))


def test_query_accepts_run_parameters_and_column_lists(spark, sample_dir, tmp_path):
    def run_query(name: str, *settings: str):
        cli.main(
            [
                "query",
                name,
                f"--data={sample_dir}",
                f"--output={tmp_path / name}",
                "--set",
                *settings,
            ]
        )
        return spark.read.parquet(str(tmp_path / name))

    delta = run_query("payment_delta_capture", "load_date=2021-05-22", "job_id=by hand")
    assert set(values(delta, "date", "dws_job", "insert_date")) == {
        ("2021-05-22", "by hand", "2021-05-22 03:00:00")
    }
    changes = run_query(
        "keyed_table_change_capture",
        "key=user_id,event_type",
        "tracked=value",
        "carried=",
    )
    assert changes.columns == [
        "user_id",
        "event_type",
        "date",
        "dws_act",
        "value",
        "n_rows",
    ]
    with pytest.raises(SystemExit, match="no parameter colour"):
        run_query("payment_gaps", "colour=red")
