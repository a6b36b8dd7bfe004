import os
from pathlib import Path

import pytest
from feedmirror.operators import owners
from feedmirror.session import build_session
from feedmirror.sources.store import Store
from tests.odd_data import write_edge_case_dataset

# The tests run many tiny jobs, for which the optimising JIT compiler only adds overhead.
_FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        # Far from both UTC and the feed's time zone, to expose any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{_FAST_STARTUP_JVM_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow one retry per task, as would happen after executor loss.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("odd-data")
    write_edge_case_dataset(folder)
    return str(folder)


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    previous = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            previous.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in previous.items():
        spark.conf.set(name, value)


@pytest.fixture
def every_input_is_large(monkeypatch):
    monkeypatch.setattr(owners, "_SMALL_INPUT_BYTES", -1)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.at(spark, str(tmp_path / "payments"), str(tmp_path / "persons"))
