"""Test that a task writing a partitioned table does not buffer all of its rows."""

import time

import pyarrow as pa
import pytest

from feedmirror.sources.tables import FileTable


@pytest.mark.parametrize("write", [FileTable.append, FileTable.replace_all])
def test_opens_output_files_before_input_is_exhausted(spark, tmp_path, write):
    def yield_batches_then_wait_for_file(_batches):
        for _ in range(10):
            yield pa.record_batch({"n": range(20_000), "date": ["a", "b"] * 10_000})
        deadline = time.monotonic() + 30
        while not any(tmp_path.rglob("*.orc")):
            if time.monotonic() > deadline:
                raise TimeoutError("the rows are held back")
            time.sleep(0.1)

    df = spark.range(1, numPartitions=1).mapInArrow(
        yield_batches_then_wait_for_file, "n long, date string"
    )
    target_table = FileTable(spark, str(tmp_path / "table"), df.schema, ("date",))
    original_conf = spark.conf.getAll
    write(target_table, df)
    assert dict(target_table.read().groupBy("date").count().collect()) == {
        "a": 100_000,
        "b": 100_000,
    }
    assert spark.conf.getAll == original_conf
