"""Test that tasks which write their own files can be retried safely after a failure."""

import os

import pytest
from pyspark import TaskContext

from feedmirror.llm import kneser_ney, repeats
from feedmirror.llm.tasks import SharedFiles
from tests.llm.corpus import to_multiset, documents, replace_random_words, generate_text


def scores(rows):
    return kneser_ney.train(rows).score(rows)


def kept_bytes(rows):
    return repeats.remove_duplicate_substrings(rows).select("doc_id", "kept")


@pytest.mark.parametrize(
    ("module", "job"), [(kneser_ney, scores), (repeats, kept_bytes)]
)
def test_task_retry_after_file_access_failure_preserves_results(
    spark, tmp_path, monkeypatch, module, job
):
    docs_df = documents(
        spark,
        [
            (seed, replace_random_words(generate_text(1, 100), seed, 3))
            for seed in range(20)
        ],
    )
    expected = to_multiset(job(docs_df).collect())
    failure_marker_dir = str(tmp_path)

    class FlakySharedFiles(SharedFiles):
        def locate(self):
            context = TaskContext.get()
            if context.attemptNumber() == 0:
                os.makedirs(f"{failure_marker_dir}/{context.stageId()}", exist_ok=True)
                raise ConnectionError("simulated loss of an executor")
            return super().locate()

    monkeypatch.setattr(module, "SharedFiles", FlakySharedFiles)
    assert to_multiset(job(docs_df).collect()) == expected and os.listdir(
        failure_marker_dir
    )
