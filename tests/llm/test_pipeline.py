"""Test the pipeline end to end on known cases. The insult and the credential are synthetic test data."""

import corpus_pipeline
from feedmirror.session import materialize
from tests.llm.corpus import (
    to_multiset,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_dataset(spark, data_dir, rows):
    full_rows = [
        (doc_id, text, text and "en", "web", None if text is None else len(text))
        for doc_id, text in rows
    ]
    with_clashing_columns(table(spark, full_rows, SCHEMA)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    table(spark, [(100, 1), (1, 0)], "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


def test_each_stage_transforms_documents_and_preserves_schema(spark, tmp_path):
    clean = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(60)]
    toxic = (100, "You are an idiot.")
    duplicates = [(101, clean[0][1]), (102, replace_random_words(clean[1][1], 0, 1))]
    rows = [
        *clean,
        toxic,
        *duplicates,
        (103, "the password = made-up here"),
        *make_edge_case_documents(),
    ]
    data_dir = write_dataset(spark, tmp_path, rows)
    results = []
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
    non_toxic, deduplicated, redacted, mixed = (
        to_multiset((row.doc_id, row.text) for row in output) for output in results[:-1]
    )

    assert to_multiset(rows) - non_toxic == to_multiset([toxic])
    edge_case_duplicates = [make_edge_case_documents()[i] for i in (1, 2, 7, 9, 10)]
    assert non_toxic - deduplicated == to_multiset(duplicates + edge_case_duplicates)
    assert (
        redacted - deduplicated == to_multiset([(103, "the [SECRET] here")])
        and redacted.total() == deduplicated.total()
    )
    assert all(
        row.n_chars == len(row.text) and row.findings == "clash"
        for row in results[2]
        if row.text
    )
    assert mixed < redacted and 20 < mixed.total() < 45
    assert to_multiset(
        [row.doc_id] for row in results[-1] if row.piece == 0
    ) == to_multiset([doc_id] for doc_id, _ in mixed)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_dataset(spark, tmp_path, [])).isEmpty()
