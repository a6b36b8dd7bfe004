"""Test the corpus queries against their reference SQL, run in DuckDB."""

import duckdb
import pytest

from feedmirror.llm import queries, queries_sql
from tests.llm.corpus import to_multiset, table


def run_duckdb_query(statement, data_dir, table_name, glob_suffix=""):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{data_dir}/{table_name}.parquet{glob_suffix}"
        ).create_view(table_name)
        return to_multiset(connection.execute(statement).fetchall())


@pytest.mark.parametrize(
    ("query", "statement", "name"),
    [
        (queries.url_verdicts, queries_sql.URL_VERDICTS, "pages"),
        (queries.nearest_vectors, queries_sql.NEAREST_NEIGHBOURS, "embeddings"),
    ],
    ids=["url_verdicts", "nearest_vectors"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, statement, name):
    assert to_multiset(query(spark, sample_dir).collect()) == run_duckdb_query(
        statement, sample_dir, name
    )


def test_search_excludes_null_and_non_finite_vectors(spark, tmp_path):
    vectors = [
        [0.5, -0.001],
        [1.0, 1.0],
        [0.0, 0.0],
        None,
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(50 * i, vector) for i, vector in enumerate(vectors)]
    table(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    actual = to_multiset(queries.nearest_vectors(spark, str(tmp_path)).collect())
    assert (
        actual
        == run_duckdb_query(
            queries_sql.NEAREST_NEIGHBOURS, tmp_path, "embeddings", "/*.parquet"
        )
        and len(actual) == 6
    )
