"""Test vector approximation files and top-k search against brute-force inner products."""

import numpy as np
import pytest

from feedmirror.llm.queries import nearest_vectors
from feedmirror.llm.top_k import ApproximationFile, refine_top_k, top_inner_products
from tests.llm.corpus import to_multiset, table, with_clashing_columns

SCHEMA = "vec_id long, vector array<long>"


def run_top_k_search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_clashing_columns(table(spark, rows, SCHEMA))
        for rows in (queries, candidates)
    )
    return to_multiset(top_inner_products(*input_dfs, k, **options).collect())


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in eligible
        )
        for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1):
            yield query_id, rank, vec_id, (
                -neg_score if -(2**63) <= -neg_score < 2**63 else None
            )


@pytest.mark.parametrize("block_values", [1 << 19, 100])
def test_search_matches_brute_force_with_ties_and_edge_cases(spark, block_values):
    rng = np.random.default_rng(0)
    tied = rng.integers(-2, 3, (300, 4))
    high_dim = rng.integers(-200, 200, (200, 16))
    large_magnitude = 10**9 + rng.integers(0, 3, (40, 3))
    rows = list(
        enumerate(
            [
                *tied.tolist(),
                *high_dim.tolist(),
                *large_magnitude.tolist(),
                [1, 2],
                [0, 0],
                [7],
            ],
            -7,
        )
    )
    rows += [rows[0], rows[1]]
    rows += [(903, [2**40] * 4)]
    queries = rows[::7] + rows[-6:]
    invalid_rows = [(None, [9] * 4), (900, None), (901, []), (902, [9, 9, 9, None])]
    actual = run_top_k_search(
        spark, queries + invalid_rows, rows + invalid_rows, 5, block_values=block_values
    )
    assert actual == to_multiset(brute_force(queries, rows, 5))


@pytest.mark.parametrize(("k", "block_values"), [(3, 1 << 19), (20, 8)])
def test_ranking_is_exact_at_and_beyond_int64_limits(spark, k, block_values):
    extremes = [
        [2**63 - 1, 0],
        [2**63 - 1, 1],
        [-(2**63), 0],
        [-(2**63), -1],
        [2**62, -(2**62)],
        [2**62, 2**62 + 1],
    ]
    rows = list(enumerate([*extremes, [2**31, 0], [1, 0], [1, 1], [-1, 1], [0, 0]]))
    assert run_top_k_search(
        spark, rows, rows, k, block_values=block_values
    ) == to_multiset(brute_force(rows, rows, k))


def test_large_magnitude_embeddings_work_as_queries_and_candidates(spark, tmp_path):
    embeddings = [
        [0.5, 0.25],
        [2.0**24, 0.0],
        [2.0**100, 1.0],
        [2.0**101, -1.0],
        [0.0, 0.5],
        [-(2.0**127), 2.0],
    ]
    rows = [(50 * i, embedding) for i, embedding in enumerate(embeddings)]
    table(spark, rows, "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    vectors = [
        (vec_id, [int(256 * x) for x in embedding]) for vec_id, embedding in rows
    ]
    assert to_multiset(nearest_vectors(spark, str(tmp_path)).collect()) == to_multiset(
        brute_force(vectors, vectors, 5)
    )


@pytest.mark.parametrize(
    ("queries", "candidates"), [([], [(1, [1])]), ([(1, [1])], [])]
)
def test_handles_empty_queries_or_candidates(spark, queries, candidates):
    assert not run_top_k_search(spark, queries, candidates, 5)


def test_bounds_contain_exact_scores_and_prune_most_reads():
    vectors, queries = np.split(
        (np.random.default_rng(1).standard_normal((5020, 64)) * 32).astype(np.int64),
        [5000],
    )
    lower, upper = ApproximationFile.of(vectors).bounds(queries)
    exact = queries @ vectors.T
    assert ((lower <= exact) & (exact <= upper)).all()
    _, scores, n_read = refine_top_k(queries, vectors, lower, upper, 5)
    assert (scores == -np.sort(-exact)[:, :5]).all()
    assert n_read < 0.05 * exact.size
