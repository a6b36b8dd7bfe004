"""Test binary quantisation and embedding deduplication against brute-force cosine similarity."""

import numpy as np
import pytest

from feedmirror.llm import embedding_dedup
from feedmirror.llm.binary_codes import Quantiser, learn_rotation, normalize_rows
from feedmirror.llm.embedding_dedup import link_embeddings
from tests.llm.corpus import (
    to_multiset,
    brute_force_connected_components,
    table,
    with_clashing_columns,
)

SCHEMA = "vec_id long, embedding array<float>, label int"


def run_link_embeddings(spark, rows, **options):
    return link_embeddings(
        with_clashing_columns(table(spark, rows, SCHEMA)), **options
    ).collect()


def rotate_vectors(directions, cosines, rng):
    noise = rng.standard_normal(directions.shape)
    orthogonal = normalize_rows(
        noise - directions * (noise * directions).sum(axis=1, keepdims=True)
    )
    return (
        cosines[:, None] * directions + np.sqrt(1 - cosines[:, None] ** 2) * orthogonal
    )


@pytest.mark.parametrize("options", [{}, {"key_bytes": 4}, {"sample_size": 200}])
def test_high_recall_and_no_false_positives_near_threshold(spark, options):
    rng = np.random.default_rng(1)
    originals = normalize_rows(rng.standard_normal((1000, 96)) + 0.4)
    vectors = np.vstack(
        [originals, 3 * rotate_vectors(originals, np.repeat([0.931, 0.929], 500), rng)]
    )
    result = run_link_embeddings(
        spark,
        [(n, vector, n % 2) for n, vector in enumerate(vectors.tolist())],
        **options
    )
    linked = [row for row in result if row.n_links]
    assert all(
        row.n_links == 1 and row.component_id == row.vec_id % 1000 < 500
        for row in linked
    )
    assert len(result) == 2000 and len(linked) / 1000 >= 0.97


@pytest.mark.parametrize("crowd", [512, 16])
def test_dense_cluster_and_chain_match_brute_force_at_any_cell_size(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(embedding_dedup, "_VECTORS_PER_CELL", crowd)
    rng = np.random.default_rng(2)
    random_vectors = rng.standard_normal((200, 64))
    angles = np.arange(12) * 0.2
    chain = np.column_stack([np.cos(angles), np.sin(angles), np.zeros((12, 62))])
    vectors = rng.permutation(
        np.vstack(
            [
                random_vectors,
                chain,
                random_vectors[0] + 0.02 * rng.standard_normal((90, 64)),
            ]
        )
    )
    cosines = normalize_rows(vectors) @ normalize_rows(vectors).T
    result = run_link_embeddings(
        spark,
        [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())],
        crowd=crowd,
    )
    expected = brute_force_connected_components(
        range(len(vectors)), lambda i, j: cosines[i, j] >= 0.93
    )
    assert to_multiset(
        (row.vec_id, row.component_id, row.n_links) for row in result
    ) == to_multiset(expected)


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    rows += [
        (200, [1.0, 2.0], None),
        (201, [1.0, 2.0], None),
        (202, [1.0, 2.0], 2),
        (203, [1.0, 2.0, 0.0], 1),
    ]
    near_duplicates = [
        (5, [1.0, 2.0], 1),
        (5, [1.0, 2.0], 1),
        (None, [1e30, 2e30], 1),
        (7, [1e-30, 2.1e-30], 1),
    ]
    expected = [
        *((row[0], 0, row[0], True) for row in rows),
        *((row[0], 3, 5, row[0] == 5) for row in near_duplicates),
    ]
    assert to_multiset(
        run_link_embeddings(spark, rows + near_duplicates)
    ) == to_multiset(expected)
    assert run_link_embeddings(spark, []) == []


def test_learned_rotation_reduces_quantisation_error_and_bits_are_balanced():
    points = np.random.default_rng(3).standard_normal((2000, 64)) * np.linspace(
        0.2, 2, 64
    )

    def compute_error(iterations):
        rotated = points @ learn_rotation(points, np.random.default_rng(0), iterations)
        return np.square(np.sign(rotated) - rotated).sum()

    assert compute_error(20) < compute_error(1) < compute_error(0)
    bits = np.unpackbits(
        Quantiser.fit(points + 0.5, 0.93, 0.9).encode(points + 0.5), axis=1
    )
    assert np.abs(bits.mean(axis=0) - 0.5).max() < 0.06
