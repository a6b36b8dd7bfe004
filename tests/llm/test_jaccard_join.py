"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from feedmirror.llm import jaccard_join, tiles
from feedmirror.llm.jaccard_join import JaccardJoin
from feedmirror.llm.minhash import Shingles, fewest_matches, prune_candidate_pairs
from tests.llm.corpus import (
    to_multiset,
    brute_force_connected_components,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def brute_force(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]

    def is_linked(i, j):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        return Fraction(
            overlap, len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ) >= Fraction(4, 5)

    return brute_force_connected_components([doc_id for doc_id, _ in rows], is_linked)


def make_corpus():
    sliding_window_words = generate_text(2, 400).split()
    threshold_words = generate_text(3, 54).split()
    texts = [
        replace_random_words(generate_text(1, 200), seed, seed % 5)
        for seed in range(70)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:44]),
        " ".join(threshold_words[11:]),
        "\n".join(threshold_words).upper(),
    ]
    texts += [
        f"{generate_text(4, 60)} {generate_text(seed, 20)}" for seed in range(100, 140)
    ]
    texts += [
        "one two",
        "One  two",
        "one two three",
        replace_random_words(generate_text(901, 60_000), 1, 30),
    ]
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize("texts_per_cell", [512, 6])
def test_classes_and_links_match_brute_force_at_any_cell_size(
    spark, monkeypatch, texts_per_cell
):
    monkeypatch.setattr(jaccard_join, "_TEXTS_PER_CELL", texts_per_cell)
    assert to_multiset(
        JaccardJoin().classes(documents(spark, make_corpus())).collect()
    ) == to_multiset(brute_force(make_corpus()))


def test_deduplicate_scales_linearly_on_large_cluster_and_matches_brute_force(
    spark, monkeypatch
):
    near_duplicates = [
        (doc_id, replace_random_words(generate_text(6, 300), doc_id, 1))
        for doc_id in range(1000, 1400)
    ]
    rows = [*make_corpus(), *near_duplicates]
    original_link = tiles.link_within_tiles
    row_counts = []

    def link_spy(members, find_links):
        linked = original_link(members, find_links)
        row_counts.append(linked.count())
        return linked

    monkeypatch.setattr(jaccard_join, "_TEXTS_PER_CELL", 8)
    monkeypatch.setattr(tiles, "link_within_tiles", link_spy)
    deduplicated = JaccardJoin().deduplicate(documents(spark, rows)).collect()
    assert {row.doc_id for row in deduplicated} == {
        class_id for _, class_id, _ in brute_force(rows)
    }
    assert max(row_counts) < 4 * len(rows)


def test_deduplicate_keeps_one_complete_row_per_class(spark):
    text = generate_text(5, 200)
    rows = [
        (3, text),
        (3, text),
        (None, text),
        (4, replace_random_words(text, 1, 1)),
        (3, "other"),
        (7, None),
        (8, ""),
        (None, "z"),
    ]
    input_df = documents(spark, rows)
    result_df = JaccardJoin().deduplicate(input_df)
    assert result_df.dtypes == input_df.dtypes
    expected = [(3, text), (3, "other"), (7, None), (None, "z")]
    assert to_multiset(
        result_df.select("doc_id", "text", "digest").collect()
    ) == to_multiset((*row, "clash") for row in expected)


def test_empty_input_returns_no_classes(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    originals = [generate_text(seed, 204).split() for seed in range(200)]
    texts = [" ".join(words[:size]) for size in (204, 164, 84) for words in originals]
    signatures = Shingles.of(pa.array(texts), 5).signatures()
    _, retained_indices = prune_candidate_pairs(
        signatures, (np.arange(400) % 200, np.arange(200, 600)), 0.8, 1e-6
    )
    assert retained_indices.tolist() == list(range(200, 400))
    match_rates = (signatures[:200] == signatures[200:400]).mean(axis=1)
    assert (match_rates.mean(), match_rates.std()) == pytest.approx(
        (0.8, 0.025), abs=0.005
    )


def test_pruning_bound_matches_posterior():
    rates = np.linspace(0, 1, 200_001)

    def posterior(matches):
        density = rates**matches * (1 - rates) ** (64 - matches)
        return density[rates >= 0.8 + 0.2 / 256].sum() / density.sum()

    min_matches = fewest_matches(64, 0.8, 0.001)
    assert posterior(min_matches - 1) < 0.001 <= posterior(min_matches)
