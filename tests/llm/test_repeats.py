"""Test the suffix index and substring deduplication against brute-force implementations."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmirror.llm import bwt, repeats
from feedmirror.llm.repeats import remove_duplicate_substrings
from feedmirror.llm.tasks import SharedFiles
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
)
from tests.rows import get_final_plan


def brute_force(rows, min_length):
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, _, content in ranked:
        for start in range(len(content) - min_length + 1):
            window = content[start : start + min_length]
            min_rank_by_window[window] = min(rank, min_rank_by_window.get(window, rank))
    for rank, doc_id, content in ranked:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - min_length + 1):
            if min_rank_by_window[content[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(content), spans, bytes(
            byte for byte, removed in zip(content, removal_mask) if not removed
        )


def run_repeat_removal(spark, rows, **options):
    result = remove_duplicate_substrings(documents(spark, rows), **options).collect()
    return [
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    ]


def make_overlapping_corpus():
    passage = generate_text(1, 30)
    rng = random.Random(2)
    texts = [
        f"{generate_text(seed, seed % 17)} {passage} {generate_text(-seed - 500, seed % 23)}"
        for seed in range(60)
    ]
    texts += [
        replace_random_words(generate_text(3, 300), seed, seed % 6)
        for seed in range(20)
    ]
    texts += [
        "".join(rng.choices("ab", [30, 1], k=size)) for size in range(45, 400, 13)
    ]
    texts += ["z" * size for size in (49, 50, 51, 3000)]
    rng.shuffle(texts)
    return [
        *enumerate(texts, -5),
        *[(500, f"{passage} again")] * 5,
        *make_edge_case_documents(),
    ]


@settings(deadline=None, max_examples=60, database=None)
@given(
    strings=st.lists(st.text("abc", max_size=9).map(str.encode), min_size=1, max_size=8)
)
def test_index_matches_naive_suffix_sort(tmp_path_factory, strings):
    index_dir = tmp_path_factory.mktemp("index")
    matrix = np.array([list(string.rjust(9, b"\0")) for string in strings], np.uint8)
    index = bwt.build_index(matrix, SharedFiles(str(index_dir)))

    suffixes = sorted(
        (s[start:], i, start)
        for i, s in enumerate(strings)
        for start in range(len(s) + 1)
    )
    assert [index.rank[len(suffix), i] for suffix, i, _ in suffixes] == list(
        range(len(suffixes))
    )
    assert list(index.bwt) == [
        strings[i][start - 1] if start else bwt.END_SYMBOL for _, i, start in suffixes
    ]
    assert list(index.lcp[1:]) == [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert not list(index_dir.iterdir())


@pytest.mark.parametrize(
    "options",
    [{}, {"crowd": 3, "block_bytes": 30_000}, {"min_length": 11}, {"min_length": 224}],
)
def test_deduplication_matches_brute_force_regardless_of_partitioning(spark, options):
    rows = make_overlapping_corpus()
    assert to_multiset(run_repeat_removal(spark, rows, **options)) == to_multiset(
        brute_force(rows, options.get("min_length", 50))
    )


def test_ignores_matches_spanning_documents_and_repeats_within_a_document(spark):
    text = generate_text(4, 40)[:60]
    rows = [
        (1, text[:30]),
        (2, text[30:]),
        (3, text + text),
        (4, "#" + text[:49]),
        (5, "%" + text[:50]),
    ]
    spans = {doc_id: spans for doc_id, _, spans, _ in run_repeat_removal(spark, rows)}
    assert spans == {1: (), 2: (), 3: (), 4: (), 5: ((1, 51),)}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_corpora_without_text(spark, rows):
    assert to_multiset(run_repeat_removal(spark, rows)) == to_multiset(
        (doc_id, 0, (), b"") for doc_id, _ in rows
    )


def test_all_three_passes_reuse_one_text_shuffle(spark, tmp_path):
    documents(
        spark, [(1, generate_text(1, 50)), (2, generate_text(1, 60))]
    ).write.parquet(str(tmp_path / "documents"))
    assert (
        get_final_plan(
            remove_duplicate_substrings(spark.read.parquet(str(tmp_path / "documents")))
        ).count("FileScan")
        == 1
    )


def test_rejects_min_length_above_index_limit(spark):
    with pytest.raises(ValueError, match="min_length"):
        remove_duplicate_substrings(documents(spark, []), min_length=225)


def count_indexed(texts, index_dir, monkeypatch):
    indexed, original_build = [], bwt.build_index
    monkeypatch.setattr(
        bwt,
        "build_index",
        lambda strings, files: indexed.extend(strings)
        or original_build(strings, files),
    )
    rows = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "block": [0] * len(texts)}
    )
    stages = repeats._DedupStages(50, 1, 4096, SharedFiles(str(index_dir)))
    stages.match_fragments(
        stages.send_fragments(rows, stages.classify_seeds(stages.send_seeds(rows)))
    )
    return len(indexed)


def test_short_repeated_phrases_are_not_indexed(tmp_path, monkeypatch):
    # Synthetic texts with repeated 28-byte phrases separated by unique words.
    rng = random.Random(5)
    phrases = [rng.randbytes(14).hex() for _ in range(20)]
    texts = [
        "".join(phrase + rng.randbytes(8).hex() for phrase in phrases)
        for _ in range(10)
    ]
    assert count_indexed(texts, tmp_path, monkeypatch) == 0


def test_index_size_for_near_duplicates_scales_with_edits_not_length(
    tmp_path, monkeypatch
):
    text = random.Random(6).randbytes(5000).hex()
    assert (
        0
        < count_indexed([text, f"{text[:4000]}#{text[4001:]}"], tmp_path, monkeypatch)
        < 20
    )
