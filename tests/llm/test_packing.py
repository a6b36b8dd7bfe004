"""Test the bin-packing reduction against optimal packings, and chunking against the reference tokenizer."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, product
from pathlib import Path
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedmirror.llm import tokens
from feedmirror.llm.bin_packing import best_fit_decreasing, fix_dominant_sets, plan_bins
from feedmirror.llm.packing import assemble_sequences, chunk_documents, pack_chunks
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_TEXT = "It's  ΟΔΟΣ. é ́x,\x1cy z\x85. <|endoftext|>a <|ENDOFTEXT|> İ 12,5... don't. 'S a., b!?"


def tokenizer_file(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def fewest_bins(items, capacity, rooms=()):
    if not items:
        return len(rooms)
    item, rest = items[0], items[1:]
    choices = {
        (*rooms[:i], free - item, *rooms[i + 1 :])
        for i, free in enumerate((*rooms, capacity))
        if free >= item
    }
    return min(fewest_bins(rest, capacity, tuple(sorted(choice))) for choice in choices)


def get_bin_loads(plan):
    return sorted(
        sum(length * n for length, n in pattern)
        for pattern, count in plan
        for _ in range(count)
    )


def count_packed_items(plan):
    return Counter(
        length
        for pattern, count in plan
        for length, n in pattern
        for _ in range(n * count)
    )


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_reduction_preserves_optimal_bin_count(items):
    fixed, remaining = fix_dominant_sets(Counter(items), 20)
    assert count_packed_items(fixed) + remaining == Counter(items) and all(
        load <= 20 for load in get_bin_loads(fixed)
    )
    assert len(get_bin_loads(fixed)) + fewest_bins(
        tuple(remaining.elements()), 20
    ) == fewest_bins(tuple(items), 20)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        candidates = [load for load in loads if load + item <= 20]
        loads.append(
            item + (loads.pop(loads.index(max(candidates))) if candidates else 0)
        )
    plan = best_fit_decreasing(Counter(items), 20)
    assert get_bin_loads(plan) == sorted(loads) and count_packed_items(plan) == Counter(
        items
    )


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed, remaining = fix_dominant_sets(
        {99: 10**9, 70: 5, 30: 5, 50: 1, 28: 1, 21: 1}, 100
    )
    assert not remaining and [count for _, count in fixed] == [10**9, 5, 1]


def test_plan_stays_compact_for_a_trillion_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randrange(5 * 10**8) for length in range(1, 4097)}
    plan = plan_bins(histogram, 4096)
    assert sum(len(pattern) for pattern, _ in plan) < 50_000
    assert sum(n * count for pattern, count in plan for _, n in pattern) == sum(
        histogram.values()
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    encoder = tokens.Encoder(Path(tokenizer_file(name)).read_text())
    reference = Tokenizer.from_file(tokenizer_file(name))
    assert encoder.works_by_word == by_word
    for seed in range(20):
        scrambled = "".join(random.Random(seed).choices(EDGE_CASE_TEXT, k=300))
        texts = [
            EDGE_CASE_TEXT,
            "",
            scrambled,
            generate_text(seed, 50, vocabulary=200),
            " ",
        ]
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids, sizes = encoder.encode(pa.array(texts))
        assert [
            part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])
        ] == expected


def test_encoder_deduplicates_and_batches_normalized_words(monkeypatch):
    encoder = tokens.Encoder(Path(tokenizer_file()).read_text())
    reference = Tokenizer.from_file(tokenizer_file())
    monkeypatch.setattr(encoder, "_tokenizer", spy := Mock(wraps=reference))
    words = list(map("".join, product("abcdefghij", repeat=3)))
    text = " ".join(f"{word} {word.title()}, {word.upper()}?!" for word in words)
    assert (
        encoder.encode(pa.array([text]))[0].tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )
    tokenizer_inputs = [
        line for call in spy.encode_batch_fast.call_args_list for line in call.args[0]
    ]
    assert (
        sorted(" ".join(tokenizer_inputs).split()) == [",", "?!", *words]
        and len(tokenizer_inputs) < 20
    )


@pytest.mark.parametrize("added", [[], ["the"], ["!!"]])
def test_words_split_by_normalization_or_added_tokens_keep_their_ids(
    monkeypatch, added
):
    monkeypatch.setattr(tokens, "_WORDS_PER_LINE", 3)
    reference = Tokenizer.from_file(tokenizer_file())
    reference.add_special_tokens(added)
    encoder = tokens.Encoder(reference.to_str())
    # Synthetic, deliberately scrambled text.
    fragments = [
        *"aBsİΣßǅ\u0301\u0958\u212a中1'.!<   ",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    for text in [
        "",
        "...",
        *(
            "".join(random.Random(seed).choices(fragments, k=2000))
            for seed in range(20)
        ),
    ]:
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_packed_sequences_are_contiguous_and_round_trip_documents(spark):
    rows = [
        *((seed, generate_text(seed, seed % 70)) for seed in range(300)),
        (300, EDGE_CASE_TEXT),
        *make_edge_case_documents(),
    ]
    rows += [(301, "a " * 127), (302, "a " * 128)]
    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows), tokenizer_file(), 128, 1),
        128,
        tokens_per_task=999,
    )
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    reference = Tokenizer.from_file(tokenizer_file())
    for doc_id, text in rows:
        ids = np.array(
            [*reference.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        expected += [
            (doc_id, start // 128, start, ids[start : start + 128].tobytes())
            for start in range(0, len(ids), 128)
        ]
    contents = [
        bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length])
        for row in chunks
    ]
    assert to_multiset(
        (row.doc_id, row.piece, row.start, ids) for row, ids in zip(chunks, contents)
    ) == to_multiset(expected)
    assert [row.ids_crc32 for row in chunks] == list(map(zlib.crc32, contents))

    chunks_by_sequence = defaultdict(list)
    for row in sorted(chunks, key=lambda row: row.offset):
        chunks_by_sequence[row.sequence_id].append(row)
    for sequence_chunks in chunks_by_sequence.values():
        *offsets, total = accumulate((row.length for row in sequence_chunks), initial=0)
        assert [row.offset for row in sequence_chunks] == offsets and total <= 128
    assert len(chunks_by_sequence) <= 1.005 * sum(row.length for row in chunks) / 128


def test_packing_handles_empty_input(spark):
    assert pack_chunks(
        chunk_documents(documents(spark, []), tokenizer_file(), 128, 1), 128
    ).isEmpty()
