"""Test the generic operators against brute-force reference results."""

import random
import statistics
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import spark_partition_id

from feedmirror.operators import hot_keys
from feedmirror.operators.fan_out import skew_aware_join
from feedmirror.operators.graph import connected_components, resolve_terminal_nodes
from feedmirror.operators.groups import collapse_copies, distinct_except, expand_copies
from feedmirror.operators.key_filter import build_key_filter, probe_key_filter
from feedmirror.operators.medians import with_group_median
from feedmirror.operators.similar_sets import (
    prefix_filter_candidates,
    find_similar_sets,
)
from feedmirror.operators.similar_text import (
    candidate_pairs,
    drop_singleton_blocks,
    find_similar_texts,
)
from tests.rows import table, values


def test_collapse_and_expand_round_trip_preserves_duplicates(spark):
    counts = {"a": 7, "b": 1, "many": 250, None: 3}
    df = table(
        spark, "x string", [(x,) for x, count in counts.items() for _ in range(count)]
    )
    expected = [(x, i + 1) for x, count in counts.items() for i in range(count)]
    assert values(expand_copies(collapse_copies(df), chunk=3)) == expected


def test_distinct_except_deduplicates_and_is_null_safe(spark):
    df = table(
        spark,
        "x string, y int",
        [("a", None), ("a", None), (None, None), ("b", 1), ("b", 1)],
    )
    existing_df = table(spark, "y int, x string", [(None, None), (1, "b"), (2, "c")])
    assert values(distinct_except(df, existing_df)) == [("a", None)]


def test_skew_aware_join_returns_all_matches_and_splits_hot_key(spark):
    rows = [("crowd", i) for i in range(40)] + [("pair", 1), ("pair", 2), (None, 3)]
    left_df, right_df = (table(spark, f"key string, {name} int", rows) for name in "ab")
    joined_df = skew_aware_join(left_df, right_df, ["key"], rows_per_part=2).withColumn(
        "task", spark_partition_id()
    )
    expected = [
        (key, a, b)
        for key, a in rows
        for other_key, b in rows
        if key and key == other_key
    ]
    assert values(joined_df, "key", "a", "b") == expected
    assert len(set(values(joined_df.filter("key = 'crowd'"), "task"))) >= min(
        4, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "n_slots", [1, 1000], ids=["all keys in one slot", "keys apart"]
)
def test_skew_aware_left_join_keeps_each_unmatched_row_once(
    spark, monkeypatch, n_slots
):
    monkeypatch.setattr(hot_keys, "_SLOTS", n_slots)
    sizes = {
        "both": (30, 40),
        "right": (1, 50),
        "only right": (0, 20),
        "left": (5, 0),
        "one": (1, 1),
        None: (2, 20),
    }
    left_df, right_df = (
        table(
            spark,
            f"key string, {name} int",
            [(key, n) for key in sizes for n in range(sizes[key][side])],
        )
        for side, name in enumerate("ab")
    )
    joined_df = skew_aware_join(left_df, right_df, ["key"], "left", rows_per_part=2)
    assert values(joined_df) == values(left_df.join(right_df, "key", "left"))


def test_finds_connected_components_across_small_edge_chunks(spark):
    nodes = [f"n{i:03d}" for i in random.Random(1).sample(range(200), 200)]
    chain = nodes[:60]
    star = nodes[60:190]
    ring = nodes[190:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(ring * 2),
        ("alone", None),
    ]
    expected = sorted(
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    )
    assert (
        values(
            connected_components(
                table(spark, "a string, b string", edges), links_per_chunk=4
            )
        )
        == expected
    )


def test_empty_graph_has_no_connected_components(spark):
    assert connected_components(table(spark, "a string, b string", [])).isEmpty()


def test_resolves_terminal_nodes_of_long_and_merging_chains(spark):
    edges = [(node, node + 1) for node in range(70)] + [(100, 35)]
    expected = [(node, 70, 70 - node) for node in range(70)] + [(100, 70, 36)]
    assert (
        values(resolve_terminal_nodes(table(spark, "node int, next int", edges)))
        == expected
    )


def test_medians_are_exact_for_small_and_large_groups(spark):
    rng = random.Random(2)
    groups = {
        "even": [rng.random() for _ in range(200)],
        None: [rng.uniform(-1e9, 1e9) for _ in range(101)],
        "ties": [float(rng.randrange(3)) for _ in range(50)],
        "halves": [1.0] * 10 + [2.0] * 10,
        "small": [1.0, 5.0, 2.0, 100.0],
    }
    df = table(
        spark,
        "key string, x double",
        [(key, x) for key, group in groups.items() for x in group],
    )
    actual = Counter(
        values(
            with_group_median(df, ["key"], "x", hot_rows=5),
            "key",
            "group_size",
            "median",
        )
    )
    assert actual == {
        (key, len(group), statistics.median(group)): len(group)
        for key, group in groups.items()
    }


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


@pytest.mark.parametrize(
    "small_block_rows", [0, 25], ids=["by signatures", "both ways"]
)
def test_finds_all_text_pairs_within_two_edits_at_any_length(spark, small_block_rows):
    rng, alphabet = random.Random(3), "abя\U0001d54b"

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices(alphabet, k=length))
        for length in (1, 2, 4, 5, 6, 7, 11, 13, 23, 25, 40)
    ]
    blocks = {
        block: {text, *(add_typos(text) for _ in range(40))}
        for block, text in enumerate(originals)
    }
    pairs = (
        (block, a, b, edit_distance(a, b))
        for block in blocks
        for a, b in combinations(sorted(blocks[block]), 2)
    )
    df = table(
        spark,
        "block int, text string",
        [(block, text) for block in blocks for text in blocks[block]],
    )
    assert values(find_similar_texts(drop_singleton_blocks(df), small_block_rows)) == [
        pair for pair in pairs if pair[-1] <= 2
    ]


def test_common_prefix_alone_generates_no_candidate_pairs(spark):
    names = ["a very long stem" + chr(ord("Ā") + i) * 8 for i in range(1000)]
    mistyped = names[0].replace("very", "vry")
    texts_df = table(
        spark, "block int, text string", [(0, text) for text in (*names, mistyped)]
    )
    assert set(values(candidate_pairs(drop_singleton_blocks(texts_df)))) == {
        (0, names[0], mistyped)
    }


def test_finds_similar_sets_with_exact_jaccard_similarity(spark):
    sets = {"one": {-1}, "one again": {-1}, "one more": {-1}, "two": {-1, -2}}
    for group_id in range(8):
        elements = range(group_id * 1000, group_id * 1000 + 19 + 10 * group_id)
        offsets = {
            "whole": 0,
            "copy": 0,
            "near": 2,
            "borderline": (len(elements) + 1) // 5,
            "far": len(elements) // 2,
        }
        sets |= {
            f"{name} {group_id}": {*elements[offset:], -1}
            for name, offset in offsets.items()
        }
    df = table(
        spark,
        "name string, element long",
        [(name, element) for name in sets for element in sets[name]] * 2,
    )
    pairs = (
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sorted(sets), 2)
    )
    assert values(find_similar_sets(df, 0.8)) == [
        pair for pair in pairs if pair[-1] >= 0.8
    ]


def test_prefix_filter_keeps_pairs_at_threshold_and_prunes_pairs_sharing_only_frequent_elements(
    spark,
):
    sets = {f"core and own {i}": {*range(6), 100 + i} for i in range(50)}
    sets |= {
        "four": range(10, 14),
        "five": range(10, 15),
        "nine": range(20, 29),
        "shifted": range(21, 30),
    }
    sizes_df = table(
        spark,
        "content string, name string, size long",
        [(name, name, len(sets[name])) for name in sets],
    )
    elements_df = table(
        spark,
        "name string, element long",
        [(name, element) for name in sets for element in sets[name]],
    )
    pairs_df = prefix_filter_candidates(sizes_df, elements_df, 0.8).filter(
        "name_a != name_b"
    )
    assert values(pairs_df, "name_a", "name_b") == [
        ("four", "five"),
        ("nine", "shifted"),
        ("shifted", "nine"),
    ]


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = build_key_filter(spark.range(20_000), ["id"])
    hits_df = probe_key_filter(spark.range(60_000), ["id"], key_filter).filter(
        "maybe_known"
    )
    true_positives, false_positives = hits_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert false_positives < 0.01 * 40_000
    assert key_filter.count() <= 5001


def test_empty_key_filter_matches_no_keys(spark):
    probed_df = probe_key_filter(
        spark.range(2), ["id"], build_key_filter(spark.range(0), ["id"])
    )
    assert values(probed_df) == [(0, False), (1, False)]
