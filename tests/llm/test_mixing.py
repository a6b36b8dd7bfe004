"""Test the defining properties of raking (iterative proportional fitting)."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from feedmirror.llm import mixing
from feedmirror.llm.mixing import Margin, Mixture
from feedmirror.llm.queries import source_mixture
from feedmirror.llm.topics import classify_topic, word_count
from tests.llm.corpus import (
    PYTHON_OR_CROSS_JOIN_PATTERN,
    capture_executed_plans,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, source string, lang string, size long"


def make_skewed_rows():
    rng = random.Random(0)
    sources = rng.choices(["big", "small", None], [6, 2, 2], k=6000)
    langs = [
        rng.choices(["en", "de"], [5 if source == "big" else 1, 1])[0]
        for source in sources
    ]
    return [
        (doc_id, *cell, rng.randint(1, 50))
        for doc_id, cell in enumerate(zip(sources, langs))
    ]


def run_calibration(spark, rows, margins, fraction):
    input_df = with_clashing_columns(table(spark, rows, SCHEMA))
    return Mixture(col("size"), margins, fraction).calibrate(input_df).collect()


def sum_tokens_by(rows, group_column, weight_column="probability"):
    totals = Counter()
    for row in rows:
        totals[row[group_column]] += row.size * row[weight_column]
    return totals


def test_meets_marginal_targets_and_preserves_odds_ratios(spark):
    rows = make_skewed_rows()
    margins = [
        Margin(col("lang"), {"en": 3, "de": 2, "absent": 9}),
        Margin(col("source"), exponent=0),
    ]
    result = run_calibration(spark, rows, margins, 0.3)
    budget = 0.3 * sum(row[3] for row in rows)
    expected_by_source = dict.fromkeys(["big", "small", None], budget / 3)
    assert sum_tokens_by(result, "source") == pytest.approx(
        expected_by_source, rel=1e-3
    )
    assert sum_tokens_by(result, "lang") == pytest.approx(
        {"en": 0.6 * budget, "de": 0.4 * budget}, rel=1e-3
    )
    assert sum_tokens_by(result, "source", "sampled") == pytest.approx(
        expected_by_source, rel=0.12
    )
    rates = {(row.source, row.lang): row.probability for row in result}
    assert rates["big", "en"] / rates["big", "de"] == pytest.approx(
        rates["small", "en"] / rates["small", "de"]
    )
    assert {row.tokens for row in result} == {"clash"}


def test_raking_is_independent_of_cells_per_task(spark, monkeypatch):
    def compute_probabilities():
        margins = [Margin(col("lang"), exponent=0.5), Margin(col("source"), exponent=0)]
        result_df = Mixture(col("size"), margins, 0.3, max_sweeps=4).calibrate(
            table(spark, make_skewed_rows(), SCHEMA)
        )
        return {(row.source, row.lang): row.probability for row in result_df.collect()}

    expected = compute_probabilities()
    monkeypatch.setattr(mixing, "_CELLS_PER_TASK", 1)
    assert compute_probabilities() == pytest.approx(expected)


def test_rare_category_is_fully_sampled_and_unlisted_category_is_excluded(spark):
    rows = [
        (1, "a", "en", 100),
        (2, "b", "en", 1000),
        (3, None, "en", 800),
        (4, "unlisted", "en", 100),
    ]
    result = run_calibration(
        spark, rows, [Margin(col("source"), {"a": 1, "b": 2, None: 1})], 0.5
    )
    assert {row.doc_id: row.probability for row in result} == pytest.approx(
        {1: 1, 2: 0.6, 3: 0.375, 4: 0}
    )


def test_edge_case_rows_get_probabilities_and_duplicates_are_sampled_consistently(
    spark,
):
    rows = [(doc_id, "a", "en", 10) for doc_id in range(20)] * 2 + [
        (None, "a", "en", None),
        (50, "b", None, -1),
    ]
    result = run_calibration(
        spark, rows, [Margin(col("source")), Margin(col("lang"))], 0.5
    )
    assert [row.probability for row in result] == pytest.approx([0.5] * 42)
    assert len({(row.doc_id, row.sampled) for row in result}) == 22
    assert run_calibration(spark, [], [Margin(col("source"))], 0.5) == []


def test_topics_and_word_counts(spark):
    texts = [
        None,
        "",
        "MIT License,\tcopyright; price",
        "price password",
        "a " * 300_000 + "Discount",
    ]
    input_df = table(spark, [(text,) for text in texts], "text string")
    result_df = input_df.select(
        classify_topic(input_df.text), word_count(input_df.text)
    )
    expected = [
        ("general", 0),
        ("general", 0),
        ("legal", 4),
        ("software", 2),
        ("commerce", 300_001),
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_mixing_uses_no_python_udfs_or_cross_joins(spark, sample_dir):
    plans = capture_executed_plans(
        spark, lambda: source_mixture(spark, sample_dir).collect()
    )
    assert "Window" in plans and not re.search(PYTHON_OR_CROSS_JOIN_PATTERN, plans)
