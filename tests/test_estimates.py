"""Check that approximate queries stay within their error bounds, compared with exact SQL results."""

from bisect import bisect_left, bisect_right

import pytest

from feedmirror import schemas
from feedmirror.queries import audits, audits_sql, estimates
from feedmirror.reports.estimates import find_frequent_identifiers
from feedmirror.reports.load_audits import find_near_duplicate_files
from tests.duck import fetch
from tests.rows import payment, table, values


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact: list[tuple]) -> None:
    expected = {key: pytest.approx(counts, rel=0.05, abs=2) for key, *counts in exact}
    assert {key: counts for key, *counts in estimated.collect()} == expected


def test_distinct_counts_per_office(spark, data_dir):
    exact_sql = "SELECT po, count(*), count(DISTINCT hash_dc), count(DISTINCT hash) FROM payment_staging GROUP BY po"
    assert_close_counts(
        estimates.approx_recipients_per_office(spark, data_dir),
        fetch(data_dir, exact_sql),
    )


def test_rolling_distinct_counts(spark, data_dir):
    exact_sql = """
        SELECT day, count(DISTINCT hash_dc) FILTER (date = day),
               count(DISTINCT hash_dc) FILTER (date::DATE > day::DATE - 7), count(DISTINCT hash_dc)
        FROM (SELECT DISTINCT date AS day FROM payment_delta) JOIN payment_delta ON date <= day GROUP BY day"""
    assert_close_counts(
        estimates.approx_rolling_recipients(spark, data_dir), fetch(data_dir, exact_sql)
    )


def test_quantiles_are_observed_amounts_within_rank_error(spark, data_dir):
    exact = fetch(
        data_dir,
        "SELECT date, vd, list(sm ORDER BY sm) FROM payment_staging GROUP BY ALL",
    )
    amounts_by_group = {(date, kind): amounts for date, kind, amounts in exact}
    for date, kind, n_rows, *quantiles in estimates.approx_amount_quantiles(
        spark, data_dir
    ).collect():
        amounts = amounts_by_group.pop((date, kind))
        assert n_rows == len(amounts)
        for probability, quantile in zip((0.01, 0.5, 0.9, 0.99), quantiles):
            assert quantile in amounts
            assert bisect_left(amounts, quantile) <= (probability + 0.002) * n_rows + 1
            assert bisect_right(amounts, quantile) >= (probability - 0.002) * n_rows - 1
    assert not amounts_by_group


def test_heavy_hitters_include_all_frequent_and_no_rare_identifiers(spark, data_dir):
    estimated_counts = {
        tuple(row[:3]): row.n_rows
        for row in estimates.heavy_identifiers(spark, data_dir).collect()
    }
    exact_sql = """
        SELECT date, field, identifier, count(*), sum(count(*)) OVER (PARTITION BY date, field)
        FROM payment_staging UNPIVOT INCLUDE NULLS (identifier FOR field IN (hash_dc, hash)) GROUP BY 1, 2, 3"""
    for *key, n_rows, daily_total in fetch(data_dir, exact_sql):
        if tuple(key) in estimated_counts:
            assert (
                n_rows
                >= 0.005 * daily_total
                >= abs(estimated_counts[tuple(key)] - n_rows)
            )
        else:
            assert n_rows < 0.01 * daily_total


def test_frequent_identifiers_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    identifier = "CASE WHEN id % 100 = 0 THEN 'frequent' WHEN id % 250 = 1 THEN 'rare' ELSE string(id) END"
    staging = spark.range(200_000).selectExpr(
        "'day' AS date", f"{identifier} AS hash_dc", "string(NULL) AS hash"
    )
    assert values(
        find_frequent_identifiers(staging), "field", "identifier", "n_rows"
    ) == [
        ("hash", None, 200_000),
        ("hash_dc", "frequent", pytest.approx(2000, abs=250)),
    ]


def test_payment_screen_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    predicted = {
        tuple(row[:4]): row.maybe_known
        for row in estimates.new_payment_screen(spark, data_dir).collect()
    }
    exact_sql = """
        SELECT DISTINCT hash_dc, d, vd, sm, dws_job IS NOT NULL
        FROM payment_staging LEFT JOIN payment_mirror USING (hash_dc, d, vd, sm)"""
    expected = {row[:4]: row[4] for row in fetch(data_dir, exact_sql)}
    assert predicted.keys() == expected.keys()
    mismatched_keys = [key for key in expected if predicted[key] != expected[key]]
    assert all(predicted[key] and None not in key for key in mismatched_keys)
    assert len(mismatched_keys) <= 0.02 * sum(
        not is_known for is_known in expected.values()
    )


def test_detects_near_duplicate_files(spark, sample_dir):
    true_similarity = {
        (a, b): similarity
        for a, b, similarity in fetch(sample_dir, audits_sql.FILE_SIMILARITIES)
    }
    detected = {
        (a, b): similarity
        for a, b, similarity in audits.near_duplicate_files(spark, sample_dir).collect()
    }
    assert detected.items() <= {
        item for item in true_similarity.items() if item[1] >= 0.8
    }
    assert (
        detected.keys()
        >= {pair for pair, similarity in true_similarity.items() if similarity >= 0.85}
        != set()
    )


def test_file_similarity_ignores_duplicate_rows_and_distinguishes_null_positions(spark):
    def make_file_rows(name: str, **key_fields) -> list[dict]:
        return [payment(f"doc {i}", table_name=name, **key_fields) for i in range(20)]

    rows = (
        make_file_rows("a", d=None, vd="")
        + make_file_rows("b", d=None, vd="")[1:] * 3
        + make_file_rows("c", d="", vd=None)
    )
    assert values(
        find_near_duplicate_files(table(spark, schemas.PAYMENT_STAGING, rows))
    ) == [("a", "b", 0.95)]
