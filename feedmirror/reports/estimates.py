"""Approximate aggregations using mergeable sketches. Only bounded-size summaries are shuffled, never raw rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from feedmirror.functions.dates import parse_iso_date
from feedmirror.operators.key_filter import build_key_filter, probe_key_filter
from feedmirror.schemas import PAYMENT_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8% in at most 16 kB.
_HLL_LG_CONFIG_K = 14
# The relative rank error of each quantile is at most 1/2000.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
_HAS_COMPLETE_KEY = "d IS NOT NULL AND vd IS NOT NULL"


def estimate_recipients_per_office(staging: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct counts of documents and numbers per office."""
    return staging.groupBy("po").agg(
        count("*").alias("n_rows"),
        hll_sketch_estimate(_hll_sketch("hash_dc")).alias("n_documents"),
        hll_sketch_estimate(_hll_sketch("hash")).alias("n_numbers"),
    )


def build_daily_recipient_sketches(change_log: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the distinct documents for each load date."""
    return change_log.groupBy("date").agg(_hll_sketch("hash_dc").alias("sketch"))


def estimate_rolling_recipients(sketches: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct recipients using only the daily sketches."""
    daily_sketches = sketches.withColumn(
        "day", unix_date(parse_iso_date("date"))
    ).filter("day IS NOT NULL")
    # An unpartitioned window is safe here because there is only one row per calendar day.
    window = Window.orderBy("day")
    merged_sketch = hll_union_agg("sketch")
    return daily_sketches.select(
        "date",
        hll_sketch_estimate("sketch").alias("n_day"),
        hll_sketch_estimate(merged_sketch.over(window.rangeBetween(-6, 0))).alias(
            "n_week"
        ),
        hll_sketch_estimate(merged_sketch.over(window)).alias("n_to_date"),
    )


def estimate_amount_quantiles(staging: DataFrame) -> DataFrame:
    """Estimate the 1st, 50th, 90th and 99th percentiles of the amounts per load date and payment type."""
    quantiles = percentile_approx("sm", list(_QUANTILES.values()), _QUANTILE_ACCURACY)
    quantile_columns = (
        quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)
    )
    return staging.groupBy("date", "vd").agg(
        count("*").alias("n_rows"), *quantile_columns
    )


def find_frequent_identifiers(
    staging: DataFrame, min_support: float = 0.01
) -> DataFrame:
    """Find all documents and numbers that appear in at least `min_support` of a load date's rows.

    Identifiers below half that threshold are never returned. The frequent-items sketch tracks enough items
    to keep its error below `min_support / 8`.
    """
    top_k = expr(
        f"approx_top_k(identifier, {int(2 / min_support)}, {int(30 / min_support)})"
    )
    identifiers = staging.unpivot("date", ["hash_dc", "hash"], "field", "identifier")
    return (
        identifiers.groupBy("date", "field")
        .agg(count("*").alias("day_rows"), top_k.alias("top"))
        .select(
            "date", "field", "day_rows", inline("top").alias("identifier", "n_rows")
        )
        .filter(col("n_rows") >= col("day_rows") * (0.75 * min_support))
        .drop("day_rows")
    )


def build_payment_bloom_filter(mirror: DataFrame) -> DataFrame:
    """Build a Bloom filter of the mirror keys that a staged payment can match, including tombstones."""
    return build_key_filter(mirror.filter(_HAS_COMPLETE_KEY), PAYMENT_KEY)


def probe_payment_bloom_filter(
    staging: DataFrame, bloom_filter: DataFrame
) -> DataFrame:
    """Return each distinct staged key with a `maybe_known` flag. False guarantees the payment is an insert."""
    probed = probe_key_filter(
        staging.select(*PAYMENT_KEY).distinct(), PAYMENT_KEY, bloom_filter
    )
    return probed.withColumn(
        "maybe_known", expr(f"maybe_known AND {_HAS_COMPLETE_KEY}")
    )


def _hll_sketch(column: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return hll_sketch_agg(when(isnotnull(column), xxhash64(column)), _HLL_LG_CONFIG_K)
