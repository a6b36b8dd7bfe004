"""Jaccard similarity self-join: generate candidate pairs with a prefix filter, then verify them exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, log2, pmod

from feedmirror.operators.fan_out import skew_aware_join
from feedmirror.operators.joins import look_up
from feedmirror.session import materialize

_FREQUENCY_BINS_PER_DOUBLING = 64
_ROUNDING_TOLERANCE = 1e-6


def find_similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return all pairs of sets, `name_a` < `name_b`, whose exact Jaccard `similarity` is at least `threshold`.

    Input rows are (set name, 64-bit element). Identical sets are deduplicated to one representative, so they are
    compared only once.
    """
    elements = materialize(memberships.toDF("name", "element").distinct())
    sets = materialize(_summarize_sets(elements))
    eligible_sets = sets.filter(expr("size / (size + 1)") >= threshold)
    representatives = eligible_sets.groupBy("content", "size").agg(
        F.min("name").alias("name")
    )
    pairs = prefix_filter_candidates(representatives, elements, threshold)
    ordered_pairs = pairs.filter(
        "size_a < size_b OR (size_a = size_b AND name_a < name_b)"
    )
    candidates = ordered_pairs.filter(expr("size_a / size_b") >= threshold).distinct()
    near_matches = _compute_similarity(candidates, elements).filter(
        col("similarity") >= threshold
    )
    duplicate_sets = sets.groupBy("content").count().filter("count > 1")
    exact_matches = duplicate_sets.selectExpr(
        "content AS content_a", "content AS content_b", "1D AS similarity"
    )

    names = sets.select("content", "name")
    left_matches = near_matches.union(exact_matches).join(
        names.toDF("content_a", "one"), "content_a"
    )
    return (
        skew_aware_join(left_matches, names.toDF("content_b", "other"), ["content_b"])
        .filter("content_a != content_b OR one < other")
        .selectExpr(
            "least(one, other) AS name_a",
            "greatest(one, other) AS name_b",
            "similarity",
        )
    )


def _summarize_sets(elements: DataFrame) -> DataFrame:
    """Return each set's size and an order-independent checksum of its elements."""
    checksum = expr(
        "concat_ws(':', bit_xor(element), bit_xor(xxhash64(element)), count(*))"
    )
    return elements.groupBy("name").agg(
        count("*").alias("size"), checksum.alias("content")
    )


def prefix_filter_candidates(
    sets: DataFrame, elements: DataFrame, threshold: float
) -> DataFrame:
    """Return a superset of the pairs that meet the similarity threshold.

    This is the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008).
    Similar sets differ in few elements, so their prefixes must overlap when elements are ordered rarest first.
    """
    ranked = _with_rarer_count(look_up(elements, sets, ["name"]))

    def select_prefix(df: DataFrame, fraction: float) -> DataFrame:
        return df.filter(col("n_rarer") <= col("size") * fraction + _ROUNDING_TOLERANCE)

    larger_prefix = materialize(select_prefix(ranked, 1 - threshold))
    smaller_prefix = select_prefix(larger_prefix, (1 - threshold) / (1 + threshold))
    sides = _select_join_side(smaller_prefix, "a", "element"), _select_join_side(
        larger_prefix, "b", "element"
    )
    return skew_aware_join(*sides, ["element"]).drop("element")


def _with_rarer_count(elements: DataFrame) -> DataFrame:
    """Add `n_rarer`, the number of elements of the same set that are in a lower frequency bin (`grade`).

    There are only a few thousand bins, so window partitions stay small even for very large sets.
    """
    bin_id = ceil(log2(count("*"))) * _FREQUENCY_BINS_PER_DOUBLING + pmod(
        "element", _FREQUENCY_BINS_PER_DOUBLING
    )
    binned = materialize(
        look_up(
            elements,
            elements.groupBy("element").agg(bin_id.alias("grade")),
            ["element"],
        )
    )
    n_rarer = F.sum("count").over(Window.partitionBy("name").orderBy("grade")) - col(
        "count"
    )
    rarer_counts = (
        binned.groupBy("name", "grade")
        .count()
        .select("name", "grade", n_rarer.alias("n_rarer"))
    )
    return look_up(binned, rarer_counts, ["name", "grade"])


def _select_join_side(sets: DataFrame, side: str, join_key: str) -> DataFrame:
    return sets.select(
        *(col(name).alias(f"{name}_{side}") for name in ("content", "name", "size")),
        join_key,
    )


def _compute_similarity(candidates: DataFrame, elements: DataFrame) -> DataFrame:
    """Compute the exact Jaccard `similarity` of each candidate pair, keyed by content checksums."""
    return (
        candidates.join(elements.toDF("name_a", "element"), "name_a")
        .join(elements.toDF("name_b", "element"), ["name_b", "element"], "left_semi")
        .groupBy("content_a", "content_b", "size_a", "size_b")
        .agg(expr("count(*) / (size_a + size_b - count(*))").alias("similarity"))
        .select("content_a", "content_b", "similarity")
    )
