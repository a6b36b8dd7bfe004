"""Exact edit-distance joins that avoid all-pairs comparison within large blocks."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    struct,
    xxhash64,
)

from feedmirror.operators.fan_out import skew_aware_join
from feedmirror.operators.joins import look_up
from feedmirror.session import materialize

MAX_EDITS = 2

_SEGMENTS = 6

# Up to this block size, all-pairs comparison produces fewer rows per text than signature generation.
_SMALL_BLOCK_ROWS = 32

# Pairs of (extra length of the other text, shift that the first edit applies to the substring between the edits).
_LENGTH_DIFFS_AND_SHIFTS = ((0, 0), (0, -1), (0, 1), (1, 0), (1, 1), (2, 1))

_BUCKET = ["block", "signature"]


def drop_singleton_blocks(df: DataFrame) -> DataFrame:
    """Add `block_size` and drop single-row blocks, which cannot produce a pair."""
    block_sizes = df.groupBy("block").agg(count("*").alias("block_size"))
    return look_up(df, block_sizes.filter("block_size > 1"), ["block"])


def find_similar_texts(
    df: DataFrame, small_block_rows: int = _SMALL_BLOCK_ROWS
) -> DataFrame:
    """Find all pairs of `text` values in the same block with an edit distance of one or two.

    Expects the output of `drop_singleton_blocks`. Returns `block`, `text_a` < `text_b` and `distance`.
    """
    distance = levenshtein("text_a", "text_b", MAX_EDITS)
    return (
        candidate_pairs(df, small_block_rows)
        .withColumn("distance", distance)
        .filter("distance > 0")
        .distinct()
    )


def candidate_pairs(
    df: DataFrame, small_block_rows: int = _SMALL_BLOCK_ROWS
) -> DataFrame:
    """Return all text pairs in small blocks, and the pairs that share a signature in larger blocks."""
    is_small = col("block_size") <= small_block_rows
    small_blocks = df.filter(is_small).select("block", "text").distinct()
    large_blocks = df.filter(~is_small)
    pairs = small_blocks.toDF("block", "text_a").join(
        small_blocks.toDF("block", "text_b"), "block"
    )
    if not large_blocks.isEmpty():
        pairs = pairs.union(
            _segment_candidates(_repartition_distinct_texts(large_blocks))
        )
    return pairs.filter("text_a < text_b")


def fuzzy_join_records(left: DataFrame, right: DataFrame, n_texts: int) -> DataFrame:
    """Join each left `record` (`a`) to each right `record` (`b`) in its `block` whose `texts` all fuzzy-match.

    Up to `n_texts` texts are compared by position, allowing two edits each. Matching pairs of distinct prefixes
    are extended one text at a time, so low-cardinality texts should come first. Records are joined only at the
    end, with hot keys spread across all tasks. Prefixes are hashed; a collision can only add false positives.
    """
    left = materialize(left)
    right = materialize(right)
    prefix_hash = xxhash64("block")
    pairs = left.select(
        prefix_hash.alias("start_a"), prefix_hash.alias("start_b")
    ).distinct()
    for position in range(n_texts):
        text = coalesce(get("texts", position), lit(""))
        left_texts = left.select(
            prefix_hash.alias("start_a"), text.alias("text_a")
        ).distinct()
        right_texts = right.select(
            prefix_hash.alias("start_b"), text.alias("text_b")
        ).distinct()
        next_hashes = (
            xxhash64(f"start_{side}", f"text_{side}").alias(f"start_{side}")
            for side in "ab"
        )
        pairs = materialize(
            _extend_prefix_matches(pairs, left_texts, right_texts)
            .select(*next_hashes)
            .distinct()
        )
        prefix_hash = xxhash64(prefix_hash, text)
    left_matches = left.select(
        prefix_hash.alias("start_a"), col("record").alias("a")
    ).join(pairs, "start_a")
    right_records = right.select(prefix_hash.alias("start_b"), col("record").alias("b"))
    return skew_aware_join(left_matches, right_records, ["start_b"]).select("a", "b")


def _extend_prefix_matches(
    pairs: DataFrame, left: DataFrame, right: DataFrame
) -> DataFrame:
    """For each pair of matched prefixes, return the pairs of next texts that are at most two edits apart."""
    large = pairs
    for texts, key in ((left, "start_a"), (right, "start_b")):
        large = large.join(
            texts.groupBy(key).count().filter(col("count") > _SMALL_BLOCK_ROWS),
            key,
            "left_semi",
        )
    large = materialize(large)
    is_match = levenshtein("text_a", "text_b", MAX_EDITS) >= 0
    small = pairs.join(large, ["start_a", "start_b"], "left_anti")
    small_matches = small.join(left, "start_a").join(right, "start_b").filter(is_match)
    if large.isEmpty():
        return small_matches
    block = struct("start_a", "start_b").alias("block")
    left_texts = large.join(left, "start_a").select(block, col("text_a").alias("text"))
    texts = _repartition_distinct_texts(
        materialize(
            left_texts.union(large.join(right, "start_b").select(block, "text_b"))
        )
    )
    both_orders = "stack(2, text_a, text_b, text_b, text_a) AS (text_a, text_b)"
    near_matches = (
        _segment_candidates(texts)
        .filter("text_a < text_b")
        .filter(is_match)
        .selectExpr("block.*", both_orders)
    )
    matches = near_matches.union(texts.select("block.*", "text", "text"))
    return small_matches.unionByName(
        matches.join(left, left.columns, "left_semi").join(
            right, right.columns, "left_semi"
        )
    )


def _segment_candidates(texts: DataFrame) -> DataFrame:
    """Return a superset of the pairs within two edits, using segment signatures.

    Each text is split into six segments. Two edits affect at most two of them, so the other four appear in the
    other text at one of a few known offsets. Texts are equi-joined on those four segments, which produces a
    fixed number of rows per text regardless of length. Oversized buckets, such as those caused by a long common
    prefix, fall back to symmetric delete, which is cheaper for them.
    """
    shorter = _signatures(texts, _LENGTH_DIFFS_AND_SHIFTS[:1])
    longer = _signatures(texts, _LENGTH_DIFFS_AND_SHIFTS)
    hot_keys = materialize(
        shorter.groupBy(*_BUCKET, "size")
        .count()
        .filter("count > pow(size, 2)")
        .select(*_BUCKET)
    )
    non_skewed = shorter.join(hot_keys, _BUCKET, "left_anti").withColumnRenamed(
        "text", "other"
    )
    pairs = _join_buckets(non_skewed, longer).select(
        "block", least("text", "other"), greatest("text", "other")
    )
    return _symmetric_delete_candidates(
        _repartition_distinct_texts(longer.join(hot_keys, _BUCKET, "left_semi"))
    ).union(pairs)


def _symmetric_delete_candidates(texts: DataFrame) -> DataFrame:
    """Return the pairs that are equal after deleting up to two characters from each text.

    This includes all pairs within two edits and none beyond four. The number of deletion variants is quadratic
    in the text length.
    """
    variant_hash = "xxhash64(overlay(overlay(text, '', i, 1), '', j, 1))"
    past_end = "length(text) + 1"
    variants = f"transform(sequence(1, {past_end}), i -> transform(sequence(i, {past_end}), j -> {variant_hash}))"
    signatures = texts.withColumn(
        "signature", explode(array_distinct(flatten(expr(variants))))
    )
    return _join_buckets(
        *(signatures.withColumnRenamed("text", name) for name in ("text_a", "text_b"))
    ).drop("signature")


def _signatures(
    texts: DataFrame, length_diffs_and_shifts: tuple[tuple[int, int], ...]
) -> DataFrame:
    """For each pair of possibly edited segments `i` < `j`, hash the substrings before, between and after them."""
    layouts = {
        (i, j, length_diff, shift if j > i + 1 else 0)
        for i, j in combinations(range(_SEGMENTS), 2)
        for length_diff, shift in length_diffs_and_shifts
    }

    def offset_sql(segment: str) -> str:
        return f"int(size * ({segment}) DIV {_SEGMENTS})"

    before = f"substr(text, 1, {offset_sql('i')})"
    between = f"substr(text, 1 + {offset_sql('i + 1')} + shift, {offset_sql('j')} - {offset_sql('i + 1')})"
    after = f"substr(text, 1 + {offset_sql('j + 1')} + growth)"
    return (
        texts.selectExpr(
            "*",
            f"inline(array({', '.join(map(str, sorted(layouts)))})) AS (i, j, growth, shift)",
        )
        .withColumn("size", expr("length(text) - growth"))
        .filter("size >= 0")
        .selectExpr(
            "block",
            "text",
            "size",
            f"xxhash64(size, i, j, {before}, {between}, {after}) AS signature",
        )
    )


def _repartition_distinct_texts(df: DataFrame) -> DataFrame:
    """Deduplicate the texts and repartition them across all cores.

    Spark cannot predict the later row explosion and would otherwise use too few tasks.
    """
    n_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.select("block", "text").distinct().repartition(n_partitions)


def _join_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Sort-merge join on block and signature.

    Spark estimates the exploded signatures to be no larger than their texts, so it could wrongly broadcast them.
    """
    return left.join(right.hint("merge"), _BUCKET)
