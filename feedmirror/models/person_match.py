"""Predict whether two person records refer to the same person, using labels from clerical review.

Each field of a pair is classified as equal, nearly equal, different or missing. A logistic regression weights
these comparisons, following Fellegi-Sunter record linkage. Comparisons are symmetric, so the score does not
depend on the order of the two records.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise, product

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    levenshtein,
    lit,
    signum,
    when,
)

from feedmirror.functions.text import normalize_text
from feedmirror.session import cached

COMPARED_FIELDS = ("nm_f", "nm_i", "nm_o", "dc", "ad")
MATCH_THRESHOLD = 0.5

# Outcomes are encoded as the sign of the edit distance, which Spark returns as -1 above the threshold.
_EQUAL, _NEAR, _DIFFERENT = 0, 1, -1
_MAX_EDIT_DISTANCE = 2
_REGULARIZATION = 0.01
_SCORE_DECIMALS = 6


@dataclass(frozen=True)
class MatchModel:
    """Scores rows with the structs `person_a` and `person_b`, which must contain the compared `fields`."""

    regression: LogisticRegressionModel
    fields: tuple[str, ...] = COMPARED_FIELDS

    @classmethod
    def fit(
        cls, reviewed_pairs: DataFrame, fields: tuple[str, ...] = COMPARED_FIELDS
    ) -> MatchModel:
        """Fit the model on pairs labelled by `same_person`.

        The pairs are scanned once and counted by comparison pattern. The optimiser then iterates over at most
        2 * 4^fields rows, sorted deterministically so that a rerun gives the same weights.
        """
        labelled = _compare_fields(reviewed_pairs, fields).withColumn(
            "label", expr("double(same_person = 1)")
        )
        patterns = labelled.dropna(subset="label").groupBy("outcomes", "label").count()
        training = _encode_features(
            patterns.union(
                _build_prior_examples(reviewed_pairs.sparkSession, len(fields))
            ),
            len(fields),
        )
        regression = LogisticRegression(
            weightCol="count", regParam=_REGULARIZATION, tol=1e-4
        )
        with cached(
            training.repartition(1).sortWithinPartitions("outcomes", "label", "count")
        ) as sorted_training:
            return cls(regression.fit(sorted_training), fields)

    @classmethod
    def load(cls, path: str, fields: tuple[str, ...] = COMPARED_FIELDS) -> MatchModel:
        return cls(LogisticRegressionModel.load(path), fields)

    def save(self, path: str) -> None:
        self.regression.save(path)

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add `score`, the estimated match probability, and `is_match`."""
        scored = self._weigh(_compare_fields(pairs, self.fields)).select(
            *pairs.columns, "score"
        )
        return scored.withColumn("is_match", col("score") >= MATCH_THRESHOLD)

    def least_agreements(
        self, spark: SparkSession, min_score: float
    ) -> dict[frozenset[str], list[frozenset[str]]]:
        """Return the minimal sets of fields that must agree for a match, keyed by the fields present in both records.

        Every pair that reaches `min_score` is equal or nearly equal in all fields of one of these sets.
        """
        patterns = spark.range(0, 1, numPartitions=1)
        for name in self.fields:
            patterns = patterns.withColumn(
                name, explode(lit([_EQUAL, _NEAR, _DIFFERENT, None]))
            )
        agreements = defaultdict(set)
        scored = self._weigh(patterns.select(array(*self.fields).alias("outcomes")))
        for outcomes, score in scored.select("outcomes", "score").collect():
            if score >= min_score:
                present = {
                    name: outcome
                    for name, outcome in zip(self.fields, outcomes)
                    if outcome is not None
                }
                agreements[frozenset(present)].add(
                    frozenset(name for name in present if present[name] != _DIFFERENT)
                )
        return {
            shared_fields: sorted(
                (
                    fields
                    for fields in sets
                    if not any(other < fields for other in sets)
                ),
                key=sorted,
            )
            for shared_fields, sets in agreements.items()
        }

    def _weigh(self, comparisons: DataFrame) -> DataFrame:
        predictions = self.regression.transform(
            _encode_features(comparisons, len(self.fields))
        )
        return predictions.withColumn(
            "score", F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
        )


def assign_train_test_split(pairs: DataFrame, test_every: int = 5) -> DataFrame:
    """Add `role`. One in `test_every` reviewed pairs is held out as `test`; the rest are `train` or `unreviewed`."""
    is_test = col("pair_id") % test_every == 0
    role = (
        when(isnull("same_person"), "unreviewed")
        .when(is_test, "test")
        .otherwise("train")
    )
    return pairs.withColumn("role", role)


def choose_threshold(scored: DataFrame) -> float:
    """Return the best match threshold for these held-out labelled pairs, with `MATCH_THRESHOLD` as the lower bound.

    A false merge is worse than a missed one, so the metric is F0.5, which weights precision twice as much as recall.
    The threshold is the midpoint between the lowest accepted score and the highest rejected score.
    """
    # There is at most one score per comparison pattern, so the counts are safe to collect.
    counts = (
        scored.groupBy("score")
        .agg(count_if(col("same_person") == 1), count("*"))
        .collect()
    )
    total_pos = sum(n_pos for _, n_pos, _ in counts)
    best = (0.0, -MATCH_THRESHOLD)
    true_pos = 0
    predicted_pos = 0
    for (score, n_pos, n_pairs), (next_score, *_) in pairwise(
        [*sorted(counts, reverse=True), (0.0,)]
    ):
        true_pos = true_pos + n_pos
        predicted_pos = predicted_pos + n_pairs
        if score >= MATCH_THRESHOLD:
            best = max(
                best,
                (
                    true_pos / (predicted_pos + total_pos / 4),
                    -max((score + next_score) / 2, MATCH_THRESHOLD),
                ),
            )
    return -best[1]


def quality(scored: DataFrame) -> DataFrame:
    """Return one row with `n_pairs`, `auc`, `precision` and `recall` for the scored pairs that have a label."""
    per_score = scored.groupBy("score", "is_match").agg(
        expr("count_if(same_person = 1) AS same"),
        expr("count_if(same_person != 1) AS other"),
    )
    # There is at most one score per comparison pattern, so the window needs no partition key.
    negatives_below = F.sum("other").over(Window.orderBy("score")) - col("other") / 2
    return per_score.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(same + other), 0) AS n_pairs",
        "try_divide(sum(same * outranked), double(sum(same)) * sum(other)) AS auc",
        "try_divide(sum(IF(is_match, same, 0)), sum(IF(is_match, same + other, 0))) AS precision",
        "try_divide(sum(IF(is_match, same, 0)), sum(same)) AS recall",
    )


def _compare_fields(pairs: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add `outcomes`, an array with one comparison result per field (null if either side is blank)."""

    def compare_field(name: str) -> Column:
        left = normalize_text(f"person_a.{name}")
        right = normalize_text(f"person_b.{name}")
        return when(left == right, _EQUAL).otherwise(
            signum(levenshtein(left, right, _MAX_EDIT_DISTANCE)).cast("int")
        )

    return pairs.withColumn("outcomes", array(*map(compare_field, fields)))


def _encode_features(comparisons: DataFrame, n_fields: int) -> DataFrame:
    """Add `features`, a one-hot encoding of each field's comparison outcome."""
    categories = product(range(n_fields), (_EQUAL, _NEAR, _DIFFERENT))
    indicators = (
        expr(f"double(outcomes[{field}] <=> {outcome})")
        for field, outcome in categories
    )
    return comparisons.withColumn("features", array_to_vector(array(*indicators)))


def _build_prior_examples(spark: SparkSession, n_fields: int) -> DataFrame:
    """Build one all-equal match and one all-different non-match as a prior, so training works with few labels."""
    outcomes = f"array_repeat(IF(id = 1, {_EQUAL}, {_DIFFERENT}), {n_fields})"
    return spark.range(0, 2, numPartitions=1).selectExpr(outcomes, "double(id)", "1L")
