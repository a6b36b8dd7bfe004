"""Rank recipients by how anomalous their payments and records are.

Each feature value is compared with that feature's distribution over all recipients. Its `surprise` is the
negative log of the empirical right-tail probability, and the anomaly score is the sum over all features
(Li et al., "ECOD", 2022). This needs no labels or tuning, and shows a reviewer which feature drove the score.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    log,
    max_by,
    struct,
)

from feedmirror.operators.changes import live
from feedmirror.operators.joins import null_safe_join, look_up

FEATURE_COLUMNS = (
    "n_payments",
    "amount_spread",
    "amount_excess",
    "n_offices",
    "n_corrections",
    "n_log_changes",
    "n_other_numbers",
    "n_other_documents",
)

# Features are binned in steps of 2%, which limits the model to a few thousand rows per feature.
_BIN_EXPR = "rint(log1p(value) * 50) AS step"
_SCORE_DECIMALS = 2


def build_recipient_features(
    payment_mirror: DataFrame, payment_delta: DataFrame, person_delta: DataFrame
) -> DataFrame:
    """Build one feature row per document with an active payment.

    `amount_spread` is the largest log ratio between two of its amounts of the same kind, and `amount_excess` is the
    largest log-scale excess of an amount over that kind's geometric mean. `n_corrections` counts payments stored
    with more than one amount, and `n_log_changes` counts the updates and deletes logged for the document.
    """
    payments = live(payment_mirror).withColumn("size", asinh(F.abs("sm")))
    kind_means = payments.groupBy("vd").agg(F.round(avg("size"), 6).alias("usual"))
    series_stats = payments.groupBy("hash_dc", "vd").agg(
        count("*").alias("n_payments"),
        F.min("size").alias("least"),
        F.max("size").alias("most"),
        (count("d") - count_distinct("d")).alias("n_corrections"),
    )
    amount_stats = (
        null_safe_join(series_stats, kind_means, ["vd"])
        .groupBy("hash_dc")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            expr("round(max(most - least), 3) AS amount_spread"),
            expr("round(greatest(max(most - usual), 0), 3) AS amount_excess"),
            F.sum("n_corrections").alias("n_corrections"),
        )
    )
    offices = payments.groupBy("hash_dc").agg(count_distinct("po").alias("n_offices"))
    changes = (
        payment_delta.filter("dws_act IN ('U', 'D')")
        .groupBy("hash_dc")
        .agg(count("*").alias("n_log_changes"))
    )

    identifiers = person_delta.select("hash_dc", "hash").union(
        payments.select("hash_dc", "hash")
    )
    id_pairs = identifiers.filter("hash != ''").distinct()
    document_counts = id_pairs.groupBy("hash").agg(
        (count("*") - 1).alias("other_documents")
    )
    id_stats = (
        look_up(id_pairs, document_counts, ["hash"])
        .groupBy("hash_dc")
        .agg(
            (count("*") - 1).alias("n_other_numbers"),
            F.max("other_documents").alias("n_other_documents"),
        )
    )
    features = (
        amount_stats.join(offices, "hash_dc")
        .join(changes, "hash_dc", "left")
        .join(id_stats, "hash_dc", "left")
    )
    return features.select("hash_dc", *FEATURE_COLUMNS).fillna(0)


def fit_tail_distributions(features: DataFrame) -> DataFrame:
    """Compute `surprise`, the negative log right-tail probability, for each feature and bin."""
    counts = _bin_features(features).groupBy("trait", "step").count()
    feature_window = Window.partitionBy("trait")
    tail_window = feature_window.orderBy(desc("step"))
    surprise = log(
        F.sum("count").over(feature_window) / F.sum("count").over(tail_window)
    )
    return counts.select(
        "trait", "step", F.round(surprise, _SCORE_DECIMALS).alias("surprise")
    )


def rank_recipients(features: DataFrame, tails: DataFrame) -> DataFrame:
    """Add `score`, `main_reason` and `place` (1 is the most anomalous) for the recipients `tails` was fitted on."""
    scores = (
        _bin_features(features)
        .join(tails, ["trait", "step"])
        .groupBy("hash_dc")
        .agg(
            F.round(F.sum("surprise"), _SCORE_DECIMALS).alias("score"),
            max_by("trait", struct("surprise", "trait")).alias("main_reason"),
        )
    )
    # Rank the few thousand distinct rounded scores to avoid a global sort of the recipients.
    n_higher = F.sum("count").over(Window.orderBy(desc("score"))) - col("count")
    ranks = (
        scores.groupBy("score").count().select("score", (n_higher + 1).alias("place"))
    )
    ranked = look_up(features.join(scores, "hash_dc"), ranks, ["score"])
    return ranked.select("hash_dc", "place", "score", "main_reason", *FEATURE_COLUMNS)


def _bin_features(features: DataFrame) -> DataFrame:
    return features.unpivot(
        "hash_dc", list(FEATURE_COLUMNS), "trait", "value"
    ).selectExpr("hash_dc", "trait", _BIN_EXPR)
