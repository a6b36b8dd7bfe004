"""Queries that train and save a model, then reload it for scoring."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from feedmirror.identity.lookalikes import (
    PROFILE_FIELDS,
    classify_pairs,
    resolve_entities,
)
from feedmirror.models import expected_amount, person_match, recipient_anomaly
from feedmirror.queries import scratch
from feedmirror.session import run_in_parallel, materialize, create_scratch_folder
from feedmirror.sources.datasets import read_person_versions, read_table, read_tables

log = logging.getLogger(__name__)


def person_match_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train a person matching model on manually labelled candidate pairs and score all pairs.

    Test set metrics are logged and saved alongside the model.
    """
    folder = model_folder or create_scratch_folder(spark, "match-model")
    pairs = person_match.assign_train_test_split(
        read_table(spark, data_dir, "person_pairs")
    )
    person_match.MatchModel.fit(pairs.filter("role = 'train'")).save(f"{folder}/model")
    scored = person_match.MatchModel.load(f"{folder}/model").score(pairs)
    _report_metrics(person_match.quality(scored.filter("role = 'test'")), folder)
    return scored.select("pair_id", "role", "score", "is_match")


def probabilistic_identity_resolution(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Resolve documents into entities, matching persons by learned name and address similarity.

    Manually labelled pairs are split 60/20/20 for training, threshold selection and testing. Test precision and recall
    are logged and saved alongside the model. True matches missed by candidate generation count as false negatives.
    """
    folder = model_folder or create_scratch_folder(spark, "match-model")
    pairs = person_match.assign_train_test_split(
        read_table(spark, data_dir, "person_pairs")
    )
    is_validation = expr("pair_id % 5 = 1")
    person_match.MatchModel.fit(
        pairs.filter("role = 'train'").filter(~is_validation), PROFILE_FIELDS
    ).save(f"{folder}/model")
    model = person_match.MatchModel.load(f"{folder}/model", PROFILE_FIELDS)
    threshold = person_match.choose_threshold(
        model.score(pairs.filter("role = 'train'").filter(is_validation))
    )
    versions = read_person_versions(spark, data_dir)

    def report_test_metrics() -> None:
        test_predictions = classify_pairs(
            pairs.filter("role = 'test'"), model, threshold
        )
        _report_metrics(
            person_match.quality(test_predictions).withColumn(
                "threshold", lit(threshold)
            ),
            folder,
        )

    entities, _ = run_in_parallel(
        spark,
        [lambda: resolve_entities(versions, model, threshold), report_test_metrics],
    )
    return entities


def expected_amount_model(
    spark: SparkSession, data_dir: str, model_folder: str | None = None
) -> DataFrame:
    """Train an amount model on the mirror and return the expected amount and residual for each new staged payment.

    Error metrics for the model and a constant baseline are logged and saved alongside the model.
    """
    folder = model_folder or create_scratch_folder(spark, "amount-model")
    mirror, staging = read_tables(spark, data_dir, "payment_mirror", "payment_staging")
    expected_amount.AmountModel.fit(mirror).save(f"{folder}/model")
    model = expected_amount.AmountModel.load(spark, f"{folder}/model")
    predictions = materialize(
        model.predict(expected_amount.find_new_payments(staging, mirror))
    )
    _report_metrics(expected_amount.compute_error_metrics(predictions), folder)
    return predictions.select("hash_dc", "d", "vd", "sm", "expected_sm", "residual")


def recipient_anomaly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank recipients by anomaly score using amount, office, correction and document features."""
    tables = read_tables(
        spark, data_dir, "payment_mirror", "payment_delta", "person_delta"
    )
    features = materialize(recipient_anomaly.build_recipient_features(*tables))
    tail_distributions = scratch.stored(
        recipient_anomaly.fit_tail_distributions(features), "anomaly-model"
    )
    return recipient_anomaly.rank_recipients(features, tail_distributions)


def _report_metrics(metrics: DataFrame, folder: str) -> None:
    path = f"{folder}/quality"
    metrics.write.json(path)
    log.info("model quality: %s", metrics.sparkSession.read.text(path).first().value)
