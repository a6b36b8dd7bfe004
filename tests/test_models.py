import json
import math
import random
import string
from itertools import product
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from feedmirror import schemas
from feedmirror.identity.lookalikes import (
    PROFILE_FIELDS,
    classify_pairs,
    resolve_entities,
)
from feedmirror.models import recipient_anomaly
from feedmirror.models.expected_amount import AmountModel
from feedmirror.models.person_match import (
    MatchModel,
    choose_threshold,
    assign_train_test_split,
)
from feedmirror.queries import models
from feedmirror.session import materialize
from feedmirror.sources.datasets import read_table
from tests.duck import fetch
from tests.rows import payment, person, table, values


def read_quality_metrics(output_dir: Path) -> dict:
    return json.loads(
        "".join(file.read_text() for file in (output_dir / "quality").glob("*.json"))
    )


def test_match_model_has_high_holdout_auc_and_is_order_invariant(
    spark, sample_dir, tmp_path
):
    scores = dict(
        values(
            models.person_match_model(spark, sample_dir, str(tmp_path)),
            "pair_id",
            "score",
        )
    )
    holdout = fetch(
        sample_dir,
        "SELECT pair_id, same_person FROM person_pairs WHERE pair_id % 5 = 0",
    )
    positives, negatives = (
        [scores[pair_id] for pair_id, label in holdout if label == target]
        for target in (1, 0)
    )
    auc = sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )
    assert auc > 0.9
    assert read_quality_metrics(tmp_path)["auc"] == pytest.approx(auc)

    pairs_df = assign_train_test_split(
        read_table(spark, sample_dir, "person_pairs")
    ).repartition(3)
    swapped_df = pairs_df.withColumns(
        {"person_a": col("person_b"), "person_b": col("person_a")}
    )
    model = MatchModel.fit(swapped_df.filter("role = 'train'"))
    assert dict(values(model.score(swapped_df), "pair_id", "score")) == scores

    blank_df = table(
        spark, schemas.PERSON_PAIRS, [{"person_a": {}, "person_b": {"nm_f": ""}}]
    )
    assert 0 < model.score(blank_df).first().score < 1


def test_match_model_fits_without_labels(spark):
    pairs_df = table(
        spark,
        schemas.PERSON_PAIRS,
        [(1, {"dc": "1234"}, {"dc": "1234"}), (2, {"dc": "1234"}, {"dc": "x"})],
    )
    assert values(MatchModel.fit(pairs_df).score(pairs_df), "pair_id", "is_match") == [
        (1, True),
        (2, False),
    ]


def make_person(
    number,
    document,
    surname="Тестова",
    given="Анна",
    patronymic="Пробовна",
    address="ул. Примерная, 1",
):
    """Build a synthetic person record."""
    return person(number, document, address, nm_f=surname, nm_i=given, nm_o=patronymic)


def test_entity_resolution_uses_score_for_two_typos_or_missing_field(spark, sample_dir):
    rows = [
        make_person(None, "a", "Образцова", "Вера"),
        make_person(
            None, "a two slips", "Обрасцова", "Вера", address="ул. Примернная, 1"
        ),
        make_person(None, "b", "Шаблонова", "Галина"),
        make_person(None, "b no address", "Шаблонова", "Галина", address=None),
        make_person(None, "c"),
        make_person(None, "c no patronymic", patronymic=None),
        make_person(None, "c third spelling", patronymic="Пробовно"),
        make_person(None, "d", "Макетова", "Дарья"),
        make_person(None, "d moved", "Макетова", "Дарья", address="пр. Далёкий, 250"),
        make_person(None, "d no address", "Макетова", "Дарья", address=None),
        make_person(
            None, "e namesake", "Макетова", "Дарья", "Эскизовична", "наб. Иная, 77"
        ),
        make_person(None, "f either of them", "Макетова", "Дарья", None, None),
    ]
    model = MatchModel.fit(
        read_table(spark, str(Path(sample_dir).with_name("sf0.1")), "person_pairs"),
        PROFILE_FIELDS,
    )
    entities = dict(
        values(
            resolve_entities(table(spark, schemas.PERSON_MIRROR, rows), model),
            "hash_dc",
            "entity_id",
        )
    )
    assert [entities[row["hash_dc"]][0] for row in rows] == list("aabbcccdddef")


def test_merges_all_accepted_pairs_regardless_of_edit_distance(spark, sample_dir):
    # Synthetic pairs where each field is identical, two edits apart, unrelated, or null on either side.
    rng = random.Random(2)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=12))

    def make_field_pair(variant: int) -> tuple[str | None, str | None]:
        text = random_word()
        return [
            (text, text),
            (text, f"{text[1:]}0"),
            (text, random_word()),
            (text, None),
            (None, text),
        ][variant]

    pairs, rows = [], []
    for pair_id, variants in enumerate(product(range(5), repeat=len(PROFILE_FIELDS))):
        profile_a, profile_b = (
            dict(zip(PROFILE_FIELDS, texts))
            for texts in zip(*map(make_field_pair, variants))
        )
        pairs.append((pair_id, profile_a, profile_b))
        rows += [
            person(None, f"{pair_id} a") | profile_a,
            person(None, f"{pair_id} b") | profile_b,
        ]
    pairs = table(spark, schemas.PERSON_PAIRS, pairs)
    model = MatchModel.fit(
        read_table(spark, str(Path(sample_dir).with_name("sf0.1")), "person_pairs"),
        PROFILE_FIELDS,
    )
    accepted = values(model.score(pairs).filter("score >= 0.6"), "pair_id", "score")
    assert 100 < len(accepted) < 500

    merged_df = resolve_entities(
        table(spark, schemas.PERSON_MIRROR, rows), model, 0.6
    ).filter("hash_dc != entity_id")
    expected = {(f"{pair_id} b", f"{pair_id} a", score) for pair_id, score in accepted}
    assert set(values(merged_df, "hash_dc", "entity_id", "match_score")) == expected
    assert (
        values(classify_pairs(pairs, model, 0.6).filter("is_match"), "pair_id", "score")
        == accepted
    )


def test_threshold_separates_holdout_scores_by_label(spark):
    labeled_scores = (
        [(0.9, 1)] * 8 + [(0.8, 1)] * 3 + [(0.6, 0)] * 4 + [(0.6, 1), (0.2, 0)]
    )
    assert choose_threshold(
        table(spark, "score double, same_person int", labeled_scores)
    ) == pytest.approx(0.7)
    assert choose_threshold(table(spark, "score double, same_person int", [])) == 0.5


def test_merges_near_duplicates_but_not_relatives_or_namesakes(spark, sample_dir):
    rows = [
        make_person("1", "a"),
        make_person("1", "a moved", address="пер. Другой, 99"),
        make_person("2", "b same details", surname=" ТЕСТОВА"),
        make_person(None, "c typo", surname="Тестовва"),
        make_person("4", "d sister", given="Елизавета"),
        make_person("5", "c unreported move", address="пр. Далёкий, 250"),
        make_person(
            "6", "e namesake", patronymic="Эскизовична", address="наб. Иная, 77"
        ),
        make_person(None, "f blank", None, None, None, None),
        make_person(None, "g blank", None, None, None, None),
    ]
    model = MatchModel.fit(
        read_table(spark, sample_dir, "person_pairs"), PROFILE_FIELDS
    )
    resolved_df = resolve_entities(table(spark, schemas.PERSON_MIRROR, rows), model)
    merged = [
        (document, "a", 4)
        for document in (
            "a",
            "a moved",
            "b same details",
            "c typo",
            "c unreported move",
        )
    ]
    unmerged = [
        (document, document, 1)
        for document in ("d sister", "e namesake", "f blank", "g blank")
    ]
    assert (
        values(resolved_df, "hash_dc", "entity_id", "n_clusters") == merged + unmerged
    )


def test_resolves_duplicate_persons_in_unseen_population(spark, sample_dir, tmp_path):
    # Synthetic households whose members share a surname and address. One member of each is duplicated with a typo.
    rng = random.Random(4)

    def random_word() -> str:
        return "".join(rng.choices(string.ascii_lowercase, k=8))

    rows = []
    for household in range(60):
        surname, address = random_word(), random_word()
        for member in range(3):
            rows.append(
                person(
                    random_word(),
                    f"{household}/{member}",
                    address,
                    nm_f=surname,
                    nm_i=random_word(),
                    nm_o=random_word(),
                )
            )
        field = rng.choice(PROFILE_FIELDS)
        typo = rng.choice([rows[-1][field][1:], f" {rows[-1][field].upper()}"])
        rows.append(
            rows[-1]
            | {
                field: typo,
                "hash": rng.choice([None, ""]),
                "hash_dc": f"{household}/2 again",
            }
        )
    table(spark, schemas.PERSON_MIRROR, rows).write.parquet(
        f"{tmp_path}/person_mirror.parquet"
    )
    table(spark, schemas.PERSON_DELTA, rows[:9] * 2).write.parquet(
        f"{tmp_path}/person_delta.parquet"
    )
    read_table(spark, sample_dir, "person_pairs").write.parquet(
        f"{tmp_path}/person_pairs.parquet"
    )

    resolved_df = models.probabilistic_identity_resolution(
        spark, str(tmp_path), str(tmp_path)
    )
    assert (
        read_quality_metrics(tmp_path)["precision"] > 0.8
        and read_quality_metrics(tmp_path)["recall"] > 0.5
    )
    entities = dict(values(resolved_df, "hash_dc", "entity_id"))
    merged = {
        document: entity for document, entity in entities.items() if document != entity
    }
    assert len(entities) == len(rows)
    assert all(document == f"{entity} again" for document, entity in merged.items())
    assert len(merged) >= 0.9 * 60


def test_amount_model_beats_median_baseline_on_new_payments(
    spark, sample_dir, tmp_path
):
    predictions = models.expected_amount_model(
        spark, sample_dir, str(tmp_path)
    ).collect()
    unseen_sql = "SELECT hash_dc, d, vd, sm FROM payment_staging EXCEPT SELECT hash_dc, d, vd, sm FROM payment_mirror"
    assert len(predictions) == len(fetch(sample_dir, unseen_sql))

    [(median,)] = fetch(
        sample_dir, "SELECT median(sm) FROM payment_mirror WHERE deleted_flag = 'N'"
    )
    model_error = sum(min(abs(row.residual), 20_000) for row in predictions) / len(
        predictions
    )
    baseline_error = sum(
        min(abs(row.sm - median), 20_000) for row in predictions
    ) / len(predictions)
    assert model_error < 0.3 * baseline_error
    expected = {
        "n_payments": len(predictions),
        "model_error": model_error,
        "constant_error": baseline_error,
    }
    assert read_quality_metrics(tmp_path) == pytest.approx(expected, rel=1e-3)


def test_amount_model_handles_outliers_and_unseen_recipients(spark, tmp_path):
    history = [payment(sm=sm) for sm in (99.0, 100.0, 100.0, 101.0, 1e300)] + [
        payment(sm=7.0, deleted_flag="Y")
    ] * 9
    AmountModel.fit(table(spark, schemas.PAYMENT_MIRROR, history)).save(str(tmp_path))
    staged = [
        payment(sm=1.0, vd=" a"),
        payment("new document", sm=2.0),
        payment("?", d=None, vd=None, hash=None),
    ]
    predictions_df = AmountModel.load(spark, str(tmp_path)).predict(
        table(spark, schemas.PAYMENT_STAGING, staged)
    )
    assert [
        math.isclose(row.expected_sm, 100, rel_tol=1e-3)
        for row in predictions_df.collect()
    ] == [True] * 3


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    def make_monthly_payments(document: str, **overrides) -> list[dict]:
        payments = [
            payment(document, hash=document, d=f"2020-{month:02d}-01", sm=100.0)
            for month in range(1, 7)
        ]
        return [
            row | {name: series[i] for name, series in overrides.items()}
            for i, row in enumerate(payments)
        ]

    rows = [row for i in range(60) for row in make_monthly_payments(f"ordinary {i}")]
    rows += make_monthly_payments("many offices", po=range(6)) + make_monthly_payments(
        "one tiny amount", sm=[100.0] * 5 + [1.0]
    )
    delta_dfs = table(spark, schemas.PAYMENT_DELTA, []), table(
        spark, schemas.PERSON_DELTA, []
    )
    features_df = materialize(
        recipient_anomaly.build_recipient_features(
            table(spark, schemas.PAYMENT_MIRROR, rows), *delta_dfs
        )
    )
    ranked_df = recipient_anomaly.rank_recipients(
        features_df, recipient_anomaly.fit_tail_distributions(features_df)
    )
    ranking = values(ranked_df, "place", "hash_dc", "main_reason")
    assert ranking[:2] == [
        (1, "many offices", "n_offices"),
        (1, "one tiny amount", "amount_spread"),
    ]
    assert [rank for rank, *_ in ranking[2:]] == [3] * 60


def test_anomaly_scores_and_ranks_match_brute_force(spark, odd_dir):
    ranked = models.recipient_anomaly_model(spark, odd_dir).collect()
    counts_sql = "SELECT hash_dc, count(*), count(DISTINCT po) FROM payment_mirror WHERE deleted_flag = 'N' GROUP BY 1"
    assert sorted(
        (row.hash_dc, row.n_payments, row.n_offices) for row in ranked
    ) == sorted(fetch(odd_dir, counts_sql))

    def compute_surprisal(row, feature: str) -> float:
        buckets = [round(math.log1p(other[feature]) * 50) for other in (row, *ranked)]
        return math.log(
            len(ranked) / sum(bucket >= buckets[0] for bucket in buckets[1:])
        )

    for row in ranked:
        assert row.score == pytest.approx(
            sum(
                compute_surprisal(row, feature)
                for feature in recipient_anomaly.FEATURE_COLUMNS
            ),
            abs=0.05,
        )
        assert row.place == 1 + sum(other.score > row.score for other in ranked)
