"""Predict the expected amount of a payment.

On a log scale, an amount is modelled as the recipient's baseline level for that payment kind plus a monthly
effect, such as indexation. Both are fitted with Tukey's median polish, which is robust to mistyped amounts.
Unseen recipients fall back to progressively broader levels. The model is a set of tables that grows with the
number of recipients, so it is stored and joined, never collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    coalesce,
    col,
    count,
    expr,
    inline,
    least,
    lit,
    max_by,
    median,
    rint,
    signum,
    sinh,
    struct,
    when,
    xxhash64,
)

from feedmirror.functions.dates import parse_year_month
from feedmirror.functions.spelling import normalize_kind
from feedmirror.functions.text import null_if_empty
from feedmirror.operators.changes import live
from feedmirror.operators.joins import look_up
from feedmirror.schemas import PAYMENT_KEY
from feedmirror.session import run_in_parallel, materialize

ERROR_CAP = 20_000

# Grouping columns for each scope, in fallback order from the most predictive to the broadest.
_SCOPES = {
    "series": ("document", "kind"),
    "series_by_number": ("number", "kind"),
    "kind": ("kind",),
    "recipient": ("document",),
}
# Quantising to a 0.01% grid bounds a median's aggregation state for any group size, and keeps it exact on that grid.
_GRID_DECIMALS = 4
# Cap log-scale values so that converting them back to amounts cannot overflow to infinity.
_MAX_LOG_AMOUNT = 710.0


@dataclass(frozen=True)
class AmountModel:
    """Expected amount model. `levels` has one row per scope and subject; `effects` has one per kind and month."""

    levels: DataFrame
    effects: DataFrame

    @classmethod
    def fit(cls, mirror: DataFrame) -> AmountModel:
        payments = _with_features(live(mirror))
        training = materialize(
            payments.select(
                "document", "number", "kind", "month", asinh("sm").alias("size")
            )
        )
        medians = training.groupBy("document", "kind").agg(
            _quantised_median(col("size")).alias("usual")
        )
        monthly = (
            look_up(training, medians, ["document", "kind"])
            .filter("month IS NOT NULL")
            .groupBy("kind", "month")
        )
        effects = materialize(
            monthly.agg(_quantised_median(expr("size - usual")).alias("effect"))
        )

        level = expr("size - coalesce(effect, 0)")
        scope_structs = [
            _observation_struct(scope, _subject_key(columns), level)
            for scope, columns in _SCOPES.items()
        ]
        scope_structs.append(
            _observation_struct("constant", lit(0).cast("long"), col("size"))
        )
        observations = training.join(effects, ["kind", "month"], "left").select(
            inline(array(*scope_structs))
        )
        levels = (
            observations.dropna()
            .groupBy("scope", "subject")
            .agg(_quantised_median(col("level")).alias("level"))
        )
        return cls(levels, effects)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> AmountModel:
        levels = spark.read.schema(
            "subject bigint, level double, scope string"
        ).parquet(f"{path}/levels")
        return cls(
            levels,
            spark.read.schema("kind string, month string, effect double").parquet(
                f"{path}/effects"
            ),
        )

    def save(self, path: str) -> None:
        writes = [
            partial(self.levels.write.partitionBy("scope").parquet, f"{path}/levels"),
            partial(self.effects.write.parquet, f"{path}/effects"),
        ]
        run_in_parallel(self.levels.sparkSession, writes)

    def predict(self, payments: DataFrame) -> DataFrame:
        """Add `expected_sm`, its `residual`, and the baseline `constant_sm` (the overall median)."""
        df = _with_features(payments)
        for scope, columns in _SCOPES.items():
            scope_levels = self._levels_of(scope).toDF("subject", f"level_{scope}")
            df = df.withColumn("subject", _subject_key(columns)).join(
                scope_levels, "subject", "left"
            )

        # Unseen months fall back to the effect of the latest fitted month.
        latest_effects = self.effects.groupBy("kind").agg(
            max_by("effect", "month").alias("latest_effect")
        )
        df = look_up(
            df.join(self.effects, ["kind", "month"], "left"),
            latest_effects,
            ["kind"],
            "left",
        )
        log_amount = coalesce(*(f"level_{scope}" for scope in _SCOPES)) + coalesce(
            "effect", "latest_effect", lit(0)
        )
        baseline_row = self._levels_of("constant").first()
        baseline = lit(baseline_row.level if baseline_row else 0.0)
        return df.select(
            *payments.columns,
            _log_scale_to_amount(coalesce(log_amount, baseline)).alias("expected_sm"),
            _log_scale_to_amount(baseline).alias("constant_sm"),
        ).withColumn("residual", expr("sm - expected_sm"))

    def _levels_of(self, scope: str) -> DataFrame:
        return self.levels.filter(col("scope") == scope).select("subject", "level")


def find_new_payments(staging: DataFrame, mirror: DataFrame) -> DataFrame:
    """Return each staged key that is missing from the mirror, with its minimum non-empty personal number hash."""
    mirror_keys = mirror.select(*PAYMENT_KEY, lit(True).alias("is_known"))
    by_key = (
        staging.select(*PAYMENT_KEY, "hash")
        .unionByName(mirror_keys, allowMissingColumns=True)
        .groupBy(*PAYMENT_KEY)
    )
    key_stats = by_key.agg(
        F.min(null_if_empty("hash")).alias("hash"), count("is_known").alias("n_known")
    )
    return key_stats.filter("n_known = 0").drop("n_known")


def compute_error_metrics(predictions: DataFrame, cap: float = ERROR_CAP) -> DataFrame:
    """Compute the mean absolute error of the model and the constant baseline, clipping each error at `cap`."""

    def capped_mae(prediction_col: str) -> Column:
        return avg(least(F.abs(col("sm") - col(prediction_col)), lit(cap)))

    return predictions.agg(
        count("*").alias("n_payments"),
        capped_mae("expected_sm").alias("model_error"),
        capped_mae("constant_sm").alias("constant_error"),
    )


def _with_features(payments: DataFrame) -> DataFrame:
    """Add the feature columns. IDs are hashed to 64 bits, as a rare collision would only affect two predictions."""
    recipient_ids = {
        "document": xxhash64("hash_dc"),
        "number": when(col("hash") != "", xxhash64("hash")),
    }
    return payments.withColumns(
        {**recipient_ids, "kind": normalize_kind(), "month": parse_year_month("d")}
    )


def _subject_key(columns: tuple[str, ...]) -> Column:
    return when(
        expr(" AND ".join(f"{name} IS NOT NULL" for name in columns)),
        xxhash64(*columns),
    )


def _observation_struct(scope: str, subject: Column, level: Column) -> Column:
    return struct(
        lit(scope).alias("scope"), subject.alias("subject"), level.alias("level")
    )


def _quantised_median(log_amount: Column) -> Column:
    scale = 10**_GRID_DECIMALS
    return median(rint(log_amount * scale)) / scale


def _log_scale_to_amount(log_amount: Column) -> Column:
    return F.round(
        signum(log_amount) * sinh(least(F.abs(log_amount), lit(_MAX_LOG_AMOUNT))), 2
    )
