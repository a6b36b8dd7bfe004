"""Sample a corpus to match target token proportions on several margins at once, such as source and language.

Tokens are aggregated per *cell*, a combination of one value from each margin. Iterative proportional fitting (Deming
and Stephan, 1940) then rescales the cells' sampling rates one margin at a time until all targets are met. This
minimizes distortion of the corpus's joint distribution. Fitting never shuffles the documents and uses only built-in
Spark SQL functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from feedmirror.operators.joins import null_safe_join
from feedmirror.session import materialize

_ITERATIONS_PER_JOB = 4
_CELLS_PER_TASK = 100_000
_MAX_RATE = 1e100


@dataclass(frozen=True)
class Margin:
    """Target token proportions for the values of one expression.

    If `weights` is set, the values present in the data are sampled in those proportions and unlisted values are
    excluded. Otherwise each value is weighted by its token count raised to `exponent`: 1 preserves the original
    proportions and 0 makes them uniform.
    """

    value: Column
    weights: Mapping[str | None, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        non_null_weights = {
            name: float(weight)
            for name, weight in self.weights.items()
            if name is not None
        }
        weight_map = map_from_arrays(
            lit(list(non_null_weights)).cast("array<string>"),
            lit(list(non_null_weights.values())),
        )
        return when(value.isNull(), self.weights.get(None, 0.0)).otherwise(
            coalesce(weight_map[value], lit(0.0))
        )


@dataclass(frozen=True)
class Mixture:
    """Samples approximately `fraction` of all `tokens` without replacement.

    A value with fewer tokens than its target is included in full, and the shortfall is redistributed proportionally
    among the other values. Fitting stops when an iteration moves at most a `tolerance` fraction of the sample between
    cells, or after `max_sweeps` iterations. If the margins conflict, the last one takes precedence.

    Null is a regular margin value, and null or negative token counts are treated as zero. A row with no tokens gets
    its cell's probability. Duplicate rows get the same sampling decision. Empty input produces empty output, and other
    columns are preserved unless they are named `probability` or `sampled`.
    """

    tokens: Column
    margins: Sequence[Margin]
    fraction: float
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 48

    def __post_init__(self):
        if not (0 < self.fraction <= 1 and self.margins):
            raise ValueError(
                "a mixture needs a margin and a fraction above 0 and up to 1"
            )

    def sample(self, documents: DataFrame) -> DataFrame:
        """Return the sampled rows with their original columns."""
        return self._draw(documents).filter("sampled").select("row.*")

    def calibrate(self, documents: DataFrame) -> DataFrame:
        """Return all rows with their inclusion `probability` and a `sampled` flag."""
        row = (
            col("row")
            .withField("probability", col("probability"))
            .withField("sampled", col("sampled"))
        )
        return self._draw(documents).select(row.alias("row")).select("row.*")

    @property
    def _keys(self) -> list[str]:
        return [f"margin_{index}" for index in range(len(self.margins))]

    def _draw(self, documents: DataFrame) -> DataFrame:
        """Flag sampled rows by hashing the seed and `doc_id` (token count if null), so retries are deterministic."""
        margin_cols = [
            margin.value.cast("string").alias(key)
            for key, margin in zip(self._keys, self.margins)
        ]
        tokens = greatest(self.tokens, lit(0))
        # Hash before the join so that the second scan counts tokens only for rows with a null id.
        sample_hash = xxhash64("doc_id", when(isnull("doc_id"), tokens), lit(self.seed))
        rows = documents.select(
            struct("*").alias("row"),
            tokens.alias("tokens"),
            sample_hash.alias("draw"),
            *margin_cols,
        )
        cells = self._rake(
            materialize(
                rows.groupBy(*self._keys).agg(
                    F.sum("tokens").cast("double").alias("tokens")
                )
            )
        )
        uniform = shiftrightunsigned("draw", 11) / 2.0**53
        return null_safe_join(rows, cells, self._keys).withColumn(
            "sampled", uniform < col("probability")
        )

    def _rake(self, cells: DataFrame) -> DataFrame:
        """Fit each cell's `probability`: its sampling rate, a product of one factor per margin, capped at 1."""
        n_cells, total_tokens = cells.agg(count("*"), F.sum("tokens")).first()
        token_budget = self.fraction * (total_tokens or 0)
        cell_rates = cells.withColumn("rate", lit(float(self.fraction)))
        for key, margin in zip(self._keys, self.margins):
            cell_rates = null_safe_join(
                cell_rates,
                _compute_token_targets(cells, key, margin, token_budget),
                [key],
            )

        probability = least("rate", lit(1.0))
        rescale = (
            _rescale_single_partition
            if n_cells <= _CELLS_PER_TASK
            else _rescale_distributed
        )
        for _ in range(0, self.max_sweeps, _ITERATIONS_PER_JOB):
            for _ in range(_ITERATIONS_PER_JOB):
                cell_rates = reduce(
                    rescale, self._keys, cell_rates.withColumn("before", probability)
                )
            cell_rates = materialize(cell_rates)
            (token_delta,) = cell_rates.agg(
                F.sum(F.abs(probability - col("before")) * col("tokens"))
            ).first()
            if (token_delta or 0) <= self.tolerance * token_budget:
                break
        return cell_rates.select(*self._keys, probability.alias("probability"))


def _rescale_single_partition(cells: DataFrame, key: str) -> DataFrame:
    """Rescale rates to one margin's targets. On a single partition, any number of these steps runs as one stage."""
    return _rescale_rates(
        cells.coalesce(1), key, _expected_sampled_tokens().over(Window.partitionBy(key))
    )


def _rescale_distributed(cells: DataFrame, key: str) -> DataFrame:
    """Rescale rates to one margin's targets when the cells, even those of a single value, may not fit in one task."""
    totals = cells.groupBy(key).agg(_expected_sampled_tokens().alias("drawn"))
    return materialize(
        _rescale_rates(null_safe_join(cells, totals, [key]), key, col("drawn")).drop(
            "drawn"
        )
    )


def _rescale_rates(cells: DataFrame, key: str, expected_tokens: Column) -> DataFrame:
    factor = coalesce(try_divide(f"target_{key}", expected_tokens), lit(1.0))
    return cells.withColumn("rate", least(col("rate") * factor, lit(_MAX_RATE)))


def _expected_sampled_tokens() -> Column:
    return expr("sum(least(rate, 1D) * tokens)")


def _compute_token_targets(
    cells: DataFrame, key: str, margin: Margin, token_budget: float
) -> DataFrame:
    """Compute the token target for each margin value: `scale` times its weight, capped at its available tokens."""
    totals = cells.groupBy(key).agg(F.sum("tokens").alias("tokens"))
    tokens = col("tokens")
    weight = when(tokens > 0, margin.weight(col(key), tokens)).otherwise(0.0)
    scale = 0.0
    while True:
        is_capped = tokens <= scale * weight
        capped_tokens, uncapped_weight = totals.agg(
            F.sum(when(is_capped, tokens)), F.sum(when(~is_capped, weight))
        ).first()
        next_scale = (
            (token_budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-9):
            return totals.select(
                key, least(tokens, scale * weight).alias(f"target_{key}")
            )
        scale = next_scale
