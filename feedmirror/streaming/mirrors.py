"""Stream a delta log into a mirror table, handling out-of-order rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
)
from pyspark.sql.streaming import StreamingQuery

from feedmirror.operators.changes import PAYMENTS, KeyedEntity, live
from feedmirror.operators.persons import (
    DEDUP_GROUP_KEY,
    PERSONS,
    latest_per_dedup_group,
    current_persons,
    explode_dedup_groups,
)
from feedmirror.schemas import PERSON_MIRROR, build_schema
from feedmirror.sources.keyed import KeyedTable
from feedmirror.sources.versioned import VersionedTable
from feedmirror.streaming.batches import StreamConfig

_SUM_DECIMAL_TYPE = DecimalType(38, 12)
_AMOUNT_DECIMAL_TYPE = DecimalType(26, 12)

# `exact_sm` sums the amounts that fit the decimal type; `outsized_sm` sums the rest as doubles.
OFFICE_TOTALS = build_schema(
    ["po", "n_payments", "exact_sm", "outsized_sm"],
    po=IntegerType(),
    n_payments=LongType(),
    exact_sm=_SUM_DECIMAL_TYPE,
    outsized_sm=DoubleType(),
)
_LATEST_PERSON_ROWS = build_schema(
    [*PERSON_MIRROR.names, *DEDUP_GROUP_KEY], by_number=BooleanType()
)


def follow_keyed_log(
    log: DataFrame,
    mirror: VersionedTable,
    schedule: StreamConfig,
    entity: KeyedEntity = PAYMENTS,
) -> StreamingQuery:
    """Upsert each micro-batch. Tombstones are retained so a late, older row cannot restore a deleted key."""
    return schedule.start(log, partial(_upsert, entity, mirror))


def follow_office_totals(
    log: DataFrame,
    mirror: VersionedTable,
    totals: VersionedTable,
    schedule: StreamConfig,
) -> StreamingQuery:
    """Upsert each micro-batch and publish per-office totals of non-deleted payments; read them with `office_totals`.

    Totals are updated incrementally: each batch adds the new values of the affected rows and subtracts the old ones.
    Decimal arithmetic prevents rounding errors from accumulating. Totals are recomputed from the full mirror only
    for the first batch and for batches that affect a stored amount too large for the decimal type.
    """

    def process_batch(rows: DataFrame, batch: str) -> None:
        with mirror.split_before(batch, rows, may_patch=True) as split:
            merged = PAYMENTS.merge(split.affected, rows)
            mirror.replace(merged, batch, split)
            retractions = _compute_office_contributions(split.affected, -1)
            if (
                totals.version_before(batch).number
                and retractions.filter("outsized_sm != 0").isEmpty()
            ):
                contributions = (
                    totals.read_before(batch)
                    .union(_compute_office_contributions(merged))
                    .union(retractions)
                )
            else:
                contributions = _compute_office_contributions(mirror.read())
            new_totals = contributions.groupBy("po").agg(
                *(F.sum(name).alias(name) for name in OFFICE_TOTALS.names[1:])
            )
            totals.replace(new_totals.filter("n_payments > 0"), batch)

    return schedule.start(log, process_batch)


def office_totals(totals: VersionedTable) -> DataFrame:
    return totals.read().selectExpr(
        "po", "n_payments", "double(exact_sm) + outsized_sm AS total_sm"
    )


class StreamedPersonMirror:
    """A persisted person mirror that accepts out-of-order log rows.

    A regular mirror drops a row once its personal number moves to another document, so a late row without a number
    would be inserted incorrectly. This mirror stores the latest version per personal number and per document, and
    returns only the rows that a regular mirror would contain.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._winners = KeyedTable(
            spark, path, _LATEST_PERSON_ROWS, key=DEDUP_GROUP_KEY, buckets=buckets
        )

    def start_from(self, mirror: DataFrame) -> None:
        """Bootstrap from a regular mirror, unless a previous run has already written state."""
        if not self._winners.versions():
            self._winners.replace(latest_per_dedup_group(explode_dedup_groups(mirror)))

    def follow(self, log: DataFrame, schedule: StreamConfig) -> StreamingQuery:
        return schedule.start(explode_dedup_groups(PERSONS.versions(log)), self._upsert)

    def read(self) -> DataFrame:
        return current_persons(self._winners.read())

    def _upsert(self, updates: DataFrame, batch: str) -> None:
        with self._winners.split_before(batch, updates, may_patch=True) as split:
            self._winners.replace(
                latest_per_dedup_group(split.affected.unionByName(updates)),
                batch,
                split,
            )


def _upsert(
    entity: KeyedEntity, mirror: VersionedTable, rows: DataFrame, batch: str
) -> None:
    with mirror.split_before(batch, rows, may_patch=True) as split:
        mirror.replace(entity.merge(split.affected, rows), batch, split)


def _compute_office_contributions(payments: DataFrame, sign: int = 1) -> DataFrame:
    """Return each non-deleted payment's signed contribution to its office totals."""
    amount = sign * col("sm")
    decimal_amount = amount.try_cast(_AMOUNT_DECIMAL_TYPE)
    measures = (
        lit(sign),
        coalesce(decimal_amount, lit(0)),
        when(decimal_amount.isNull(), amount).otherwise(0.0),
    )
    return live(payments).select("po", *measures).toDF(*OFFICE_TOTALS.names)
