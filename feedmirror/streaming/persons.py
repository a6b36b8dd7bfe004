"""Maintain a person mirror that is independent of file arrival order and micro-batch boundaries.

The daily load fills nulls from the current mirror. In a stream, that would depend on batch boundaries, so the stream
stores *observations* (the rows as received, in `branch.sightings`) and derives each document's mirror rows from them:

- each personal number seen with the document gets one row; a document that never had a number also gets one;
- an observation without a number applies to all of the document's rows;
- each attribute takes the latest non-null value for that number, falling back to the latest for the document.

Only observations that can still affect the result are retained: at most six per document and number.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    desc,
    explode,
    expr,
    first,
    isnotnull,
    lit,
    row_number,
    when,
)

from feedmirror.functions.text import name_based_uuid
from feedmirror.operators.changes import any_changed, with_known_prefix
from feedmirror.operators.groups import first_per_key
from feedmirror.operators.joins import null_safe_join, look_up
from feedmirror.operators.owners import apply_by_owner
from feedmirror.operators.persons import PERSONS
from feedmirror.plans.apply import captured
from feedmirror.runs import Run, with_audit_columns
from feedmirror.schemas import PERSON_MIRROR
from feedmirror.session import run_in_parallel, materialize
from feedmirror.sources.store import Branch
from feedmirror.sources.versioned import INITIAL_LOAD_ID

_ATTRIBUTE_COLUMNS = ("nk", "nm_f", "nm_i", "nm_o", "ad")
_IDENTITY_KEY = ["hash_dc", "hash"]


def apply_observations(branch: Branch, staged: DataFrame, run: Run, batch: str) -> None:
    """Write a batch's delta and duplicates, then publish the updated mirror. Idempotent on replay."""
    if not branch.sightings.versions():
        branch.sightings.replace(branch.mirror.read_before(batch), INITIAL_LOAD_ID)
    defaults = {
        "nk": lit(None).cast("string"),
        "deleted_flag": lit("N"),
        "default_flag": lit("N"),
    }
    incoming = (
        with_audit_columns(staged, run)
        .withColumns(defaults)
        .select(*PERSON_MIRROR.names)
    )
    latest_dates = materialize(
        staged.groupBy("hash_dc").agg(F.max("date").alias("date"))
    )

    with branch.sightings.split_before(
        batch, latest_dates, may_patch=True
    ) as state_split:
        combined = state_split.affected.unionByName(incoming)
        sightings = materialize(
            apply_by_owner(
                combined,
                "hash_dc",
                lambda df: _compact_observations(df.distinct(), _IDENTITY_KEY),
            )
        )
        branch.sightings.replace(sightings, batch, state_split)
    mirror_rows = materialize(
        _build_mirror_rows(
            materialize(sightings.join(latest_dates, "hash_dc", "left_semi"))
        )
    )

    with branch.mirror.split_before(batch, mirror_rows, may_patch=True) as split:
        merged = materialize(
            PERSONS.newest(
                split.affected.join(latest_dates, "hash_dc", "left_anti").unionByName(
                    mirror_rows
                )
            )
        )
        delta = _classify_changes(
            merged.filter("deleted_flag = 'N'").join(latest_dates, "hash_dc"),
            split.affected,
        )
        with captured(PERSONS, staged, split.affected, run) as changes:
            writes = [
                partial(branch.mirror.prepare, merged, batch, split),
                partial(
                    branch.delta.replace_partition,
                    with_audit_columns(delta, run),
                    batch,
                ),
                partial(
                    branch.duplicates.replace_partition,
                    _assign_duplicate_keys(changes.duplicates, mirror_rows),
                    batch,
                ),
            ]
            branch.mirror.publish(run_in_parallel(branch.spark, writes)[0])


def _compact_observations(sightings: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the latest observation per key, plus the latest with a non-null value for each attribute."""
    roles = array_compact(
        array(
            lit("newest"), *(when(isnotnull(name), name) for name in _ATTRIBUTE_COLUMNS)
        )
    )
    latest_per_role = first_per_key(
        sightings.withColumn("role", explode(roles)),
        [*keys, "role"],
        PERSONS.version_order(),
    )
    return latest_per_role.drop("role").distinct()


def _build_mirror_rows(sightings: DataFrame) -> DataFrame:
    """Build one mirror row per document and personal number."""
    with_number = (
        sightings.filter("hash IS NOT NULL")
        .groupBy(*_IDENTITY_KEY)
        .agg(F.min("gn").alias("gn"))
    )
    without_number = (
        sightings.select("hash_dc").distinct().join(with_number, "hash_dc", "left_anti")
    )
    identities = with_number.unionByName(without_number, allowMissingColumns=True)
    shared = sightings.filter("hash IS NULL").withColumn("is_own", lit(True))
    fallbacks = apply_by_owner(
        sightings, "hash_dc", partial(_compact_observations, keys=["hash_dc"])
    ).withColumn("is_own", lit(False))
    inherited = look_up(
        identities, shared.unionByName(fallbacks).drop("hash", "gn"), ["hash_dc"]
    )
    candidates = (
        sightings.filter("hash IS NOT NULL")
        .withColumn("is_own", lit(True))
        .unionByName(inherited)
    )

    priority_window = Window.partitionBy(*_IDENTITY_KEY).orderBy(
        desc("is_own"), *PERSONS.version_order()
    )
    unbounded_window = priority_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    attributes = {
        name: first(name, ignorenulls=True).over(unbounded_window)
        for name in _ATTRIBUTE_COLUMNS
    }
    filled = candidates.withColumns(
        {**attributes, "place": row_number().over(priority_window)}
    ).filter("place = 1")
    return filled.withColumn("nk", coalesce("nk", name_based_uuid("hash_dc"))).select(
        *PERSON_MIRROR.names
    )


def _classify_changes(df: DataFrame, mirror: DataFrame) -> DataFrame:
    """Convert mirror rows to delta rows: inserts for new or previously deleted documents, updates for address changes."""
    flags = mirror.groupBy("hash_dc").agg(
        *(F.min(name).alias(name) for name in ("deleted_flag", "default_flag"))
    )
    flagged = look_up(
        df.drop("deleted_flag", "default_flag"), flags, ["hash_dc"], "left"
    )
    joined = null_safe_join(
        flagged, with_known_prefix(mirror, _IDENTITY_KEY), _IDENTITY_KEY, "left"
    )
    is_new = expr("deleted_flag IS DISTINCT FROM 'N' OR known_deleted_flag = 'Y'")
    change_type = when(is_new, "I").when(
        isnotnull("known_deleted_flag") & any_changed(["ad"]), "U"
    )
    return joined.withColumns({"dws_act": change_type, "dws_uniact": lit("I")})


def _assign_duplicate_keys(duplicates: DataFrame, mirror_rows: DataFrame) -> DataFrame:
    """For documents new to the mirror, set each duplicate's `nk` to the document's newly assigned key."""
    keys = mirror_rows.groupBy("hash_dc").agg(F.min("nk").alias("new_nk"))
    return look_up(duplicates, keys, ["hash_dc"]).withColumn(
        "nk", expr("IF(deleted_flag IS NULL, new_nk, nk)")
    )
