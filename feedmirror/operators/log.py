"""Delta log queries: point-in-time state, version history, retraction repairs and drift detection."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, isnull, lag, lit, when

from feedmirror.functions.aggregates import (
    descending_timestamp_key,
    nulls_last_sort_key,
)
from feedmirror.operators.changes import (
    Entity,
    KeyedEntity,
    any_changed,
    with_known_prefix,
)
from feedmirror.operators.groups import first_per_key
from feedmirror.operators.history import build_validity_periods
from feedmirror.operators.joins import null_safe_join, prefilter_by_keys
from feedmirror.operators.owners import apply_by_owner
from feedmirror.operators.persons import DEDUP_GROUP_KEY, PERSONS, explode_dedup_groups


def state_as_of(
    entity: Entity, mirror: DataFrame, log: DataFrame, as_of: str
) -> DataFrame:
    """Reconstruct the mirror at `as_of` from an older mirror and the subsequent log."""
    return entity.newest(_versions_until(entity, mirror, log, as_of))


def version_history(entity: KeyedEntity, log: DataFrame) -> DataFrame:
    """Return each key's successive states with their validity periods."""
    return build_validity_periods(
        entity.versions(log),
        entity.key,
        [*entity.tracked, "deleted_flag"],
        "insert_date",
    )


def compact_log(entity: KeyedEntity, log: DataFrame) -> DataFrame:
    """Drop duplicate rows, and unchanged rows superseded by a later row with the same key."""
    latest = log.groupBy(*entity.key).agg(F.max("insert_date").alias("insert_date"))
    latest_unchanged = null_safe_join(
        log.filter("dws_act IS NULL").distinct(), latest, latest.columns, "left_semi"
    )
    return log.filter("dws_act IS NOT NULL").distinct().unionByName(latest_unchanged)


def net_changes(
    entity: KeyedEntity, mirror: DataFrame, log: DataFrame, since: str, until: str
) -> DataFrame:
    """Return the net insert, update or delete per key between the active rows at `since` and at `until`.

    Changes that cancel out are omitted. Each tracked column appears twice, with the old value prefixed `known_`.
    """
    versions = _versions_until(entity, mirror, log, until)
    is_earlier = col("insert_date") <= since
    affected = prefilter_by_keys(versions, versions.filter(~is_earlier), entity.key)
    states = _best_versions(
        entity, affected, entity.key, earlier=is_earlier, later=lit(True)
    )
    was_active = col("earlier.deleted_flag").eqNullSafe("N")
    is_active = col("later.deleted_flag") == "N"
    before = {
        f"known_{name}": when(was_active, col("earlier")[name])
        for name in entity.tracked
    }
    after = {name: col("later")[name] for name in (*entity.tracked, "insert_date")}
    action = (
        when(~was_active, when(is_active, "I"))
        .when(~is_active, "D")
        .when(any_changed(entity.tracked), "U")
    )
    labelled = states.withColumns(before | after).select(
        action.alias("dws_act"), *entity.key, *before, *after
    )
    return labelled.filter("dws_act IS NOT NULL")


def compute_retraction_repairs(
    entity: KeyedEntity, mirror: DataFrame, log: DataFrame, load_date: str
) -> DataFrame:
    """Compute the changes to the current state needed to roll back one load date.

    A key whose latest version came from that load is restored to its latest remaining version, or removed.
    """
    affected = _find_keys_with_retracted_winner(
        entity, _flag_retracted_versions(entity, mirror, log, load_date), entity.key
    )
    columns = (
        name if name in entity.key else col("remaining")[name].alias(name)
        for name in mirror.columns
    )
    return affected.select(
        expr("IF(remaining IS NULL, 'remove', 'restore') AS repair"), *columns
    )


def compute_person_retraction_repairs(
    mirror: DataFrame, log: DataFrame, load_date: str
) -> DataFrame:
    """Compute retraction repairs for persons: one per personal number, or per document for rows without one.

    Also restores a row without a number that was superseded when the load supplied a number for its document.
    """
    should_restore = expr(
        "remaining IS NOT NULL AND (by_number OR remaining.hash IS NULL)"
    )
    repair = when(should_restore, "restore").when(
        expr("by_number OR retracted.hash IS NULL"), "remove"
    )

    def build_repair_column(name: str) -> Column:
        removed_key = col("retracted")[name] if name in ("hash", "hash_dc") else None
        return (
            when(should_restore, col("remaining")[name])
            .otherwise(removed_key)
            .alias(name)
        )

    candidates = explode_dedup_groups(
        _flag_retracted_versions(PERSONS, mirror, log, load_date)
    )
    affected = _find_keys_with_retracted_winner(PERSONS, candidates, DEDUP_GROUP_KEY)
    return affected.select(
        repair.alias("repair"), *map(build_repair_column, mirror.columns)
    ).filter("repair IS NOT NULL")


def find_mirror_drift(
    entity: KeyedEntity, mirror: DataFrame, log: DataFrame
) -> DataFrame:
    """Find keys whose latest log entry is `missing` from the mirror or differs from it (`stale` or `ahead`)."""
    compare_cols = [*entity.tracked, "deleted_flag"]
    is_missing = isnull("known_insert_date")
    status = (
        when(is_missing, "missing")
        .when(expr("known_insert_date > insert_date"), "ahead")
        .otherwise("stale")
    )
    differing_cols = concat_ws(
        ",", *(when(any_changed([name]), name) for name in compare_cols)
    )
    return (
        null_safe_join(
            entity.rebuild(log),
            with_known_prefix(mirror, entity.key),
            entity.key,
            "left",
        )
        .filter(is_missing | any_changed(compare_cols))
        .select(
            *entity.key,
            status.alias("status"),
            when(~is_missing, differing_cols).alias("differing"),
            col("insert_date").alias("log_stamp"),
            col("known_insert_date").alias("mirror_stamp"),
        )
    )


def find_inconsistent_labels(
    entity: KeyedEntity, mirror: DataFrame, log: DataFrame
) -> DataFrame:
    """Find log entries whose change label contradicts their key's previous state, with the reason in `problem`.

    Updates with no visible change are not reported, because the log stores values after null filling. Neither are
    inserts with a null key column, which a load cannot match. If a key's only prior state is a mirror row
    timestamped after all its log entries, the label cannot be validated and the problem is `wrong_clock`.
    """
    version_key = [*entity.key, "insert_date"]
    log_versions = entity.versions(log).withColumn("is_logged", lit(True))
    versions = mirror.withColumn("is_logged", lit(False)).unionByName(log_versions)
    previous = apply_by_owner(versions, entity.owner, partial(_previous_states, entity))

    was_active = col("known_deleted_flag").eqNullSafe("N")
    label = col("dws_act")
    problem = (
        when(
            expr("known_deleted_flag IS NULL AND last_stamp > last_logged"),
            "wrong_clock",
        )
        .when(was_active & (label == "I") & entity.has_whole_key, "insert_of_live_row")
        .when(~was_active & ~label.eqNullSafe("I"), "missing_insert")
        .when(label.isNull() & any_changed(entity.tracked), "unlabelled_update")
    )
    labels = log.select("dws_job", *version_key, "dws_act", *entity.tracked)
    entries = apply_by_owner(labels, entity.owner, lambda df: df.distinct())
    checked = null_safe_join(entries, previous, version_key).select(
        "dws_job", *version_key, "dws_act", problem.alias("problem")
    )
    return checked.filter("problem IS NOT NULL").distinct()


def _previous_states(entity: KeyedEntity, versions: DataFrame) -> DataFrame:
    """Return the previous (`known_`) state per logged key and timestamp, plus `last_stamp` and `last_logged`."""
    version_key = [*entity.key, "insert_date"]
    key_window = Window.partitionBy(*entity.key)
    key_stats = {
        "last_stamp": F.max("insert_date").over(key_window),
        "last_logged": F.max(when(col("is_logged"), col("insert_date"))).over(
            key_window
        ),
        "any_logged": F.max("is_logged").over(key_window),
    }
    per_source = first_per_key(
        versions, [*version_key, "is_logged"], entity.version_order()
    ).withColumns(key_stats)
    states = first_per_key(
        per_source.filter("any_logged"), version_key, entity.version_order()
    )
    ordered_window = key_window.orderBy("insert_date")
    previous = (
        lag(name).over(ordered_window).alias(f"known_{name}")
        for name in (*entity.tracked, "deleted_flag")
    )
    return states.select(*version_key, *previous, "last_stamp", "last_logged")


def _versions_until(
    entity: Entity, mirror: DataFrame, log: DataFrame, as_of: str
) -> DataFrame:
    return mirror.unionByName(entity.versions(log)).filter(col("insert_date") <= as_of)


def _best_versions(
    entity: Entity, versions: DataFrame, keys: Sequence[str], **conditions: Column
) -> DataFrame:
    """Return each key's top-ranked version per named condition, as a struct. Smaller structs rank higher."""
    sort_key = nulls_last_sort_key(
        "age", *entity.tie_breakers, "dws_job", "insert_date"
    )
    aggregates = (
        F.min(when(condition, sort_key)).alias(name)
        for name, condition in conditions.items()
    )
    return (
        versions.withColumn("age", descending_timestamp_key("insert_date"))
        .groupBy(*keys)
        .agg(*aggregates)
    )


def _flag_retracted_versions(
    entity: Entity, mirror: DataFrame, log: DataFrame, load_date: str
) -> DataFrame:
    """Return all versions, setting `is_retracted` on those logged for `load_date`."""
    is_from_load = col("date") == load_date
    remaining = mirror.unionByName(
        entity.versions(log.filter(~is_from_load))
    ).withColumn("is_retracted", lit(False))
    return remaining.unionByName(
        entity.versions(log.filter(is_from_load)).withColumn("is_retracted", lit(True))
    )


def _find_keys_with_retracted_winner(
    entity: Entity, flagged_versions: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Find keys where a `retracted` version outranks every `remaining` version, or where none remains."""
    affected = prefilter_by_keys(
        flagged_versions, flagged_versions.filter("is_retracted"), keys
    )
    best = _best_versions(
        entity,
        affected,
        keys,
        retracted=col("is_retracted"),
        remaining=~col("is_retracted"),
    )
    return best.filter("remaining IS NULL OR retracted < remaining")
