"""Change data capture (CDC) for a table with one key: classify a load against the mirror and merge it in.

The *mirror* is the current state. The *delta* has one row per key and load, labelled with its change type, and
the *duplicates* are all rows that share a key within one load.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    inline_outer,
    isnull,
    lit,
    row_number,
    struct,
    when,
)

from feedmirror.operators.groups import first_per_key, latest_first_order
from feedmirror.operators.hot_keys import HotKeys
from feedmirror.operators.joins import null_safe_join
from feedmirror.operators.owners import apply_by_owner, is_large
from feedmirror.runs import Run, with_audit_columns
from feedmirror.schemas import PAYMENT_FIELDS, PAYMENT_KEY

AUDIT_COLUMNS = ("dws_job", "insert_date", "date")


@dataclass(frozen=True)
class ChangeSet:
    """The changes from one load. All outputs derive from `shared_steps`, so cache those when writing several outputs.

    `merged` is the mirror with the delta applied, if it was computed as part of the capture.
    """

    delta: DataFrame
    duplicates: DataFrame
    shared_steps: tuple[DataFrame, ...]
    merged: DataFrame | None = None


@dataclass(frozen=True, kw_only=True)
class Entity(ABC):
    """Defines how records of one type are compared and merged.

    Loads are incremental by default, so a missing row does not imply a delete. With `full_snapshots`, every load
    is a complete snapshot and active rows missing from it are deleted.
    """

    name: str
    full_snapshots: bool = False

    @property
    @abstractmethod
    def tie_breakers(self) -> tuple[str, ...]:
        """The columns that break ties between versions with the same timestamp, in ascending order."""

    @abstractmethod
    def capture(self, staged: DataFrame, mirror: DataFrame, run: Run) -> ChangeSet:
        """Label the rows of one load with their change type and deduplicate them."""

    @abstractmethod
    def versions(self, log: DataFrame) -> DataFrame:
        """Convert delta rows to the mirror schema."""

    @abstractmethod
    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest versions, which make up the current state."""

    def capture_for_merge(
        self, staged: DataFrame, mirror: DataFrame, run: Run
    ) -> ChangeSet:
        """Like `capture`, for a load that is then merged into the same mirror."""
        return self.capture(staged, mirror, run)

    def version_order(self) -> list[Column]:
        return latest_first_order(*self.tie_breakers, "dws_job")

    def merge(self, mirror: DataFrame, log: DataFrame) -> DataFrame:
        """Upsert delta rows. The latest version replaces the whole row, and a delete leaves a tombstone."""
        return self.newest(mirror.unionByName(self.versions(log)))

    def rebuild(self, log: DataFrame) -> DataFrame:
        """Rebuild the mirror from the change log alone."""
        return self.newest(self.versions(log))


@dataclass(frozen=True, kw_only=True)
class KeyedEntity(Entity):
    """An entity whose rows consist of `fields`, are identified by `key`, and update when a `tracked` field changes.

    `tie_order` breaks ties between versions with the same timestamp. It defaults to the non-key fields.
    """

    fields: tuple[str, ...]
    key: tuple[str, ...]
    tracked: tuple[str, ...]
    tie_order: tuple[str, ...] | None = None

    @property
    def owner(self) -> str:
        """The key column used to partition large tables in a shuffle."""
        return self.key[0]

    @property
    def has_whole_key(self) -> Column:
        return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in self.key))

    @property
    def values(self) -> tuple[str, ...]:
        return tuple(name for name in self.fields if name not in self.key)

    @property
    def tie_breakers(self) -> tuple[str, ...]:
        return self.tie_order or (*self.values, "deleted_flag")

    def match(self, staged: DataFrame, mirror: DataFrame) -> DataFrame:
        """Add the mirror's `known_` columns and the change type `dws_act`. `staged` must have an `insert_date`."""
        return self._label(self._with_known(staged, mirror))

    def capture(self, staged: DataFrame, mirror: DataFrame, run: Run) -> ChangeSet:
        incoming = with_audit_columns(staged, run).select(*AUDIT_COLUMNS, *self.fields)
        hot = HotKeys.find(incoming, self.key)
        labelled = with_audit_columns(
            self._match_and_rank(
                incoming.filter(~hot.is_hot), mirror.filter(~hot.is_hot)
            ),
            run,
        )
        if hot:
            labelled = labelled.unionByName(
                self._count_hot_keys(incoming, mirror, hot), allowMissingColumns=True
            )

        delta = labelled.filter("place = 1").select(*self._delta_columns)
        if hot:
            unranked = labelled.filter("place IS NULL").select(*self._delta_columns)
            delta = delta.union(
                first_per_key(unranked, self.key, self._survivor_order())
            )
            if self.full_snapshots:
                deletes = get_snapshot_deletes(
                    unranked.select(*self.key).distinct(),
                    mirror.filter(hot.is_hot),
                    run,
                )
                delta = delta.union(deletes.select(*self._delta_columns))
        return ChangeSet(
            delta,
            labelled.filter("group_size > 1").select(*self._delta_columns),
            shared_steps=(labelled,),
        )

    def capture_for_merge(
        self, staged: DataFrame, mirror: DataFrame, run: Run
    ) -> ChangeSet:
        """Capture changes. For a large incremental load, also compute the merged mirror in the same shuffle."""
        if self.full_snapshots or not is_large(staged, mirror):
            return self.capture(staged, mirror, run)
        incoming = with_audit_columns(staged, run).select(*AUDIT_COLUMNS, *self.fields)
        hot = HotKeys.find(incoming, self.key)
        resolved = apply_by_owner(
            self._beside_known(incoming, mirror).filter(~hot.is_hot),
            self.owner,
            self._settle,
        )
        delta = resolved.filter("is_sent AND place = 1").select(*self._delta_columns)
        duplicates = resolved.filter("is_sent AND group_size > 1").select(
            *self._delta_columns
        )
        merged = resolved.filter("is_newest").select(*mirror.columns)
        if not hot:
            return ChangeSet(delta, duplicates, (resolved,), merged)
        hot_changes = self.capture(
            staged.filter(hot.is_hot), mirror.filter(hot.is_hot), run
        )
        merged = merged.unionByName(
            self.merge(mirror.filter(hot.is_hot), hot_changes.delta)
        )
        shared_steps = (resolved, *hot_changes.shared_steps)
        return ChangeSet(
            delta.union(hot_changes.delta),
            duplicates.union(hot_changes.duplicates),
            shared_steps,
            merged,
        )

    def versions(self, log: DataFrame) -> DataFrame:
        return log.select(
            "dws_job",
            soft_delete_flag().alias("deleted_flag"),
            "insert_date",
            *self.fields,
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        return apply_by_owner(
            versions,
            self.owner,
            lambda df: first_per_key(df, self.key, self.version_order()),
        )

    def _match_and_rank(self, incoming: DataFrame, mirror: DataFrame) -> DataFrame:
        """Match and rank incoming rows. A join shuffles on all its keys; a union needs just one shuffle, on `owner`."""
        if not (self.full_snapshots or is_large(incoming, mirror)):
            return self._rank(self.match(incoming, mirror))
        match_fn = self._match_snapshot if self.full_snapshots else self._match_load
        return apply_by_owner(
            self._beside_known(incoming, mirror),
            self.owner,
            lambda df: self._rank(match_fn(df)),
        )

    def _beside_known(self, incoming: DataFrame, mirror: DataFrame) -> DataFrame:
        """Union the incoming rows with the mirror rows, whose non-key columns are packed into the `known` struct."""
        prefixed = with_known_prefix(mirror, self.key)
        packed = prefixed.select(
            *self.key, struct(*prefixed.drop(*self.key).columns).alias("known")
        )
        return incoming.unionByName(packed, allowMissingColumns=True).withColumn(
            "is_sent", isnull("known")
        )

    def _settle(self, combined: DataFrame) -> DataFrame:
        """Return labelled, ranked incoming rows and the mirror rows still current. One row per key has `is_newest`."""
        key_window = Window.partitionBy(*self.key)
        is_incoming = col("is_sent")
        with_known = combined.withColumn(
            "all_known", collect_list("known").over(key_window)
        )
        # Match each mirror row with itself, so that filling nulls restores its columns from the struct.
        matches = when(~is_incoming, array("known")).when(
            self.has_whole_key, col("all_known")
        )
        labelled = self._label(with_known.select("*", inline_outer(matches)))
        flagged = labelled.withColumn(
            "deleted_flag", when(is_incoming, soft_delete_flag())
        )
        filled = fill_nulls_from_mirror(
            flagged, [*self.values, "dws_job", "insert_date", "deleted_flag"]
        )

        rank_window = key_window.orderBy(is_incoming.desc(), *self._survivor_order())
        count_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        ranked = filled.select(
            *self._delta_columns,
            "deleted_flag",
            "is_sent",
            count_if(is_incoming).over(count_window).alias("group_size"),
            row_number().over(rank_window).alias("place"),
        )
        version_window = key_window.orderBy(
            is_incoming & (col("place") > 1), *self.version_order()
        )
        return ranked.withColumn(
            "is_newest", row_number().over(version_window) == 1
        ).filter("is_sent OR is_newest")

    def _match_load(self, combined: DataFrame) -> DataFrame:
        """Compute the same result as `match` from the union of incoming and `known` rows."""
        df = combined.withColumn(
            "known", collect_list("known").over(Window.partitionBy(*self.key))
        )
        return self._label(
            df.filter("is_sent").select(
                "*", inline_outer(when(self.has_whole_key, col("known")))
            )
        )

    def _match_snapshot(self, combined: DataFrame) -> DataFrame:
        """Like `_match_load`, but with null-safe keys and a delete for each active row missing from the snapshot."""
        window = Window.partitionBy(*self.key)
        df = combined.withColumns(
            {
                "known": F.max("known").over(window),
                "any_sent": F.max("is_sent").over(window),
            }
        )
        matched = df.select("*", "known.*").filter(
            "is_sent OR (NOT any_sent AND known_deleted_flag = 'N')"
        )
        return self._label(matched).withColumn(
            "dws_act", expr("IF(is_sent, dws_act, 'D')")
        )

    def _rank(self, matched: DataFrame) -> DataFrame:
        """Return delta rows with their key's `group_size` and rank (`place`). Shares one shuffle with matching."""
        rank_window = Window.partitionBy(*self.key).orderBy(*self._survivor_order())
        count_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return fill_nulls_from_mirror(matched, self.values).select(
            *self._delta_columns,
            count("*").over(count_window).alias("group_size"),
            row_number().over(rank_window).alias("place"),
        )

    def _count_hot_keys(
        self, incoming: DataFrame, mirror: DataFrame, hot: HotKeys
    ) -> DataFrame:
        """Return delta rows with their key's `group_size` for hot keys, which have too many rows for a window."""
        hot_rows = incoming.filter(hot.is_hot)
        group_sizes = hot_rows.groupBy(*self.key).agg(count("*").alias("group_size"))
        matched = hot.join(
            hot_rows, self._with_known(group_sizes, mirror.filter(hot.is_hot))
        )
        return fill_nulls_from_mirror(self._label(matched), self.values).select(
            *self._delta_columns, "group_size"
        )

    def _with_known(self, df: DataFrame, mirror: DataFrame) -> DataFrame:
        """Left join the mirror's `known_` columns. A key containing a null never matches, so it is always an insert.

        Full snapshots use a null-safe join instead, or the same row would be both inserted and deleted in one load.
        """
        prefixed = with_known_prefix(mirror, self.key)
        if self.full_snapshots:
            return null_safe_join(df, prefixed, self.key, "left")
        return df.join(prefixed, list(self.key), "left")

    def _label(self, matched: DataFrame) -> DataFrame:
        is_update = (col("known_deleted_flag") == "N") & any_changed(self.tracked)
        return matched.withColumn(
            "dws_act", when(is_insert(), "I").when(is_update, "U")
        )

    def _survivor_order(self) -> list[Column]:
        return latest_first_order(
            *(name for name in self.tie_breakers if name in self.fields), "dws_act"
        )

    @property
    def _delta_columns(self) -> tuple[str, ...]:
        return "dws_job", "dws_act", "insert_date", *self.fields, "date"


PAYMENTS = KeyedEntity(
    name="payment", fields=PAYMENT_FIELDS, key=PAYMENT_KEY, tracked=("po", "pm", "hash")
)


def live(mirror: DataFrame) -> DataFrame:
    """Return the mirror's active rows, excluding tombstones."""
    return mirror.filter("deleted_flag = 'N'")


def filter_by_load_date(df: DataFrame, load_date: str) -> DataFrame:
    return df.filter(col("date") == load_date)


def with_known_prefix(mirror: DataFrame, key: Sequence[str]) -> DataFrame:
    """Prefix the mirror's non-key columns with `known_` so it can be joined to a load."""
    return mirror.toDF(
        *(name if name in key else f"known_{name}" for name in mirror.columns)
    )


def is_insert() -> Column:
    """Return whether a row is new to the mirror, or reinserts a key that has an older tombstone."""
    is_reinsert = expr("known_deleted_flag = 'Y' AND known_insert_date < insert_date")
    return isnull("known_deleted_flag") | is_reinsert


def any_changed(columns: Sequence[str]) -> Column:
    """Return whether any of the columns differs from its `known_` value, using null-safe comparison."""
    return expr(
        " OR ".join(f"`{name}` IS DISTINCT FROM `known_{name}`" for name in columns)
        or "false"
    )


def fill_nulls_from_mirror(matched: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the mirror's `known_` values. Change types are assigned first, from the raw incoming values."""
    return matched.withColumns(
        {name: coalesce(name, f"known_{name}") for name in columns}
    )


def soft_delete_flag() -> Column:
    return expr("IF(dws_act = 'D', 'Y', 'N')")


def get_snapshot_deletes(
    snapshot_keys: DataFrame, mirror: DataFrame, run: Run
) -> DataFrame:
    """Return the active mirror rows missing from a snapshot's distinct keys, labelled as deletes for this run."""
    missing = null_safe_join(
        live(mirror), snapshot_keys, snapshot_keys.columns, "left_anti"
    )
    return with_audit_columns(missing, run).withColumn("dws_act", lit("D"))
