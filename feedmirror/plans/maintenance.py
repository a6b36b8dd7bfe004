"""Idempotent maintenance jobs for stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmirror.operators.changes import Entity
from feedmirror.operators.log import compact_log, state_as_of
from feedmirror.operators.persons import PersonEntity
from feedmirror.operators.stamps import restamp_misdated
from feedmirror.sources.store import Branch
from feedmirror.sources.tables import FileTable, create_empty_df
from feedmirror.sources.versioned import VersionedTable


def deduplicate_staged_day(staging: FileTable, load_date: str) -> None:
    """Deduplicate a staging partition after its files were loaded twice."""
    staging.rewrite(lambda df: df.distinct(), [load_date])


def roll_back(branch: Branch, load_date: str) -> None:
    """Roll back the latest load, as if no records had arrived that day. The day can then be reloaded."""
    previous_mirror = branch.mirror.read_before(load_date)
    if branch.mirror.last_load() == load_date:
        branch.mirror.replace(_deduplicate_mirror(branch.entity, previous_mirror))
    for table in (branch.duplicates, branch.delta, branch.staging):
        table.replace_partition(create_empty_df(branch.spark, table.schema), load_date)


def purge_tombstones(mirror: VersionedTable, cutoff: str) -> None:
    """Drop tombstones older than `cutoff`, which should be too old for late-arriving rows to restore their keys."""
    is_expired = (col("deleted_flag") == "Y") & (col("insert_date") < cutoff)
    mirror.replace(mirror.read().filter(~is_expired))


def repair_future_timestamps(branch: Branch, runs: DataFrame) -> None:
    """Reset future-dated rows to their run's start time, so that loads can update them again."""
    branch.mirror.replace(
        _deduplicate_mirror(branch.entity, restamp_misdated(branch.mirror.read(), runs))
    )
    if branch.sightings and branch.sightings.versions():
        branch.sightings.replace(restamp_misdated(branch.sightings.read(), runs))


def compact_delta(branch: Branch) -> None:
    """Compact the delta log of a keyed entity without changing the mirror rebuilt from it."""
    branch.delta.rewrite(
        lambda log: branch.delta.gathered(compact_log(branch.entity, log))
    )


def restore_mirror(
    entity: Entity,
    mirror: DataFrame,
    log: DataFrame,
    as_of: str,
    target: VersionedTable,
) -> None:
    """Write a point-in-time snapshot to `target`, leaving the current mirror available."""
    target.replace(state_as_of(entity, mirror, log, as_of))


def _deduplicate_mirror(entity: Entity, mirror: DataFrame) -> DataFrame:
    """Deduplicate a person mirror, and return other mirrors unchanged.

    Imports and timestamp repairs can leave superseded rows that a merge would drop but a small load would not touch.
    """
    return entity.newest(mirror) if isinstance(entity, PersonEntity) else mirror
