"""Apply staged rows to a branch: write the delta and the duplicates, then the next mirror version.

A `load_id` names the partition that a load writes to: a load date, or a batch id when streaming.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from feedmirror.operators.changes import ChangeSet, Entity
from feedmirror.runs import Run, with_audit_columns
from feedmirror.session import cached, run_in_parallel
from feedmirror.sources.store import Branch
from feedmirror.sources.tables import FileTable
from feedmirror.sources.versioned import Version


class EmptySnapshot(Exception):
    """Raised for an empty full snapshot, which would delete every row and is treated as a delivery failure."""


def capture_changes(
    branch: Branch, staged: DataFrame, mirror: DataFrame, run: Run
) -> None:
    """Append a run's delta and duplicates using a single join with the mirror. Other runs' rows are preserved."""
    with captured(branch.entity, staged, mirror, run) as changes:
        _append_idempotently(branch.delta, changes.delta, run)
        _append_idempotently(branch.duplicates, changes.duplicates, run)


def prepare_load(
    branch: Branch, staged: DataFrame, run: Run, load_id: str, may_patch: bool = False
) -> Version:
    """Capture a load's changes and write the resulting mirror version without publishing it.

    Always starts from the pre-load mirror, so a retry produces the same change labels.
    With `may_patch`, a large mirror is patched rather than copied (see `KeyedTable`).
    """
    with (
        branch.mirror.split_before(load_id, staged, may_patch) as split,
        captured(branch.entity, staged, split.affected, run, for_merge=True) as changes,
    ):
        branch.delta.replace_partition(changes.delta, load_id)
        merged = changes.merged
        if merged is None:
            merged = branch.entity.merge(
                split.affected, branch.delta.read_partitions(load_id)
            )
        writes = [
            partial(branch.mirror.prepare, merged, load_id, split),
            partial(branch.duplicates.replace_partition, changes.duplicates, load_id),
        ]
        return run_in_parallel(branch.spark, writes)[0]


def apply_load(
    branch: Branch, staged: DataFrame, run: Run, load_id: str, may_patch: bool = False
) -> None:
    branch.mirror.publish(prepare_load(branch, staged, run, load_id, may_patch))


def merge_delta(branch: Branch, delta: DataFrame, run: Run) -> None:
    """Upsert previously captured delta rows into the stored mirror, using this run's id and timestamp."""
    current_version = branch.mirror.current_version()
    with branch.mirror.split(current_version, delta) as split:
        merged = branch.entity.merge(split.affected, with_audit_columns(delta, run))
        branch.mirror.replace(
            merged, max(run.load_date, current_version.last_load), split
        )


def rebuild_mirror(branch: Branch, log: DataFrame) -> None:
    """Overwrite the mirror with the state rebuilt from the delta log alone."""
    branch.mirror.replace(
        branch.entity.rebuild(log),
        max([branch.mirror.last_load(), *branch.delta.partitions()]),
    )


def _append_idempotently(table: FileTable, df: DataFrame, run: Run) -> None:
    """Append a run's rows, replacing any written by an earlier attempt of the same run."""
    is_current_run = col("dws_job") == run.job_id
    if table.read_partitions(run.load_date).filter(is_current_run).isEmpty():
        table.append(df)
    else:
        table.rewrite(
            lambda existing: existing.filter(~is_current_run).unionByName(df),
            [run.load_date],
        )


@contextmanager
def captured(
    entity: Entity,
    staged: DataFrame,
    mirror: DataFrame,
    run: Run,
    for_merge: bool = False,
) -> Iterator[ChangeSet]:
    """Yield a load's changes, caching the intermediate DataFrames that their outputs share."""
    if entity.full_snapshots and staged.isEmpty():
        raise EmptySnapshot(f"no {entity.name} rows are staged for {run.load_date}")
    changes = (entity.capture_for_merge if for_merge else entity.capture)(
        staged, mirror, run
    )
    with ExitStack() as caches:
        for step in changes.shared_steps:
            caches.enter_context(cached(step))
        yield changes
