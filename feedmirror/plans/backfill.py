"""Backfill load dates in order. A rerun resumes after the last completed day.

Unless it is registered in the catalog, a large mirror is only patched for each day and fully rewritten once at the end.
"""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from feedmirror.operators.changes import filter_by_load_date
from feedmirror.plans.apply import apply_load
from feedmirror.plans.daily import apply_staged_day
from feedmirror.plans.ingest import BatchRejected, Feed, stage_day
from feedmirror.runs import Run, date_range
from feedmirror.session import run_in_parallel
from feedmirror.sources.store import Branch

log = logging.getLogger(__name__)


def load_days(
    feed: Feed, branches: Sequence[Branch], first_date: str, last_date: str
) -> dict[str, str]:
    """Load a range of dates from the XML files, and return the skipped dates with their reasons."""

    def get_pending_branches(day: str) -> list[Branch]:
        return [branch for branch in branches if branch.mirror.last_load() < day]

    def try_stage_day(day: str) -> str | None:
        try:
            stage_day(feed, get_pending_branches(day), day)
        except BatchRejected as error:
            log.warning("skipped %s: %s", day, error)
            return str(error)
        return None

    days = [
        day for day in date_range(first_date, last_date) if get_pending_branches(day)
    ]
    skip_reasons = run_in_parallel(
        branches[0].spark, [partial(try_stage_day, day) for day in days]
    )
    skipped = {day: reason for day, reason in zip(days, skip_reasons) if reason}
    for day in days:
        if day not in skipped:
            apply_staged_day(
                get_pending_branches(day), Run.catching_up(day), may_patch=True
            )
    for branch in branches:
        branch.mirror.consolidate()
    return skipped


def replay_staged_days(branch: Branch, staging: DataFrame) -> None:
    """Apply the staged days after the mirror's last load in order, each on top of the previous day's result."""
    pending_dates = (
        staging.select("date")
        .filter(staging["date"] > branch.mirror.last_load())
        .distinct()
    )
    for day in sorted(row.date for row in pending_dates.collect()):
        apply_load(
            branch,
            filter_by_load_date(staging, day),
            Run.catching_up(day),
            day,
            may_patch=True,
        )
    branch.mirror.consolidate()
