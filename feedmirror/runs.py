"""Run metadata for a load. Operators receive a `Run` instead of reading the system clock."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from feedmirror.functions.dates import BUSINESS_TIMEZONE

DEFAULT_START_TIME = "03:00:00"


@dataclass(frozen=True)
class Run:
    """A load's job ID, load date (yyyy-MM-dd) and the timestamp that orders the row versions it writes.

    A streaming micro-batch has only an ID, because each row is dated by the arrival time of its source file.
    """

    job_id: str
    load_date: str | None = None
    stamp: str | None = None

    @classmethod
    def starting_now(cls, timezone: str = BUSINESS_TIMEZONE) -> Run:
        now = datetime.now(ZoneInfo(timezone))
        return cls(str(uuid.uuid4()), f"{now:%Y-%m-%d}", f"{now:%Y-%m-%d %H:%M:%S}")

    @classmethod
    def catching_up(cls, load_date: str) -> Run:
        """Create a backfill run for a missed load date, timestamped at its scheduled start time."""
        return cls(f"job-{load_date}", load_date, f"{load_date} {DEFAULT_START_TIME}")


def with_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Set the audit columns `dws_job`, `insert_date` and `date` from the run, skipping values that are None."""
    audit_values = {
        "dws_job": run.job_id,
        "insert_date": run.stamp,
        "date": run.load_date,
    }
    return df.withColumns(
        {name: lit(value) for name, value in audit_values.items() if value is not None}
    )


def days_before(load_date: str, days: int = 1) -> date:
    return date.fromisoformat(load_date) - timedelta(days)


def date_range(start_date: str, end_date: str) -> list[str]:
    """Return every date from `start_date` to `end_date`, inclusive."""
    start = date.fromisoformat(start_date)
    end = date.fromisoformat(end_date)
    return [str(start + timedelta(offset)) for offset in range((end - start).days + 1)]
