"""Run context: one time stamp per run, taken once on the driver."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F


def _now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class RunContext:
    """Run time stamp shared by every row and file a run writes."""

    started: datetime = field(default_factory=_now)

    @property
    def processed_at(self) -> str:
        """ISO text, e.g. 2026-01-15T21:26:11.602072 (fraction optional)."""
        return self.started.isoformat()

    @property
    def scraped_at(self) -> str:
        """Collector style text, 'YYYY-MM-DD HH:MM:SS'."""
        return self.started.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def folder(self) -> str:
        """Folder name for a run's outputs, 'run_ts=YYYYMMDD_HHMMSS'."""
        return "run_ts=" + self.started.strftime("%Y%m%d_%H%M%S")

    def processed_at_col(self) -> Column:
        return F.lit(self.processed_at)
