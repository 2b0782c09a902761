"""Run reports with the outcome of each configured load."""

from dataclasses import dataclass
from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from tablesync.errors import TableSyncError
from tablesync.functions.windows import TimeWindow, WindowSeries
from tablesync.operators.loads import LoadMetrics
from tablesync.plans.loads import Load
from tablesync.session import create_small_df

REPORT_SCHEMA = """
    run_time timestamp_ntz, id bigint, status string, source_url string, source_name string,
    destination string, window_start timestamp_ntz, window_end timestamp_ntz, rows_loaded bigint,
    first_time timestamp_ntz, last_time timestamp_ntz, problem string
"""


class Status(StrEnum):
    """The status of a load in a run. Only ``LOADED`` changes a destination or a window."""

    LOADED = "loaded"
    WAITING = "waiting"
    SKIPPED = "skipped"
    INVALID = "invalid"
    FAILED = "failed"


@dataclass(frozen=True)
class LoadOutcome:
    """The result of one load. ``passed`` holds the windows its state must advance past."""

    load: Load
    status: Status
    window: TimeWindow | None = None
    receipt: LoadMetrics | None = None
    problem: str | None = None
    passed: WindowSeries | None = None


@dataclass(frozen=True)
class RunReport:
    """The outcomes of one run, ordered by load ID."""

    run_time: datetime
    outcomes: list[LoadOutcome]

    def having(self, status: Status) -> list[LoadOutcome]:
        return [outcome for outcome in self.outcomes if outcome.status is status]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with ``REPORT_SCHEMA`` and one row per load."""
        return create_small_df(spark, map(self._record, self.outcomes), REPORT_SCHEMA)

    def _record(self, outcome: LoadOutcome) -> dict:
        load = outcome.load
        window = outcome.window
        metrics = outcome.receipt
        return {
            "run_time": self.run_time,
            "id": load.id,
            "status": outcome.status.value,
            "source_url": load.source_url,
            "source_name": load.source_name,
            "destination": load.destination,
            "window_start": window and window.start,
            "window_end": window and window.end,
            "rows_loaded": metrics and metrics.rows,
            "first_time": metrics and metrics.first_time,
            "last_time": metrics and metrics.last_time,
            "problem": outcome.problem,
        }


class LoadsFailed(TableSyncError):
    """Raised at the end of a run if any load failed, after all other loads have been processed."""

    def __init__(self, report: RunReport):
        failures = [
            f"load {o.load.id}: {o.problem}" for o in report.having(Status.FAILED)
        ]
        super().__init__("; ".join(failures))
        self.report = report
