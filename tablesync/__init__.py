"""Sync tables to Parquet with full and incremental loads driven by a control table."""

import logging

from tablesync.functions.windows import RunTimes, TimeWindow, WindowSeries
from tablesync.operators.loads import load_full, load_window
from tablesync.operators.mapping import Shape
from tablesync.plans.configuration import Configuration
from tablesync.runs.report import LoadsFailed, RunReport, Status
from tablesync.runs.runner import Runner, RunOptions
from tablesync.runs.state import ControlHistory, DatabaseControl
from tablesync.sinks.destination import Destination
from tablesync.sinks.flat_windows import FlatWindowedDestination
from tablesync.sinks.partitioned import (
    DailyDestination,
    KeyRangeDestination,
    WindowedDestination,
)
from tablesync.sources.base import FrameTable
from tablesync.sources.files import FileLayout, FileSource, FileTable

__all__ = [
    "Configuration",
    "ControlHistory",
    "DailyDestination",
    "DatabaseControl",
    "Destination",
    "FileLayout",
    "FileSource",
    "FileTable",
    "FlatWindowedDestination",
    "FrameTable",
    "KeyRangeDestination",
    "LoadsFailed",
    "RunOptions",
    "RunReport",
    "RunTimes",
    "Runner",
    "Shape",
    "Status",
    "TimeWindow",
    "WindowSeries",
    "WindowedDestination",
    "load_full",
    "load_window",
]

logging.getLogger(__name__).addHandler(logging.NullHandler())
