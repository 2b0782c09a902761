"""Copy tables into Parquet, in full or by a moving time window, as a control table says."""

import logging
import os
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from tablesync.cli import commands
from tablesync.deployment import Deployment
from tablesync.errors import TableSyncError
from tablesync.runs.report import LoadsFailed
from tablesync.session import CONCURRENT_JOBS, build_session
from tablesync.settings import TableSettings
from tablesync.sinks.destination import FILE_BYTES
from tablesync.sinks.partitioned import WindowedDestination
from tablesync.sources.slices import Slicing

# An environment variable such as TABLESYNC_JDBC_password sets the JDBC property of that name.
JDBC_ENV_PREFIX = "TABLESYNC_JDBC_"


def main(arguments: Sequence[str] | None = None) -> int:
    """Carry out one command and return the exit status, which is 1 if it or any load failed."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tablesync").setLevel(logging.INFO)
    deployment = Deployment(
        build_session(given.default_fs),
        config=given.config,
        output_root=given.output,
        source=given.source,
        connection_id=given.connection_id,
        login=_jdbc_properties_from_env(),
        slicing=Slicing(given.connections),
        tables=given.settings,
        other_roots=given.other_root,
    )
    try:
        given.command(deployment, given)
    except TableSyncError as error:
        if isinstance(error, LoadsFailed):
            commands.show_report(deployment, error.report)
        print(f"tablesync: {error}", file=sys.stderr)
        return 1
    return 0


def _jdbc_properties_from_env() -> dict[str, str]:
    return {
        name.removeprefix(JDBC_ENV_PREFIX): value
        for name, value in os.environ.items()
        if name.startswith(JDBC_ENV_PREFIX)
    }


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tablesync", description=__doc__)
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Deployment, Namespace], None], *more: ArgumentParser):
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        shared = [_build_location_parser(), *more]
        options = choices.add_parser(
            name, help=purpose, description=purpose, parents=shared
        )
        options.set_defaults(command=command)
        return options

    add(commands.run, _build_run_options_parser())
    catch_up = add(commands.catch_up, _build_run_options_parser())
    catch_up.add_argument("--until", type=_time, help="default: the run time")
    reload = add(commands.reload, _build_run_options_parser())
    reload.add_argument(
        "--since", type=_time, required=True, help="start of the first window"
    )
    reload.add_argument(
        "--until", type=_time, default=datetime.max, help="first start to leave"
    )
    verify = add(commands.verify, _build_run_options_parser())
    verify.add_argument(
        "--since", type=_time, default=datetime.min, help="default: all windows"
    )
    compact = add(commands.compact, _build_run_options_parser())
    compact.add_argument(
        "--file-megabytes", type=int, default=FILE_BYTES >> 20, help="target size"
    )
    add(commands.plan)
    add(commands.validate)
    add(commands.backlog)
    preview = add(commands.preview)
    preview.add_argument("id", type=int, help="the load's id")
    preview.add_argument("--order-by", help="default: the table's first column")
    add(commands.history)
    add(commands.roll_back).add_argument(
        "version", type=int, help="as shown by history"
    )
    add(commands.reconfigure)
    add(commands.refresh_gates)
    add(commands.restore).add_argument("id", type=int, help="the load's id")
    add(commands.leftovers)
    return parser


def _build_location_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("where things are").add_argument
    add(
        "--config", required=True, help="folder or JDBC URL of the configuration tables"
    )
    add(
        "--output",
        required=True,
        help="folder of the state and of relative destinations",
    )
    add(
        "--other-root",
        action="append",
        default=[],
        help="another folder for destinations",
    )
    add(
        "--source",
        help="folder or JDBC URL of the source tables; default: as in source_conn",
    )
    add(
        "--settings",
        type=_settings,
        default=TableSettings(),
        help="TOML file on single tables",
    )
    add("--connection-id", type=int, default=1, help="the row of source_conn to use")
    add(
        "--connections",
        type=int,
        default=Slicing.connections,
        help="JDBC connections for a table",
    )
    add("--default-fs", help="file system of paths without a scheme")
    return parser


def _build_run_options_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    add = parser.add_argument_group("how loads run").add_argument
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    add(
        "--run-time",
        type=_time,
        default=now,
        help="repeat it to resume a run; default: now (UTC)",
    )
    add("--only", type=int, nargs="+", metavar="ID", help="skip all loads but these")
    add("--all-columns", action="store_true", help="ignore field_map")
    add(
        "--gated",
        action="store_true",
        help="copy whole tables that changed in their window",
    )
    add("--half-open", action="store_true", help="windows exclude their end")
    add(
        "--ended-only",
        action="store_true",
        help="a window that has not ended yet waits",
    )
    add("--step-hours", type=float, default=24, help="how far a loaded window moves")
    add(
        "--advance-all",
        action="store_true",
        help="every load moves the windows of all rows",
    )
    add(
        "--allow-switch",
        action="store_true",
        help="add windows to destinations of plain files",
    )
    add(
        "--allow-column-changes",
        action="store_true",
        help="accept added and dropped columns",
    )
    add(
        "--gather-files",
        action="store_true",
        help="shuffle each load into well-sized files",
    )
    add("--rows-per-file", type=int, help="the most rows in one file")
    add(
        "--plain-folders",
        action="store_true",
        help="windows share one folder and show no label",
    )
    add(
        "--label",
        default=WindowedDestination.LABEL,
        help="column that shows a row's window",
    )
    add(
        "--separate-scans",
        action="store_true",
        help="every load scans its file table itself",
    )
    add(
        "--concurrent-loads",
        type=int,
        default=CONCURRENT_JOBS,
        help="loads that run at a time",
    )
    return parser


def _time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    if moment.tzinfo:
        raise ArgumentTypeError("give the time without a zone, as in the control table")
    return moment


def _settings(path: str) -> TableSettings:
    try:
        return TableSettings.parse(Path(path).read_text())
    except (OSError, ValueError) as error:
        raise ArgumentTypeError(error) from error
