"""CLI subcommands. Each takes its name from its function and its help text from the docstring."""

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import DataFrame

from tablesync.deployment import Deployment
from tablesync.errors import TableSyncError
from tablesync.operators import compaction
from tablesync.operators.mapping import map_columns
from tablesync.plans import inspection
from tablesync.plans.loads import Load, plan_loads
from tablesync.plans.validation import validate_control_table, mapping_findings
from tablesync.runs.gates import refresh_update_times
from tablesync.runs.report import RunReport
from tablesync.runs.runner import Runner, RunOptions
from tablesync.runs.verification import verify_loads
from tablesync.session import MAX_COLLECT_ROWS


def run(deployment: Deployment, args: Namespace) -> None:
    """Run the full loads and the next window of every incremental load."""
    show_report(deployment, _build_runner(deployment, args).run(args.run_time))


def catch_up(deployment: Deployment, args: Namespace) -> None:
    """Load every pending window that has ended."""
    until = args.until or args.run_time
    show_report(
        deployment, _build_runner(deployment, args).catch_up(until, args.run_time)
    )


def reload(deployment: Deployment, args: Namespace) -> None:
    """Reload past windows to pick up late-arriving or updated rows."""
    report = _build_runner(deployment, args).reload(
        args.since, args.run_time, args.until
    )
    show_report(deployment, report)


def verify(deployment: Deployment, args: Namespace) -> None:
    """Show which full loads and past windows still match their source."""
    _show(
        verify_loads(_build_runner(deployment, args), args.since).orderBy(
            "id", "window_start"
        )
    )


def compact(deployment: Deployment, args: Namespace) -> None:
    """Compact the small files of loaded windows without affecting later runs."""
    runner = _build_runner(deployment, args)
    for load in runner.runnable_loads():
        if (
            load.is_incremental
            and (destination := runner.destination(load)).recover().exists()
        ):
            compaction.compact(destination, file_bytes=args.file_megabytes * 2**20)


def plan(deployment: Deployment, _: Namespace) -> None:
    """Show the loads planned for the next run."""
    _show(deployment.configuration().describe().orderBy("id"))


def validate(deployment: Deployment, _: Namespace) -> None:
    """Validate the control table and mappings against the source tables and output roots."""
    configuration = deployment.configuration()
    source = deployment.open_source()
    findings = validate_control_table(configuration.control, source)
    _show(findings.union(deployment.unsafe_destinations()).orderBy("id", "finding"))
    if configuration.field_map is not None:
        findings = mapping_findings(
            configuration.control, configuration.field_map, source
        )
        _show(findings.orderBy("table_id", "pos", "finding"))


def backlog(deployment: Deployment, _: Namespace) -> None:
    """Show how far each incremental load lags behind its source."""
    loads = plan_loads(deployment.configuration(), deployment.open_source())
    _show(inspection.count_backlog(deployment.spark, loads).orderBy("id"))


def preview(deployment: Deployment, args: Namespace) -> None:
    """Show the first rows that a load would write."""
    loads = plan_loads(deployment.configuration(), deployment.open_source())
    load = _get_load_by_id([load for load in loads if load.has_table], args.id)
    preview_df = inspection.preview_loads(
        load.table, [load], args.order_by or load.table.schema.names[0]
    )
    _show(
        map_columns(
            preview_df.orderBy("row_no").drop("load_id", "row_no"), load.mapping
        ),
        width=40,
    )


def history(deployment: Deployment, _: Namespace) -> None:
    """Show each incremental load's window in every state version."""
    versions_df = deployment.history().history().where("is_incremental = 1")
    summary_df = versions_df.select(
        "version_no", "id", "window_start", "window_end", "executed_at"
    )
    _show(summary_df.orderBy("version_no", "id"))


def roll_back(deployment: Deployment, args: Namespace) -> None:
    """Roll back to an earlier state version so that its windows are reloaded."""
    deployment.history().roll_back(args.version)


def reconfigure(deployment: Deployment, _: Namespace) -> None:
    """Apply control table edits to the state, preserving the progress of loads that have run."""
    deployment.history().reconfigure(deployment.configured_control())


def refresh_gates(deployment: Deployment, _: Namespace) -> None:
    """Refresh each table's update time from its configured change columns."""
    control = deployment.runner().control
    change_columns = deployment.tables.change_columns
    _show(
        refresh_update_times(control, deployment.open_source(), change_columns).orderBy(
            "id"
        )
    )


def restore(deployment: Deployment, args: Namespace) -> None:
    """Restore the previous snapshot of a full load."""
    runner = deployment.runner()
    full_loads = [load for load in runner.runnable_loads() if load.is_full]
    runner.destination(_get_load_by_id(full_loads, args.id)).restore_previous()


def leftovers(deployment: Deployment, _: Namespace) -> None:
    """List the timestamp, size in bytes and path of superseded data that readers no longer need."""
    for destination in deployment.destinations():
        for leftover in destination.leftovers():
            print(
                f"{leftover.begun_at:%Y-%m-%dT%H:%M:%S}\t{leftover.size}\t{leftover.path}"
            )


def show_report(deployment: Deployment, report: RunReport) -> None:
    print(f"Run of {report.run_time}")
    _show(report.to_frame(deployment.spark).drop("run_time", "first_time", "last_time"))


def _build_runner(deployment: Deployment, args: Namespace) -> Runner:
    options = RunOptions(
        gated=args.gated,
        only=args.only,
        step=timedelta(hours=args.step_hours),
        closed_windows=not args.half_open,
        ended_only=args.ended_only,
        advance_all=args.advance_all,
        allow_switch=args.allow_switch,
        allow_column_changes=args.allow_column_changes,
        gather_files=args.gather_files,
        rows_per_file=args.rows_per_file,
        plain_folders=args.plain_folders,
        label=args.label,
        share_scans=not args.separate_scans,
        concurrent_loads=args.concurrent_loads,
    )
    return deployment.runner(options, mapped=not args.all_columns)


def _get_load_by_id(loads: list[Load], load_id: int) -> Load:
    for load in loads:
        if load.id == load_id:
            return load
    raise TableSyncError(
        f"choose one of the loads {[load.id for load in loads]}, not {load_id}"
    )


def _show(df: DataFrame, width: int = 0) -> None:
    df.show(MAX_COLLECT_ROWS, truncate=width)
