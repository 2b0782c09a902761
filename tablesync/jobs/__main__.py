"""Run a wallet job on a directory of tables, and show or save its result."""

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablesync.jobs import (
    audits,
    backfills,
    changes,
    control,
    estimates,
    loads,
    runs,
    streams,
    upkeep,
)
from tablesync.session import build_session

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all job functions, keyed by name."""
    modules = (
        runs,
        control,
        loads,
        backfills,
        changes,
        upkeep,
        audits,
        streams,
        estimates,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m tablesync.jobs", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        description = inspect.getdoc(job)
        job_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        job_parser.add_argument(
            "data_dir", help="folder in which each table is NAME.parquet"
        )
        job_parser.add_argument(
            "--result", help="new folder for the result; default: show its start"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(build_session(), args.data_dir)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
