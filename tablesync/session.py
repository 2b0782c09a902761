"""Spark session helpers: small DataFrames, shared scratch storage and concurrent jobs."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablesync.errors import TableSyncError, TooManyRows
from tablesync.storage import StoragePath

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"
MAX_COLLECT_ROWS = 1_000_000
CONCURRENT_JOBS = 8

_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def build_session(default_file_system: str | None = None) -> SparkSession:
    """Return a session for the CLI; all other settings come from ``spark-submit``."""
    builder = SparkSession.builder.appName("tablesync").config(
        "spark.ui.enabled", "false"
    )
    if default_file_system:
        builder = builder.config("spark.hadoop.fs.defaultFS", default_file_system)
    return builder.getOrCreate()


def with_shuffle_partitions(spark: SparkSession, num_partitions: int) -> SparkSession:
    """Return a new session with the same config, overriding the number of shuffle partitions."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few records, filling missing fields with null.

    The records are passed via Arrow, so Spark knows their size and starts no Python workers.
    """
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_table = pyarrow.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(arrow_table, schema)


def collect_small(
    df: DataFrame, description: str, bound: int = MAX_COLLECT_ROWS
) -> list[Row]:
    """Collect a result whose size depends on the configuration or date range, not on data volume.

    Raises ``TooManyRows`` instead of truncating if there are more than ``bound`` rows.
    """
    rows = df.limit(bound + 1).collect()
    if len(rows) > bound:
        raise TooManyRows(f"expected at most {bound} {description}")
    return rows


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder below the shared one that the cluster sets in ``spark.checkpoint.dir``.

    Only a session whose tasks all run in this process may leave that unset.
    """
    base_dir = (
        spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not _LOCAL_MASTER_PATTERN.fullmatch(spark.sparkContext.master):
            raise TableSyncError(
                f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
            )
        base_dir = Path(_get_local_scratch_dir().name).as_uri()
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_scratch_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tablesync-", ignore_cleanup_errors=True)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    The result is computed once, survives executor loss, and has accurate size statistics for
    Spark's broadcast decisions. Its files are deleted when the application exits.
    """
    scratch_dir = StoragePath.of(df.sparkSession, _new_scratch_table_path(df))
    scratch_dir.create_until_exit()
    return _write_and_read_back(df, scratch_dir / "rows")


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the scratch table when the context exits."""
    scratch_dir = StoragePath.of(df.sparkSession, _new_scratch_table_path(df))
    with scratch_dir.temporary():
        yield _write_and_read_back(df, scratch_dir / "rows")


class ScratchTable(AbstractContextManager):
    """Checkpoints an iterative computation to scratch storage, keeping only the latest version."""

    def __init__(self):
        self._latest = ExitStack()

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous version, which ``df`` may depend on."""
        with self._latest.pop_all():
            return self._latest.enter_context(materialized(df))

    def __exit__(self, *error) -> None:
        self._latest.close()


def _new_scratch_table_path(df: DataFrame) -> str:
    return new_scratch_path(df.sparkSession, "table")


def _write_and_read_back(df: DataFrame, path: StoragePath) -> DataFrame:
    df.write.parquet(path.uri)
    return df.sparkSession.read.schema(df.schema).parquet(path.pattern)


@contextmanager
def started_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, workers: int = CONCURRENT_JOBS
) -> Iterator[list[Future]]:
    """Submit ``func(item)`` to a thread pool for each item and yield the futures in input order.

    Each call submits its own Spark jobs, so a small table does not leave the cluster idle.
    Exiting the context cancels pending calls and waits for running ones.
    """
    pool = ThreadPoolExecutor(workers)
    try:
        # Wrapping once per call gives every thread its own copy of the job properties.
        yield [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, workers: int = CONCURRENT_JOBS
) -> list:
    """Apply ``func`` to the items concurrently and return the results in input order."""
    with started_concurrently(spark, func, items, workers) as futures:
        return [future.result() for future in futures]
