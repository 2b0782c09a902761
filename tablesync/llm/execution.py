"""Helpers for running NumPy and Arrow code in Spark tasks, on slices of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    explode,
    lit,
    make_valid_utf8,
)

from tablesync.functions.columns import quoted_col, make_unique_name
from tablesync.session import new_scratch_path
from tablesync.storage import StoragePath

# Limits on what a task processes at a time: size (text bytes or list elements) and row count.
SLICE_SIZE = 4 << 20
SLICE_ROWS = 4096

_LIBRARY = __name__.partition(".")[0]


def sanitize_text(col_name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(col_name).cast("string")), lit(""))


def expand_struct(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names.

    The struct is exploded from a single-element array so that Spark evaluates it once, instead of
    inlining its expression into every downstream filter and lambda that references a field.
    """
    temp_col = make_unique_name("record", df.columns)
    df = df.withColumn(temp_col, struct_expr).withColumn(
        temp_col, explode(array(temp_col))
    )
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Batch strings or lists into slices of about ``slice_size``; larger values get their own."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        stop_by_size = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + slice_size,
                "right",
            )
        )
        stop = min(max(stop_by_size, start + 1), start + SLICE_ROWS)
        yield values[start:stop]
        start = stop


def make_batched_udf(
    spark: SparkSession,
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``batch_fn``, which returns one result per value in a slice.

    ``batch_fn`` is broadcast along with its model, so each worker loads the model only once.
    """
    broadcast_fn = broadcast_with_code(spark, batch_fn)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(broadcast_fn.value, slices(batch, slice_size))

    return arrow_udf(apply, return_type)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model and ship the code it needs. The model's parameters bound its size."""
    ship_library(spark)
    return spark.sparkContext.broadcast(value)


@cache
def ship_library(spark: SparkSession) -> None:
    """Distribute this library to current and future executors, so they don't need it installed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, source in _iter_source_files(resources.files(_LIBRARY), _LIBRARY):
            archive.writestr(name, source)
    scratch_dir = StoragePath.of(spark, new_scratch_path(spark, _LIBRARY))
    scratch_dir.create_until_exit()
    zip_path = scratch_dir / f"{scratch_dir.name}.zip"
    zip_path.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)


def _iter_source_files(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
