"""Column profiling to help choose keys, window columns and initial load windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    lit,
    octet_length,
    sha2,
    when,
)
from pyspark.sql.types import BinaryType, StringType, StructField

from tablesync.functions.columns import quoted
from tablesync.functions.times import is_time_field, as_timestamp_ntz, timestamp
from tablesync.session import create_small_df

# Longer values are compared by length and SHA-256 digest to avoid shuffling the full value.
LONG_VALUE_BYTES = 256


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact statistics for every column with one scan and one shuffle of the values.

    Returns ``column_name``, ``row_count``, ``null_count``, ``distinct_count``, ``max_bytes`` for
    string and binary columns, ``min_time`` and ``max_time`` for time columns, and ``is_key``.
    """
    cells_df = _unpivot_cells(df)
    value_fields = cells_df.schema[1:]
    is_not_null = expr(
        " OR ".join(f"{field.name} IS NOT NULL" for field in value_fields)
    )
    varlen_fields = [
        field
        for field in value_fields
        if isinstance(field.dataType, (StringType, BinaryType))
    ]
    byte_length = coalesce(
        *(octet_length(field.name) for field in varlen_fields), lit(None).cast("bigint")
    )
    cells_df = cells_df.withColumn("bytes", byte_length).withColumns(
        {f.name: _hash_if_long(f) for f in varlen_fields}
    )
    time_cols = [
        as_timestamp_ntz(value_fields, field.name)
        for field in value_fields
        if is_time_field(field)
    ]
    time_value = coalesce(*time_cols, timestamp(None))

    # Count by value first so partial aggregation reduces frequent values and nulls before shuffling.
    value_counts = cells_df.groupBy(*cells_df.columns).count()
    profiles_df = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(~is_not_null, col("count"))).alias("null_count"),
        count_if(is_not_null).alias("distinct_count"),
        F.max("bytes").alias("max_bytes"),
        F.min(time_value).alias("min_time"),
        F.max(time_value).alias("max_time"),
    )
    column_records = (
        {"column_no": i, "column_name": name} for i, name in enumerate(df.columns)
    )
    return (
        create_small_df(
            df.sparkSession, column_records, "column_no int, column_name string"
        )
        .join(profiles_df, "column_no", "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .selectExpr("* EXCEPT (column_no)", "distinct_count = row_count AS is_key")
    )


def _unpivot_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell, with ``column_no`` and one value column per data type."""
    cases_by_type = {}
    for column_index, (name, data_type) in enumerate(df.dtypes):
        cases_by_type.setdefault(data_type, []).append(
            f"WHEN {column_index} THEN {quoted(name)}"
        )
    value_exprs = [
        f"CASE _column_no {' '.join(cases)} END AS slot_{type_index}"
        for type_index, cases in enumerate(cases_by_type.values())
    ]
    index_expr = f"explode(sequence(0, {len(df.columns) - 1})) AS _column_no"
    return df.selectExpr("*", index_expr).selectExpr(
        "_column_no AS column_no", *value_exprs
    )


def _hash_if_long(field: StructField) -> Column:
    value = col(field.name)
    digest = sha2(value, 256).cast(field.dataType)
    return when(octet_length(value) > LONG_VALUE_BYTES, digest).otherwise(value)
