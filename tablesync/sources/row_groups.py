"""Parquet row group and page skipping for range predicates on ``timestamp_ntz`` columns.

Spark pushes down predicates on other types, but not on this one, so this module passes a filter
through the Parquet reader's options. The filter is only an optimization: it returns a superset
of the rows in the windows, so the exact predicate must still be applied afterwards.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import SparkSession

from tablesync.functions.times import EPOCH, MICROSECOND
from tablesync.sources.base import WindowFilter

# Files may store microseconds or milliseconds, so a row group is read if it matches in either.
_TIME_UNITS = (MICROSECOND, 1000 * MICROSECOND)

# Py4J passes values in this range as Integer rather than Long, so bounds are widened beyond it.
_INT32_RANGE = range(-(2**31), 2**31)


def build_data_skipping_options(
    spark: SparkSession, filters: Iterable[WindowFilter]
) -> dict[str, str]:
    """Return reader options that skip row groups and pages matching none of the filters."""
    filter_api = getattr(spark._jvm, "org.apache.parquet.filter2.predicate.FilterApi")
    and_ = getattr(filter_api, "and")
    or_ = getattr(filter_api, "or")
    predicates = []
    for name, window in filters:
        column = filter_api.longColumn(name)
        for unit in _TIME_UNITS:
            low = (window.start - EPOCH) // unit
            high = (window.last - EPOCH) // unit
            low = _INT32_RANGE.start - 1 if low in _INT32_RANGE else low
            high = _INT32_RANGE.stop if high in _INT32_RANGE else high
            predicates.append(
                and_(filter_api.gtEq(column, low), filter_api.ltEq(column, high))
            )

    hadoop_conf = getattr(spark._jvm, "org.apache.hadoop.conf.Configuration")(False)
    input_format = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetInputFormat")
    input_format.setFilterPredicate(hadoop_conf, reduce(or_, predicates))
    return {
        input_format.FILTER_PREDICATE: hadoop_conf.get(input_format.FILTER_PREDICATE)
    }
