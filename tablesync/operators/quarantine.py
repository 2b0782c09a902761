"""Loads that quarantine invalid rows, raw and with a reason, instead of failing or dropping them.

The source is read once and materialized in shared scratch space. Both the destination and the
quarantine are written from that copy, so each row of a live source ends up in exactly one of them.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, when

from tablesync.functions.columns import quoted_col, with_new_column
from tablesync.functions.text import parse_time, unreadable_time_reason
from tablesync.operators.mapping import Transform
from tablesync.session import materialized
from tablesync.sinks.destination import Destination
from tablesync.sinks.partitioned import DailyDestination

OUTCOME = "outcome"


def load_complete_rows(
    df: DataFrame,
    required_columns: Sequence[str],
    transform: Transform,
    destination: Destination,
    quarantine: Destination,
) -> None:
    """Transform and load the rows that have no nulls in ``required_columns``.

    Other rows are quarantined with the outcome ``no_<column>``, naming the first null column.
    """
    null_reasons = (
        when(quoted_col(name).isNull(), f"no_{name}") for name in required_columns
    )
    with _quarantine_invalid_rows(
        df, coalesce(*null_reasons, lit(None).cast("string")), quarantine
    ) as valid_df:
        destination.replace(transform(valid_df))


def load_by_text_time(
    df: DataFrame,
    text_column: str,
    time_column: str,
    destination: DailyDestination,
    quarantine: Destination,
) -> None:
    """Parse ``text_column`` into the timestamp ``time_column`` and load rows partitioned by day.

    Rows without a valid ISO date or timestamp are quarantined with the reason.
    """
    raw_text = quoted_col(text_column)
    parsed_time = parse_time(raw_text)
    reason = when(parsed_time.isNull(), unreadable_time_reason(raw_text))
    with _quarantine_invalid_rows(df, reason, quarantine) as valid_df:
        parsed_df = with_new_column(valid_df, time_column, parsed_time)
        day = to_date(quoted_col(time_column))
        destination.replace(with_new_column(parsed_df, destination.column, day))


def read_with_outcomes(destination: Destination, quarantine: Destination) -> DataFrame:
    """Union the destination and the quarantine, giving loaded rows the outcome ``loaded``."""
    loaded_df = destination.read().withColumn(OUTCOME, lit("loaded"))
    return loaded_df.unionByName(quarantine.read(), allowMissingColumns=True)


@contextmanager
def _quarantine_invalid_rows(
    df: DataFrame, reason: Column, quarantine: Destination
) -> Iterator[DataFrame]:
    """Quarantine rows with a non-null ``reason`` and yield the valid rows."""
    with materialized(with_new_column(df, OUTCOME, reason)) as flagged_df:
        quarantine.replace(flagged_df.where(col(OUTCOME).isNotNull()))
        yield flagged_df.where(col(OUTCOME).isNull()).drop(OUTCOME)
