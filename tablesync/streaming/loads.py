"""Streaming loads that never drop late data and can be stopped and resumed at any point."""

from abc import ABC, abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, to_date
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablesync.audits.loads import scheduled_load_time
from tablesync.functions.columns import quoted_col, exact_sum, with_new_column
from tablesync.functions.times import day_of, as_timestamp_ntz
from tablesync.operators.incremental import append_new_keys
from tablesync.operators.mapping import ColumnMapping, map_columns
from tablesync.operators.merge import CurrentCopy
from tablesync.session import with_shuffle_partitions
from tablesync.sinks.destination import Destination
from tablesync.streaming.feed import FileFeed

DAY_COLUMN = "window_day"

# Each micro-batch commits one state store per shuffle partition; daily totals need only a few.
STATE_STORES = 4


class StreamLoad(ABC):
    """Base class for streaming loads, checkpointed to ``checkpoint_path`` on shared storage."""

    def __init__(self, feed: FileFeed, checkpoint_path: str):
        self.feed = feed
        self._progress_path = checkpoint_path

    def start(self, every: timedelta) -> StreamingQuery:
        """Start a query with trigger interval ``every`` that runs until it is stopped."""
        return self._start(
            processingTime=f"{every // timedelta(milliseconds=1)} milliseconds"
        )

    def drain(self) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self._start(availableNow=True).awaitTermination()

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the stream writer that defines this load's transformations and sink."""

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        writer = self._writer().option("checkpointLocation", self._progress_path)
        return writer.trigger(**trigger).start()


class MappedAppend(StreamLoad):
    """Appends mapped rows partitioned by the date of ``column``; nulls go to the null partition.

    Spark's file sink commits each batch to a log next to the data, giving exactly-once writes.
    """

    def __init__(
        self,
        feed: FileFeed,
        checkpoint_path: str,
        path: str,
        column: str,
        mapping: ColumnMapping = (),
    ):
        super().__init__(feed, checkpoint_path)
        self._path = path
        self._column = column
        self._mapping = mapping

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self.feed.spark.read.schema(self._mapped().schema).parquet(self._path)

    def _writer(self) -> DataStreamWriter:
        rebalanced_df = self._mapped().hint("rebalance", DAY_COLUMN)
        writer = rebalanced_df.writeStream.format("parquet").option("path", self._path)
        return writer.partitionBy(DAY_COLUMN)

    def _mapped(self) -> DataFrame:
        stream_df = self.feed.stream()
        with_day_df = with_new_column(
            stream_df, DAY_COLUMN, day_of(stream_df.schema, self._column)
        )
        return map_columns(with_day_df, self._mapping, keep=[DAY_COLUMN])


class DedupAppend(StreamLoad):
    """Appends rows deduplicated by ``key``, no matter how late duplicates arrive.

    Keys are checked against the destination, because streaming state would either grow without
    bound or evict keys older than the watermark.
    """

    def __init__(
        self, feed: FileFeed, checkpoint_path: str, destination: Destination, key: str
    ):
        super().__init__(feed, checkpoint_path)
        self._destination = destination
        self._key = key

    def _writer(self) -> DataStreamWriter:
        def append_batch(batch_df: DataFrame, _: int) -> None:
            append_new_keys(
                batch_df.dropDuplicates([self._key]), self._key, self._destination
            )

        return self.feed.stream().writeStream.foreachBatch(append_batch)


class Upsert(StreamLoad):
    """Upserts each batch of changes into a current-state table. Batch replays are idempotent."""

    def __init__(self, feed: FileFeed, checkpoint_path: str, target: CurrentCopy):
        super().__init__(feed, checkpoint_path)
        self._copy = target

    def _writer(self) -> DataStreamWriter:
        return self.feed.stream().writeStream.foreachBatch(
            lambda batch_df, _: self._copy.merge(batch_df)
        )


class DailyTotals(StreamLoad):
    """Maintains a report of control totals grouped by the date of ``column``.

    A day is flagged ``needs_reload`` once a row arrives more than ``wait`` after it ends. State is
    one row per day, so no watermark is needed; a single far-future date would advance one too far.
    """

    def __init__(
        self,
        feed: FileFeed,
        checkpoint_path: str,
        report: Destination,
        column: str,
        arrival: str,
        amount: str,
        wait: timedelta,
    ):
        super().__init__(feed, checkpoint_path)
        self._report = report
        self._moment = as_timestamp_ntz(feed.schema, column)
        self._arrived_at = as_timestamp_ntz(feed.schema, arrival)
        self._amount = quoted_col(amount)
        self._wait = wait

    def _writer(self) -> DataStreamWriter:
        stream_df = self.feed.stream(
            with_shuffle_partitions(self.feed.spark, STATE_STORES)
        )
        loaded_at = scheduled_load_time(col(DAY_COLUMN), self._wait)
        totals_df = (
            stream_df.where(self._moment.isNotNull())
            .groupBy(to_date(self._moment).alias(DAY_COLUMN))
            .agg(
                count("*").alias("row_count"),
                exact_sum(self._amount).alias("amount_total"),
                F.min(self._moment).alias("first_time"),
                F.max(self._moment).alias("last_time"),
                F.max(self._arrived_at).alias("last_arrival"),
            )
            .withColumn("needs_reload", col("last_arrival") > loaded_at)
        )
        writer = totals_df.writeStream.outputMode("complete")
        return writer.foreachBatch(lambda batch_df, _: self._report.replace(batch_df))
