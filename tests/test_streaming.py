"""Tests for streaming loads with restarts, replays and late-arriving data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tablesync.operators.merge import ChangeFeed, CurrentCopy
from tablesync.sinks.destination import Destination
from tablesync.streaming.feed import FileFeed
from tablesync.streaming.loads import DailyTotals, DedupAppend, MappedAppend, Upsert
from tests.helpers import assert_rows_equal, march, values

SCHEMA = "id int, at timestamp_ntz, arrived timestamp_ntz, amount decimal(5,2)"
ON_TIME_ROW = (1, march(9, "08:00"), march(9, "08:00"), Decimal("1.50"))
FAR_FUTURE_ROW = (2, datetime(2099, 12, 31), march(9), None)
LATE_ROW = (3, march(9, "07:00"), march(30), Decimal("2.00"))
NULL_TIME_ROW = (4, None, march(30), None)


@pytest.fixture
def feed(spark, tmp_path):
    return FileFeed(spark, f"{tmp_path}/feed", SCHEMA)


@pytest.fixture
def deliver(feed, frame):
    return lambda *rows: feed.deliver(frame(SCHEMA, rows).coalesce(1))


def test_mapped_append_resumes_from_checkpoint(feed, deliver, tmp_path):
    def make_load() -> MappedAppend:
        return MappedAppend(
            feed, f"{tmp_path}/progress", f"{tmp_path}/rows", "at", [("id", "n")]
        )

    deliver(ON_TIME_ROW, FAR_FUTURE_ROW)
    make_load().drain()
    deliver(LATE_ROW, NULL_TIME_ROW)
    query = make_load().start(every=timedelta(milliseconds=50))
    query.processAllAvailable()
    query.stop()
    make_load().drain()
    event_date = date(2024, 3, 9)
    assert_rows_equal(
        make_load().read(),
        [(1, event_date), (2, date(2099, 12, 31)), (3, event_date), (4, None)],
    )


def test_dedup_append_recovers_from_failure_after_batch_write(
    spark, feed, deliver, tmp_path
):
    class FailAfterWriteDestination(Destination):
        def append(self, df):
            super().append(df)
            raise OSError("connection lost")

    def run_dedup_append(destination: Destination) -> None:
        DedupAppend(feed, f"{tmp_path}/progress", destination, "id").drain()

    deliver(ON_TIME_ROW, ON_TIME_ROW, FAR_FUTURE_ROW)
    with pytest.raises(StreamingQueryException):
        run_dedup_append(FailAfterWriteDestination(spark, f"{tmp_path}/rows"))
    deliver(ON_TIME_ROW, LATE_ROW)
    run_dedup_append(Destination(spark, f"{tmp_path}/rows"))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/rows"), [ON_TIME_ROW, FAR_FUTURE_ROW, LATE_ROW]
    )


def test_upsert_is_idempotent_when_feed_is_replayed_file_by_file(
    spark, frame, tmp_path
):
    schema = "id int, at timestamp_ntz, no int, op string"
    target = CurrentCopy(spark, f"{tmp_path}/copy", ChangeFeed("id", "at", "no", "op"))
    target.start_from(frame("id int, at timestamp_ntz", [(1, None), (2, None)]))
    feed = FileFeed(spark, f"{tmp_path}/feed", schema, batch_bytes=1)

    feed.deliver(frame(schema, [(1, march(9), 1, "D")]))
    Upsert(feed, f"{tmp_path}/progress", target).drain()
    assert values(target.read(), "id") == [2]
    feed.deliver(
        frame(schema, [(1, march(8), 2, "U"), (3, march(8), 3, "I")]).coalesce(1)
    )
    for checkpoint_dir in ("progress", "replay"):
        Upsert(feed, f"{tmp_path}/{checkpoint_dir}", target).drain()
        assert_rows_equal(
            target.read_with_markers(),
            [(1, march(9), 1, True), (2, None, None, False), (3, march(8), 3, False)],
        )


def test_late_rows_update_past_daily_totals(spark, feed, deliver, tmp_path):
    report = Destination(spark, f"{tmp_path}/report")

    def ingest_and_read_totals(*rows):
        deliver(*rows)
        late_threshold = timedelta(hours=2)
        DailyTotals(
            feed,
            f"{tmp_path}/progress",
            report,
            "at",
            "arrived",
            "amount",
            late_threshold,
        ).drain()
        return report.read().select(
            "row_count", "amount_total", "first_time", "needs_reload"
        )

    far_future_totals = (1, 0, FAR_FUTURE_ROW[1], False)
    assert_rows_equal(
        ingest_and_read_totals(ON_TIME_ROW, FAR_FUTURE_ROW),
        [(1, Decimal("1.5"), ON_TIME_ROW[1], False), far_future_totals],
    )
    assert_rows_equal(
        ingest_and_read_totals(LATE_ROW, NULL_TIME_ROW),
        [(2, Decimal("3.5"), LATE_ROW[1], True), far_future_totals],
    )
