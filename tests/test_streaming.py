"""Tests that streams match batch results regardless of arrival order, batch boundaries and restarts."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal
from tillhouse.intake.append import append_typed
from tillhouse.sources.change_log import ChangeLog
from tillhouse.sources.raw import read_table, stream_table
from tillhouse.sources.wide_table import WideTable
from tillhouse.statements import get_statement
from tillhouse.streaming import orders, stalls, submissions


class IncrementalFeed:
    """A data directory where selected tables receive their rows in random order over three batches."""

    def __init__(self, source, folder, streamed_tables):
        self.folder, self.waiting = str(folder), {}
        Path(folder).mkdir()
        for table, rows in made_up.read_tables(source).items():
            path = Path(folder, f"{table}.parquet")
            if table in streamed_tables:
                path.mkdir()
                random.Random(table).shuffle(rows)
                self.waiting[table] = [rows[start::3] for start in range(3)]
            else:
                pq.write_table(made_up.create_arrow_table(table, rows), path)

    def deliver(self):
        for table, batches in self.waiting.items():
            path = Path(self.folder, f"{table}.parquet", f"{len(batches)}.parquet")
            temp_path = path.with_name("_unfinished")
            pq.write_table(made_up.create_arrow_table(table, batches.pop()), temp_path)
            temp_path.rename(path)


def run_with_failure_after(target, method_name, run, monkeypatch):
    """Inject a failure after the batch is written but before the stream commits it."""
    original_write = getattr(target, method_name)

    def write_and_fail(*args):
        original_write(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(target, method_name, write_and_fail)
        run()


def get_file_row_counts(folder):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(folder).glob("*/*.parquet")
    }


def test_order_review_join_matches_late_arrivals_across_restarts(spark, odd, tmp_path):
    feed = IncrementalFeed(odd, tmp_path / "data", ["raw_orders", "raw_reviews"])
    for _ in range(3):
        feed.deliver()
        alerts_df = orders.stream_order_review_match(
            spark, feed.folder, str(tmp_path / "out")
        )
    assert not alerts_df.isEmpty()
    assert_matches_sql(alerts_df, odd, get_statement("stream_order_review_match"))


def test_skewed_order_alerts_are_split_across_tasks_and_purchase_is_deduplicated(
    spark, tmp_path
):
    review = dict(
        order_id="o", review_score="1", review_answer_timestamp="2023-01-09 10:00:00"
    )
    data_dir = made_up.write_tables(
        tmp_path / "data",
        raw_orders=[("o", "c", "delivered", "2023-01-02 10:00:00")] * 3,
        raw_reviews=[review | {"review_id": str(i)} for i in range(20_000)],
    )
    assert (
        orders.stream_order_review_match(spark, data_dir, str(tmp_path)).count()
        == 20_000
    )
    assert max(get_file_row_counts(tmp_path / "low_review_alerts").values()) <= 11_000
    assert (
        sum(get_file_row_counts(tmp_path / "low_review_alerts" / "events").values())
        == 20_001
    )


def test_small_batch_does_not_rewrite_seller_directory(spark, small, tmp_path):
    feed = IncrementalFeed(small, tmp_path / "data", ["submissions"])
    submissions.stream_seller_directory(spark, feed.folder, str(tmp_path))
    before = get_file_row_counts(tmp_path / "seller_directory")
    batch = feed.waiting["submissions"][-1]
    feed.deliver()
    submissions.stream_seller_directory(spark, feed.folder, str(tmp_path))
    after = get_file_row_counts(tmp_path / "seller_directory")
    assert before.items() < after.items()
    assert sum(after.values()) - sum(before.values()) <= len(batch)


def test_change_log_compacts_batches_and_ignores_replays(spark, tmp_path):
    log = ChangeLog(spark, str(tmp_path / "log"))
    log.create(spark.range(-2, 0))
    for batch_id in [0, 1, 1, 2, 3, 4, 0, 5]:
        log.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert_rows_equal(log.read(), zip(range(-2, 6)))
    dir_names = {Path(file).parent.name for file in log.read().inputFiles()}
    assert dir_names == {"start", "level-1", "level-2"}
    with pytest.raises(ValueError, match="expects batch 6"):
        log.append(spark.range(1), 7)


def test_streaming_ingestion_matches_batch_ingestion(spark, odd, tmp_path, monkeypatch):
    wide_df = (
        read_table(spark, odd, "merged_records")
        .drop("line_no")
        .filter("seller_id != 's0'")
    )
    streaming_table, batch_table = (
        WideTable.create(wide_df, str(tmp_path / name)) for name in ("a", "b")
    )
    feed = IncrementalFeed(odd, tmp_path / "data", ["submissions"])

    def ingest_next_batch():
        feed.deliver()
        stream_df = stream_table(spark, feed.folder, "submissions")
        return submissions.ingest_submissions(
            stream_df, streaming_table, str(tmp_path / "state")
        )

    ingest_next_batch()
    run_with_failure_after(WideTable, "append", ingest_next_batch, monkeypatch)
    assert_rows_equal(
        ingest_next_batch(),
        append_typed(batch_table, read_table(spark, odd, "submissions")).collect(),
    )
    assert_rows_equal(streaming_table.read(), batch_table.read().collect())


def test_long_running_query_picks_up_new_files(spark, odd, tmp_path):
    feed = IncrementalFeed(odd, tmp_path / "data", ["submissions"])
    table = submissions.hourly_metrics_table(spark, str(tmp_path / "hours"))
    stream_df = stream_table(spark, feed.folder, "submissions")
    query = submissions.start_hourly_monitor(stream_df, table, every="100 milliseconds")
    try:
        for _ in range(3):
            feed.deliver()
            query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        table.read().drop("month"), odd, get_statement("stream_submissions_hourly")
    )


def test_stall_alert_fires_on_event_time_then_is_closed_and_retracted(spark, tmp_path):
    input_dir = tmp_path / "raw_order_updates.parquet"
    input_dir.mkdir()

    def day(offset, microseconds=0):
        return datetime(2023, 3, 8) + timedelta(days=offset, microseconds=microseconds)

    def process_update(order_id, status, exported_at):
        update = dict(
            order_id=order_id,
            customer_id="c",
            order_status=status,
            exported_at=exported_at,
        )
        path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
        pq.write_table(made_up.create_arrow_table("raw_order_updates", [update]), path)
        return stalls.stream_stalled_orders(spark, str(tmp_path), str(tmp_path / "out"))

    assert_rows_equal(process_update("a", None, day(0)), [])
    assert_rows_equal(process_update("b", "delivered", day(7)), [])
    assert_rows_equal(
        process_update("b", "delivered", day(7, 1)), [("a", day(0), "c", None, None)]
    )
    assert_rows_equal(
        process_update("a", "delivered", day(12)), [("a", day(0), "c", None, day(12))]
    )
    assert_rows_equal(process_update("a", "shipped", day(5)), [])
