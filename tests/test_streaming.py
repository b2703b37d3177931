"""Streaming results match batch results regardless of arrival order, restarts and replays."""

from __future__ import annotations

import json
from datetime import UTC, datetime
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from footfall.operators.flatten import flatten_events
from footfall.operators.sessions import fact_sessions
from footfall.sources.export import write_shards
from footfall.sources.schema import EXPORT_SCHEMA, EXPORT_LINE_SCHEMA
from footfall.sources.tables import StoredTable
from footfall.streaming import totals, visits
from footfall.streaming.days import follow_days
from footfall.streaming.feeds import FileSource
from tests.compare import assert_rows_equal
from tests.events import (
    arrow,
    days,
    event,
    create_events_df,
    create_export_df,
    jan,
    timestamp_micros,
)
from tests.odd_rows import generate_edge_case_events


class StreamHarness:
    """Writes input files for a stream and restarts it from its checkpoint after each one."""

    def __init__(self, spark, base_dir: Path, start_stream, schema=EXPORT_SCHEMA):
        self.folder, self.follow = base_dir, start_stream
        self.inbox = FileSource(spark, str(base_dir / "inbox"), schema)
        Path(self.inbox.path).mkdir()

    def catch_up(self):
        stream = self.follow(self.inbox, str(self.folder / "work"))
        stream.query.awaitTermination()
        return stream.table.read().drop("bucket")

    def deliver(self, rows):
        file_name = f"{len(list(Path(self.inbox.path).iterdir()))}.parquet"
        pq.write_table(arrow(rows, self.inbox.schema), Path(self.inbox.path, file_name))
        return self.catch_up()

    def deliver_with_crash(self, rows):
        """Fail between the table write and the batch commit, then restart to replay the batch."""
        original_write = StoredTable.replace_partitions

        def write_then_fail(table, *args, **kwargs):
            original_write(table, *args, **kwargs)
            if not table.path.endswith("quarantine"):
                raise OSError("cluster lost")

        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(StoredTable, "replace_partitions", write_then_fail)
            with pytest.raises(StreamingQueryException, match="cluster lost"):
                self.deliver(rows)
        return self.catch_up()


def test_identical_events_in_different_batches_get_distinct_ids(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, follow_days)
    first_batch = [event(day=4), event(day=5)]
    late_batch = [event(day=5)]
    initial_files = set(
        harness.deliver(first_batch).where("date_key = '2021-01-04'").inputFiles()
    )
    actual_df = harness.deliver_with_crash(late_batch)
    assert_rows_equal(
        actual_df, flatten_events(create_export_df(spark, first_batch + late_batch))
    )
    assert {file for file in initial_files if "2021-01-04" in file} <= set(
        actual_df.inputFiles()
    )


def test_running_stream_ingests_daily_shards_from_initially_empty_export(
    spark, tmp_path
):
    (tmp_path / "export").mkdir()
    source = FileSource(spark, str(tmp_path / "export"))
    stream = follow_days(source, str(tmp_path / "warehouse"), every="200 milliseconds")
    try:
        for day in (4, 5):
            rows = [event(day=day), event(day=day, event_date="")]
            write_shards(create_export_df(spark, rows), source.path)
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert_rows_equal(stream.table.read().select("date_key"), [(jan(4),), (jan(5),)])


def test_streaming_sessions_match_batch_fact_table(spark, tmp_path):
    rows = generate_edge_case_events(seed=5, count=400, shards=list(days(4, 6)))
    harness = StreamHarness(spark, tmp_path, visits.follow_sessions)
    harness.deliver(rows[::2])
    harness.deliver([event(session=None)])
    assert_rows_equal(
        harness.deliver_with_crash(rows[1::2]),
        fact_sessions(create_events_df(spark, rows)),
    )


def test_late_arriving_purchase_removes_abandoned_cart(spark, tmp_path):
    delays = {
        "at once": 0,
        "just in time": 1800,
        "too late": 1800.000001,
        "before": -0.000001,
    }
    harness = StreamHarness(spark, tmp_path, visits.follow_abandoned_carts)
    assert (
        harness.deliver(
            [event("add_to_cart", user, at=7) for user in delays] * 2
        ).count()
        == 4
    )
    purchases = [
        event("purchase", user, at=7 + delay) for user, delay in delays.items()
    ]
    assert_rows_equal(
        harness.deliver_with_crash(purchases).select("user_key"),
        [("too late",), ("before",)],
    )
    assert harness.deliver([event("purchase", user, at=8) for user in delays]).isEmpty()


def test_late_arriving_purchase_with_earlier_timestamp_replaces_order(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, totals.follow_orders)
    harness.deliver(
        [event("purchase", order="T", at=None), event("purchase", order="(not set)")]
    )
    harness.deliver([event("purchase", "later", day=6, order="T", revenue=9.0)])
    orders_df = harness.deliver_with_crash(
        [event("purchase", "first", order="T", revenue=1.0)]
    )
    assert_rows_equal(orders_df, [("T", timestamp_micros(jan(5)), 1.0, "first", 3)])


def test_late_events_update_their_own_day_and_channel(spark, tmp_path):
    harness = StreamHarness(spark, tmp_path, totals.follow_channel_totals)
    harness.deliver(
        [event("first_open", source="Bing"), event(day=6), event(event_date=None)]
    )
    late_batch = [event("purchase", source="bing", revenue=2.5), event(event_date="?")]
    assert_rows_equal(
        harness.deliver_with_crash(late_batch),
        [
            (jan(5), "Organic Search", 2, 1, 1, 2.5),
            (jan(6), "Unassigned", 1, 0, 0, None),
            (None, "Unassigned", 2, 0, 0, None),
        ],
    )


HOURLY_COLUMNS = ("hour_start", "events", "users", "purchases", "revenue_usd")


def line(payload):
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return dict(
        line_id=1, shard="20210105", received_at=datetime.now(UTC), payload=text
    )


def test_deduplicates_redelivered_lines_and_quarantines_invalid_lines(spark, tmp_path):
    purchase = line(event("purchase", revenue=4.0))
    harness = StreamHarness(
        spark, tmp_path, totals.follow_hourly_totals, EXPORT_LINE_SCHEMA
    )
    harness.deliver([purchase, purchase, line("{"), line(event(at=None))])
    hourly_df = harness.deliver_with_crash(
        [purchase, line(event(user=None, at=3599)), line("")]
    )
    assert_rows_equal(
        hourly_df.select(*HOURLY_COLUMNS),
        [(datetime(2021, 1, 5, 10, tzinfo=UTC), 2, 2, 1, 4.0)],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "work" / "quarantine"))
    assert_rows_equal(quarantine_df.select("status"), [("malformed",), ("blank",)])


def test_quarantines_out_of_range_values_without_failing_stream(spark, tmp_path):
    # Synthetic payloads: valid JSON whose amounts or timestamps would overflow the aggregation.
    out_of_range_payloads = [
        {"ecommerce": {"purchase_revenue_in_usd": 1e40}, "event_timestamp": 1},
        {"event_timestamp": -(2**63)},
        {"event_timestamp": 2**63 - 1},
    ]
    harness = StreamHarness(
        spark, tmp_path, totals.follow_hourly_totals, EXPORT_LINE_SCHEMA
    )
    harness.deliver([*map(line, out_of_range_payloads), line(event(revenue=0.1))])
    hourly_df = harness.deliver([line(event("purchase", revenue=0.2))])
    assert_rows_equal(
        hourly_df.select(*HOURLY_COLUMNS),
        [(datetime(2021, 1, 5, 10, tzinfo=UTC), 2, 1, 1, 0.3)],
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "work" / "quarantine"))
    assert_rows_equal(quarantine_df.select("status"), [("out_of_range",)] * 3)


@pytest.mark.parametrize(
    ("follow", "batches", "rows_per_batch"),
    [
        (partial(visits.follow_sessions, stores=1), 20, 2),
        (partial(visits.follow_abandoned_carts, stores=1), 6, 1),
        (partial(totals.follow_orders, stores=1), 6, 1),
        (follow_days, 4, 3),
    ],
    ids=["sessions", "carts", "orders", "days"],
)
def test_reads_per_batch_stay_bounded_as_history_grows(
    spark, tmp_path, monkeypatch, follow, batches, rows_per_batch
):
    """All sessions share the counter-style ID 1, and one repeats the same order in every batch."""
    for batch_id in range(batches):
        rows = [
            event("purchase", "stuck", day=1 + batch_id, order="again"),
            event(
                "purchase", f"buyer {batch_id}", day=1 + batch_id, order=str(batch_id)
            ),
            event("add_to_cart", f"browser {batch_id}", day=1 + batch_id),
        ]
        pq.write_table(arrow(rows), tmp_path / f"delivery {batch_id:02}.parquet")
    original_read = StoredTable.read_partitions
    reads = []

    def record_read(table, values):
        df = original_read(table, values)
        reads.append((len(df.inputFiles()), df.count()))
        return df

    monkeypatch.setattr(StoredTable, "read_partitions", record_read)
    monkeypatch.delattr(StoredTable, "read")
    stream = follow(
        FileSource(spark, f"{tmp_path}/*.parquet", max_files_per_batch=1),
        f"{tmp_path}/work",
    )
    stream.query.awaitTermination()
    monkeypatch.undo()
    assert len(reads) == batches and all(
        file_count <= 1 and row_count <= 3 for file_count, row_count in reads
    )
    assert stream.table.read().count() // batches == rows_per_batch
    for state_operator in stream.query.lastProgress.stateOperators:
        assert any(
            metric.startswith("rocksdb") for metric in state_operator.customMetrics
        )
