"""Streaming results must not depend on batch boundaries, redeliveries or restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from billweave import plain_sql
from billweave.schemas import SCHEMAS
from billweave.sources.store import Store
from billweave.streaming import queries
from billweave.streaming.backfill import BATCH_BYTES_SETTING
from billweave.streaming.billing import ChurnByPlan
from billweave.streaming.change_feed import DunningSessions, PaymentDelays
from billweave.streaming.job import StreamJob
from tests.compare import assert_matches_sql
from tests.rows import (
    create_arrow_table,
    change,
    invoice,
    subscription,
    texts,
    write_tables,
)


def feed_micro_batches(
    job: StreamJob, source_dir: Path, table_name: str, *batches: list[dict]
) -> None:
    """Run the job, waiting for each micro-batch to be committed before writing the next."""
    source_dir.mkdir()
    query = job.start(
        job.store.spark.readStream.schema(SCHEMAS[table_name]).parquet(str(source_dir))
    )
    try:
        for batch_id, rows in enumerate(batches):
            pq.write_table(
                create_arrow_table(table_name, rows), source_dir / "_incoming"
            )
            (source_dir / "_incoming").rename(source_dir / f"{batch_id}.parquet")
            while job.store.notes.get("batch_id") != batch_id:
                query.processAllAvailable()
    finally:
        query.stop()


def test_micro_batches_respect_byte_and_folder_limits(
    spark, tmp_path, configure, monkeypatch
):
    configure({BATCH_BYTES_SETTING: "1"})
    monkeypatch.setattr("billweave.sources.store.MAX_FOLDERS", 3)
    scan, num_folders = Store.scan, []
    monkeypatch.setattr(
        Store,
        "scan",
        lambda self, table: num_folders.append(len(table.folders)) or scan(self, table),
    )
    invoices = [invoice(f"I{i}") for i in range(10)]
    source_dir = write_tables(
        tmp_path / "in", raw_subscriptions=[subscription()], raw_invoices=invoices
    )
    result_df = queries.stream_mrr_by_plan(
        spark, source_dir, target=str(tmp_path / "job")
    )
    assert texts(result_df) == [("2026-05-01", "starter", "290.00", 10, 1)]
    assert Store(spark, str(tmp_path / "job")).notes["batch_id"] == 9
    # The folder count peaks when the batch's own folder exceeds the limit and triggers compaction.
    assert max(num_folders) == 3 + 1


def test_failure_windows_handle_pre_epoch_timestamps(spark, tmp_path):
    hours = [-600_000, -599_999.5, -500_000, 0]
    source_dir = write_tables(
        tmp_path, invoice_changes=[change(i, hour=hour) for i, hour in enumerate(hours)]
    )
    name = "stream_failure_windows"
    assert_matches_sql(
        queries.stream_failure_windows(spark, source_dir),
        plain_sql.build_statement(name),
        source_dir,
    )


def test_classification_stream_raises_on_malformed_invoice(spark, tmp_path):
    source_dir = write_tables(
        tmp_path,
        raw_subscriptions=[subscription()],
        raw_invoices=[invoice(amount="a lot")],
    )
    with pytest.raises(StreamingQueryException, match="Malformed amount"):
        queries.stream_invoice_classification(spark, source_dir)


def test_churn_deduplicates_redelivered_subscriptions_but_counts_variants(
    store, tmp_path
):
    churned = subscription(None, status="cancelled", end_date="2026-06-01")
    job = ChurnByPlan(store)
    feed_micro_batches(
        job,
        tmp_path / "in",
        "raw_subscriptions",
        [churned, churned],
        [churned, churned | {"status": "Cancelled"}],
    )
    assert texts(job.result()) == [("2026-06-01", "starter", 2, "58.00")]


def test_late_failure_merges_sessions_and_expired_sessions_are_closed(store, tmp_path):
    def create_failure_event(change_id: int, hour: float, delay: float = 0) -> dict:
        return change(change_id, hour=hour, delay=delay, status="failed")

    job = DunningSessions(store)
    feed_micro_batches(
        job,
        tmp_path / "in",
        "invoice_changes",
        [
            create_failure_event(1, 0),
            create_failure_event(2, 144),
            create_failure_event(3, 216.5),
        ],
        [
            create_failure_event(4, 72, delay=168),
            create_failure_event(3, 216.5, delay=30),
            create_failure_event(5, 200, delay=168.1),
        ],
        [create_failure_event(6, 1000)],
        [create_failure_event(7, 1001)],
    )
    assert texts(job.result(), "first_failed_at", "last_failed_at", "failures") == [
        ("2026-08-01 00:00:00", "2026-08-07 00:00:00", 3),
        ("2026-08-10 00:30:00", "2026-08-10 00:30:00", 1),
        ("2026-09-11 16:00:00", "2026-09-11 17:00:00", 2),
    ]
    assert store.tables["open_episodes"].rows == 1


def test_payments_join_to_issue_events_regardless_of_arrival_order(store, tmp_path):
    job = PaymentDelays(store)
    feed_micro_batches(
        job,
        tmp_path / "in",
        "invoice_changes",
        [change(1, hour=-1), change(3, hour=1.5 / 3600)],
        [
            change(2, "insert", delay=100, status="open"),
            change(3, hour=1.5 / 3600, delay=100),
        ],
        [change(4, hour=720), change(5, hour=720.001)],
    )
    assert texts(job.result()) == [("I1", 2, 3, 1), ("I1", 2, 4, 720 * 3600)]
