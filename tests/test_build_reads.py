"""Tests that a large build avoids redundant table scans and matches the results of plain SQL."""

import pytest
from billweave.operators.portions import GROUP_BYTES_SETTING
from billweave.operators.skew import HotKeys
from billweave.quality.audits import empty_sources
from tests.rows import (
    LARGE_TABLE_SPARK_CONF,
    customer,
    invoice,
    create_ledger,
    subscription,
    texts,
    write_tables,
)


@pytest.fixture
def source(spark, configure, tmp_path) -> str:
    """Write synthetic exports with a hot subscription key, duplicates, conflicts and nulls, to be counted in chunks."""
    subscriptions = [subscription(f"S{i}") for i in range(500)]
    subscriptions += [
        subscription("S2"),
        subscription("S3", plan_name="scale"),
        subscription("S4", status="?"),
    ]
    subscriptions += [subscription(None), subscription("rejected", monthly_price=None)]
    invoices = [invoice(f"I{i}", subscription_id=f"S{i % 510}") for i in range(3000)]
    invoices += [invoice("copied")] * 2000 + [invoice(None, subscription_id=None)] * 500
    invoices += [
        invoice(" I1 ", amount=None),
        invoice("", subscription_id="rejected"),
        dict.fromkeys(invoice()),
    ]
    customers = [customer(), customer(), customer(None, email=None)]
    tables = {
        "raw_customers": customers,
        "raw_subscriptions": subscriptions,
        "raw_invoices": invoices,
    }
    input_dir = write_tables(tmp_path / "in", **tables)
    chunk_bytes = (
        tmp_path / "in/raw_invoices.parquet"
    ).stat().st_size // spark.sparkContext.defaultParallelism
    configure({**LARGE_TABLE_SPARK_CONF, GROUP_BYTES_SETTING: str(chunk_bytes)})
    return input_dir


@pytest.fixture
def searched(monkeypatch) -> list[str]:
    """Record the input files read by each hot-key sampling call."""
    original_sample, input_files = HotKeys._sample, []

    def sample_and_record_files(hot_keys: HotKeys, lanes: int):
        input_files.append(" ".join(hot_keys._rows().inputFiles()))
        return original_sample(hot_keys, lanes)

    monkeypatch.setattr(HotKeys, "_sample", sample_and_record_files)
    return input_files


def test_empty_source_check_avoids_full_scan_and_counts_all_null_rows(spark):
    # These synthetic invoices raise an error on a full scan.
    invoices_df = spark.range(100_000, numPartitions=1).filter(
        "assert_true(id < 99999) IS NULL"
    )
    ledger = create_ledger(spark, customers=[dict.fromkeys(customer())] * 2).using(
        {"raw_invoices": invoices_df}
    )
    assert texts(empty_sources(ledger)) == [("raw_subscriptions",)]
