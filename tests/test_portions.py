"""Tests for partitioned counting: no task aggregates a whole input split, and results match plain SQL."""

import re

import pytest

from billweave import plain_sql
from billweave.operators.portions import GROUP_BYTES_SETTING, salt_hot_keys
from billweave.quality.checks import count_failures, unique
from billweave.quality.findings import find_duplicate_ids
from billweave.quality.queries import repeated_keys, source_checks
from billweave.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.rows import customer, invoice, subscription, texts, write_tables


@pytest.fixture
def source(spark, configure, tmp_path) -> str:
    """Write invoices spanning many partitions, with unique IDs, exact duplicates, conflicting rows and null IDs."""
    invoices = [invoice(f"I{i}", subscription_id=f"S{i % 5}") for i in range(6000)]
    invoices += [invoice("copied", subscription_id="unknown", currency="SEK")] * 2000
    invoices += [invoice("shared", amount=str(i % 700)) for i in range(2000)]
    invoices += [invoice(None, subscription_id=None)] * 2000 + [
        invoice("I1"),
        invoice("I2"),
    ]
    tables = {
        "raw_customers": [customer()],
        "raw_subscriptions": [subscription()] * 2,
        "raw_invoices": invoices,
    }
    source_dir = write_tables(tmp_path / "in", **tables)
    num_partitions = max(24, 2 * spark.sparkContext.defaultParallelism)
    configure(
        {
            GROUP_BYTES_SETTING: str(
                (tmp_path / "in/raw_invoices.parquet").stat().st_size // num_partitions
            )
        }
    )
    return source_dir


def aggregates_invoices_before_shuffle(df, capsys) -> bool:
    """Return whether any invoice scan feeds a keyed aggregation without a shuffle in between."""
    df.explain()
    *plan_segments, _ = capsys.readouterr().out.split("FileScan parquet [invoice_id")
    assert plan_segments
    return any(
        re.search(r"Aggregate\(keys=\[\w", segment.rpartition("Exchange")[2])
        for segment in plan_segments
    )


def test_salting_bounds_partition_size_and_splits_only_hot_keys(spark, source):
    invoices_df = read_table(spark, source, "raw_invoices").repartition(16)
    salted_df = salt_hot_keys(invoices_df, ["invoice_id"]).selectExpr(
        "invoice_id", "spark_partition_id() AS task"
    )
    partition_sizes = [
        size for (size,) in texts(salted_df.groupBy("task").count(), "count")
    ]
    assert sum(partition_sizes) == 12_002 and max(partition_sizes) < 1500
    split_keys_df = (
        salted_df.distinct().groupBy("invoice_id").count().filter("count > 1")
    )
    assert texts(split_keys_df, "invoice_id") == [(None,), ("copied",), ("shared",)]


def test_exact_duplicates_across_partitions_count_as_one_variant(spark, source):
    duplicates_df = find_duplicate_ids(
        read_table(spark, source, "raw_invoices").repartition(5)
    )
    assert texts(duplicates_df) == [
        ("I1", 2, 1),
        ("I2", 2, 2),
        ("copied", 2000, 1),
        ("shared", 2000, 700),
    ]


def test_check_failures_are_counted_after_repartitioning(spark, source, capsys):
    invoices_df = read_table(spark, source, "raw_invoices")
    suite = {"invoices": [unique("invoice_id")]}
    assert not aggregates_invoices_before_shuffle(
        count_failures({"invoices": invoices_df}, suite), capsys
    )
    counts_df = count_failures({"invoices": invoices_df.repartition(5)}, suite)
    assert texts(counts_df, "rows_checked", "failures") == [(12_002, 4)]
    assert_matches_sql(
        source_checks(spark, source), plain_sql.build_statement("source_checks"), source
    )
