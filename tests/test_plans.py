"""Tests for invoice sampling, scan and shuffle counts when tables are too large to broadcast."""

import re
from pathlib import Path

import pytest

from billweave.operators.skew import HotKeys
from billweave.plans.ledger import Ledger
from billweave.quality import audits, reconciliation
from billweave.warehouse.builds import Warehouse
from tests.rows import (
    LARGE_TABLE_SPARK_CONF,
    customer,
    invoice,
    subscription,
    texts,
    write_tables,
)


@pytest.fixture
def ledger(spark, configure, tmp_path):
    """Return a skewed ledger in which half of the invoices belong to one subscription."""
    configure(LARGE_TABLE_SPARK_CONF)
    subscriptions = [subscription(f"S{i}") for i in range(2000)]
    invoices = [
        invoice(f"I{i}", subscription_id=f"S{i}", amount="1") for i in range(2000)
    ]
    invoices += [invoice(f"R{i}", amount=str(i + 1)) for i in range(2000)]
    tables = {
        "raw_customers": [customer()],
        "raw_subscriptions": subscriptions,
        "raw_invoices": invoices,
    }
    return Ledger.open(spark, write_tables(tmp_path / "in", **tables))


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_build_samples_hot_keys_once(ledger, store, monkeypatch):
    original_sample, calls = HotKeys._sample, []
    monkeypatch.setattr(
        HotKeys,
        "_sample",
        lambda self, salts: calls.append(salts) or original_sample(self, salts),
    )
    Warehouse(store).prepare(ledger)
    assert len(calls) == 1


def test_revenue_mart_shuffles_invoices_once_and_counts_hot_subscription_once(
    ledger, capsys
):
    mart_df = ledger.fct_mrr_monthly_by_plan
    exchanges = re.findall(r"Exchange (\w+\(.*)", get_query_plan(mart_df, capsys))
    assert len([exchange for exchange in exchanges if "_lane" in exchange]) == 2
    assert not [
        exchange
        for exchange in exchanges
        if "subscription_id" in exchange and "invoice_month" in exchange
    ]
    assert texts(mart_df)[0] == ("2026-05-01", "starter", "2003000.00", 4000, 2000)


def test_tables_are_not_broadcast_based_on_compressed_size(
    ledger, configure, tmp_path, capsys
):
    compressed_bytes = sum(
        path.stat().st_size for path in Path(tmp_path, "in").iterdir()
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": str(compressed_bytes)})
    model_dfs = [
        ledger[name]
        for name in ("matched_invoices", "fct_mrr_monthly_by_plan", "dim_customer_ltv")
    ]
    audit_dfs = [
        audits.raw_invoices_after_end(ledger),
        audits.created_after_first_subscription(ledger),
    ]
    for df in (*model_dfs, ledger.int_month_spine, *audit_dfs):
        assert "BroadcastExchange" not in get_query_plan(df, capsys)


def test_conflicting_subscription_ids_are_not_broadcast(
    spark, configure, tmp_path, capsys
):
    subscriptions = [
        subscription(
            f"S{i}", monthly_price=price, start_date="2026-01-01", end_date="2026-01-31"
        )
        for i in range(2000)
        for price in ("1", "2")
    ]
    invoices = [
        invoice(f"I{i}", subscription_id=f"S{i}", invoice_date="2026-02-01")
        for i in range(3)
    ]
    source_dir = write_tables(
        tmp_path / "in", raw_subscriptions=subscriptions, raw_invoices=invoices
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    late_df = audits.invoices_after_trusted_end(Ledger.open(spark, source_dir))
    assert sorted((row.invoice_id, row.occurrences) for row in late_df.collect()) == [
        ("I0", 4),
        ("I1", 4),
        ("I2", 4),
    ]
    assert "BroadcastExchange" not in get_query_plan(late_df, capsys)


def test_disposition_audit_scans_invoices_twice(ledger, capsys):
    plan = get_query_plan(reconciliation.invoice_disposition(ledger), capsys)
    assert plan.count("FileScan parquet [invoice_id") == 2


def test_revenue_reconciliation_scans_invoices_twice(ledger, capsys):
    plan = get_query_plan(reconciliation.paid_revenue(ledger), capsys)
    assert len(re.findall(r"FileScan parquet \[[^]]*amount", plan)) == 2


def test_revenue_reconciliation_is_unchanged_by_materializing_invoices(
    spark, awkward_dir
):
    ledger = Ledger.open(spark, awkward_dir)
    materialized_ledger = ledger.computing_once("matched_invoices")
    assert texts(reconciliation.paid_revenue(ledger)) == texts(
        reconciliation.paid_revenue(materialized_ledger)
    )


def test_paid_invoices_scans_source_once_despite_join_fanout(
    spark, configure, tmp_path, capsys
):
    configure(LARGE_TABLE_SPARK_CONF)
    conflicts = [
        subscription("S1", monthly_price=str(price)) for price in range(1, 401)
    ]
    source_dir = write_tables(
        tmp_path,
        raw_subscriptions=conflicts,
        raw_invoices=[invoice("I1", subscription_id="S1")],
    )
    counts_df = (
        Ledger.open(spark, source_dir).int_paid_invoices.groupBy("invoice_id").count()
    )
    assert counts_df.collect() == [("I1", 400 * 400)]
    assert (
        get_query_plan(counts_df, capsys)
        .partition("Initial Plan")[0]
        .count("FileScan parquet [invoice_id")
        == 1
    )
