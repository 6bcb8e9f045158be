"""Tests for syncing, building, publishing and refreshing the warehouse."""

import time
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from billweave import plain_sql
from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.plans.ledger import LAYERS, Ledger
from billweave.sources.store import Store
from billweave.warehouse import preview, queries
from billweave.warehouse.builds import Warehouse
from billweave.warehouse.names import prefixed_schemas
from tests.compare import assert_same_table, run_sql
from tests.rows import (
    customer,
    exports,
    invoice,
    create_ledger,
    subscription,
    texts,
    write_tables,
)


def test_failed_build_is_inspectable_and_leaves_published_marts_unchanged(spark, store):
    def run_build(*invoices):
        ledger = create_ledger(
            spark,
            customers=[customer()],
            subscriptions=[subscription()],
            invoices=invoices,
        )
        return Warehouse(Store(spark, store.folder.location)).build(ledger)

    def sum_mrr(view: str) -> str:
        return str(spark.sql(f"SELECT sum(mrr_eur) FROM {view}").first()[0])

    assert run_build(invoice(), invoice("only warned about", currency="USD")).passed
    assert texts(spark.table("rej_invoices"), "reject_reason") == [
        ("unsupported_currency",)
    ]

    assert run_build(invoice(), invoice("second in its month")).failed_checks == 1
    assert (
        sum_mrr("fct_mrr_monthly_by_plan"),
        sum_mrr("candidate_fct_mrr_monthly_by_plan"),
    ) == ("29.00", "58.00")
    errors_df = spark.table("check_results").filter("status = 'error'")
    assert texts(errors_df, "check_name") == [
        ("stg_invoices.subscription_id,invoice_month.unique_combination",)
    ]

    with pytest.raises(PySparkException, match="Malformed invoice_date"):
        run_build(invoice(invoice_date="yesterday"))
    published = Warehouse(Store(spark, store.folder.location)).published()
    assert texts(published.dim_customer_ltv, "lifetime_paid_eur") == [("29.00",)]
    assert sum_mrr("billweave_marts.fct_mrr_monthly_by_plan") == "29.00"
    extract_df = queries.report_extract(
        spark, "exports that are not read", target=store.folder.location
    )
    assert texts(extract_df.filter("section = 'country'"), "entry") == [
        ('{"c":"DE","n":1,"eur":29.00}',)
    ]


@pytest.fixture
def snapshots(tmp_path) -> str:
    """Write five source snapshots: empty, valid, malformed, failing a check, and valid again."""
    return write_snapshots(tmp_path / "source", [1, 2, 3, 4, 5])


def write_snapshots(output_dir: Path, months: list[int]) -> str:
    january_invoice = invoice(invoice_date="2026-01-05")
    invoices_by_month = {
        1: [],
        2: [january_invoice, invoice("I2", invoice_date="2026-03-01")],
        3: [january_invoice, invoice("I2", amount="?")],
        4: [january_invoice, january_invoice],
        5: [january_invoice, invoice("I2", invoice_date="2026-03-01")],
    }
    cancelled = subscription(
        start_date="2026-01-01", end_date="2026-04-30", status="cancelled"
    )
    monthly_snapshots = [
        ({"snapshot_date": date(2026, month, 28)}, invoices_by_month[month])
        for month in months
    ]
    return write_tables(
        output_dir,
        customer_snapshots=[
            customer() | date_field for date_field, _ in monthly_snapshots
        ],
        subscription_snapshots=[
            cancelled | date_field for date_field, _ in monthly_snapshots
        ],
        invoice_snapshots=[
            row | date_field for date_field, rows in monthly_snapshots for row in rows
        ],
    )


def test_catalog_relations_match_models_in_new_session(spark, awkward_dir, built_dir):
    Warehouse(Store(spark, built_dir), prefixed_schemas("awkward_")).expose()
    new_session = spark.newSession()
    ledger = Ledger.open(spark, awkward_dir)
    for layer in ("staging", "quarantine"):
        for name in LAYERS[layer]:
            assert_same_table(
                new_session.table(f"awkward_{layer}.{name}").toArrow(),
                ledger[name].toArrow(),
            )
    assert not new_session.catalog.databaseExists("awkward_marts")


def test_reading_paid_invoices_from_catalog_does_not_broadcast(
    spark, built_dir, capsys
):
    Warehouse(Store(spark, built_dir), prefixed_schemas("awkward_")).expose()
    spark.newSession().table("awkward_staging.int_paid_invoices").explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


@pytest.mark.parametrize(
    ("config", "rebuilt"),
    [
        (queries.PROPOSED_CONFIG, 8),
        (BillingConfig(date(2026, 3, 15)), 7),
        (DEFAULT_CONFIG, 0),
    ],
    ids=["rates", "cutoff", "unchanged"],
)
def test_preview_matches_full_rebuild_without_modifying_warehouse(
    spark, awkward_dir, built_dir, config, rebuilt
):
    store = Store(spark, built_dir)
    impact_rows = queries.preview_change_impact(
        spark, awkward_dir, config, built_dir
    ).collect()
    baseline = Warehouse(store).latest()
    candidate = Ledger.open(spark, awkward_dir, config)
    for name, _, *counts in impact_rows:
        before, after = Counter(baseline[name].collect()), Counter(
            candidate[name].collect()
        )
        assert counts == [
            rows.total() for rows in (before, after, after - before, before - after)
        ], name
    assert (len(impact_rows), sum(row.rebuilt for row in impact_rows)) == (12, rebuilt)
    assert Store(spark, built_dir).version == store.version
    assert ("check_results" in Warehouse(store).side_store("preview")) == bool(rebuilt)


def test_preview_shuffles_only_affected_invoices(spark, store, monkeypatch):
    invoices = [invoice(f"I{i}") for i in range(20)]
    invoices += [
        invoice("lost", currency="SEK"),
        invoice("won", currency=" nok"),
        invoice("none", currency=None),
    ]
    invoices += [
        invoice("on the day", invoice_date="2026-06-30"),
        invoice("now late", invoice_date="2026-07-28"),
    ]
    warehouse = Warehouse(store)
    build = warehouse.prepare(
        create_ledger(spark, subscriptions=[subscription()], invoices=invoices)
    )
    original_differences = preview._differences
    compared_ids = set()

    def spy_on_differences(*dfs):
        compared_ids.update(
            row.invoice_id
            for df in dfs
            if "invoice_id" in df.columns
            for row in df.collect()
        )
        return original_differences(*dfs)

    monkeypatch.setattr(preview, "_differences", spy_on_differences)
    config = BillingConfig(
        date(2026, 6, 30), {"EUR": Decimal("1.0"), "NOK": Decimal("0.085")}
    )
    impact_df = preview.preview_change(
        build.ledger, config, warehouse.side_store("preview")
    )
    assert texts(
        impact_df.filter("relation_name LIKE '%invoices'").drop("rebuilt")
    ) == [
        ("base_invoices", 25, 25, 2, 2),
        ("int_paid_invoices", 23, 22, 1, 2),
        ("rej_invoices", 2, 2, 1, 1),
        ("stg_invoices", 23, 23, 1, 1),
    ]
    assert compared_ids == {"lost", "won", "now late"}


@pytest.fixture(scope="module")
def built_dir(spark, awkward_dir, tmp_path_factory) -> str:
    target_dir = str(tmp_path_factory.mktemp("built"))
    queries.build_warehouse(spark, awkward_dir, target=target_dir)
    return target_dir


def get_first_row_as_of(cutoff: date, name: str, source_dir: str) -> dict:
    sql = (
        plain_sql.build_statement(name)
        .replace("2026-07-28", str(cutoff))
        .replace("2026-07-01", f"{cutoff:%Y-%m}-01")
    )
    return run_sql(sql, source_dir).to_pylist()[0]
