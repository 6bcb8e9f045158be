"""Tests for the three marts and their report queries, using hand-calculated expected results."""

import pytest

from billweave.plans import queries
from billweave.reports import customers, revenue
from billweave.sources.store import Store
from tests.rows import (
    LARGE_TABLE_SPARK_CONF,
    customer,
    invoice,
    create_ledger,
    subscription,
    texts,
    write_tables,
)


@pytest.fixture(autouse=True)
def as_on_a_cluster(configure):
    configure(LARGE_TABLE_SPARK_CONF)


def test_revenue_is_zero_filled_for_every_month_and_plan_in_use(spark):
    ledger = create_ledger(
        spark,
        subscriptions=[
            subscription(
                "S1", start_date="2026-06-10", status="paused", customer_id="nobody"
            ),
            subscription("S2", start_date="2026-09-01", plan_name="scale"),
        ],
        invoices=[
            invoice("opens the period", invoice_date="2026-05-31", status="open"),
            invoice("first of two", invoice_date="2026-07-01"),
            invoice(
                "on the cutoff", invoice_date="2026-07-28", amount="100", currency="SEK"
            ),
            invoice("too late", invoice_date="2026-07-29"),
            invoice("orphan", invoice_date="2020-01-01", subscription_id="S9"),
        ],
    )
    assert texts(ledger.fct_mrr_monthly_by_plan) == [
        ("2026-05-01", "scale", "0.00", 0, 0),
        ("2026-05-01", "starter", "0.00", 0, 0),
        ("2026-06-01", "scale", "0.00", 0, 0),
        ("2026-06-01", "starter", "0.00", 0, 0),
        ("2026-07-01", "scale", "0.00", 0, 0),
        ("2026-07-01", "starter", "37.70", 2, 1),
    ]
    assert texts(ledger.int_month_spine) == [
        ("2026-05-01",),
        ("2026-06-01",),
        ("2026-07-01",),
    ]


def test_monthly_marts_are_empty_when_all_data_is_after_cutoff_month(spark):
    ledger = create_ledger(spark, subscriptions=[subscription(start_date="2026-08-01")])
    assert (
        texts(ledger.fct_mrr_monthly_by_plan) == texts(ledger.fct_churn_monthly) == []
    )


def test_churn_counts_only_cancellations_with_valid_past_end_date(spark):
    def make_subscription(end_date, price, status="cancelled"):
        return subscription(None, end_date=end_date, monthly_price=price, status=status)

    churned = [
        make_subscription("2026-05-01", "10"),
        make_subscription("2026-05-31", "20.50"),
        make_subscription("2026-07-28", "7"),
    ]
    excluded = [
        make_subscription("2026-07-29", "1"),
        make_subscription(None, "2"),
        make_subscription("2026-04-30", "3"),
    ]
    ledger = create_ledger(
        spark,
        subscriptions=[
            *churned,
            *excluded,
            make_subscription("2026-06-10", "4", status="paused"),
        ],
    )
    churn_df = ledger.fct_churn_monthly
    assert texts(churn_df) == [
        ("2026-05-01", 2, "30.50"),
        ("2026-06-01", 0, "0.00"),
        ("2026-07-01", 1, "7.00"),
    ]
    assert texts(revenue.churn_summary(churn_df, months=2)) == [(3, "37.50", 1)]
    nonzero_churn_df = revenue.churn_series(churn_df, nonzero_only=True)
    assert texts(nonzero_churn_df, "position", "churn_month") == [
        (1, "2026-05-01"),
        (2, "2026-07-01"),
    ]


def test_customer_mart_uses_highest_priority_subscription_state(spark):
    ledger = create_ledger(
        spark,
        customers=[customer(f"C{number}") for number in range(1, 6)],
        subscriptions=[
            subscription("S1", plan_name="starter", start_date="2026-01-01"),
            subscription("S2", plan_name="growth", status="cancelled"),
            subscription("S3", customer_id="C2", plan_name="growth", status="paused"),
            subscription(
                "S4",
                customer_id="C2",
                plan_name="scale",
                status="cancelled",
                end_date="2026-12-31",
            ),
            subscription("S5", customer_id="C3", status="cancelled"),
            subscription("S6", customer_id="C4", monthly_price="0"),
        ],
        invoices=[
            invoice("I1"),
            invoice("I2", subscription_id="S2", amount="99"),
            invoice("I3", subscription_id="S4", amount="299"),
            invoice("I4", subscription_id="S4", amount=None),
        ],
    )
    assert texts(
        ledger.dim_customer_ltv.drop("customer_name", "email", "country", "created_at")
    ) == [
        (
            "C1",
            "2026-01-01",
            2,
            1,
            "growth, starter",
            "starter",
            "active",
            "128.00",
            2,
            False,
        ),
        (
            "C2",
            "2026-05-01",
            2,
            0,
            "growth, scale",
            "scale",
            "pending_cancellation",
            "299.00",
            1,
            True,
        ),
        ("C3", "2026-05-01", 1, 0, "starter", None, "cancelled", "0.00", 0, False),
        ("C4", None, 0, 0, None, None, "no_eligible_subscription", "0.00", 0, True),
        ("C5", None, 0, 0, None, None, "no_eligible_subscription", "0.00", 0, False),
    ]


def test_ties_are_broken_by_earliest_month_and_lowest_id(spark):
    ledger = create_ledger(
        spark,
        customers=[customer(None), customer("C3"), customer("C2"), customer("C1")],
        subscriptions=[
            subscription("S1"),
            subscription("S2", customer_id="C2"),
            subscription("S3", customer_id="C9"),
        ],
        invoices=[
            invoice(f"I{n}", subscription_id=f"S{n}", invoice_date=f"2026-0{8 - n}-01")
            for n in (1, 2, 3)
        ],
    )
    mrr_df = ledger.fct_mrr_monthly_by_plan
    assert texts(revenue.mrr_peak_and_latest(mrr_df), "peak_month", "last_month") == [
        ("2026-05-01", "2026-07-01")
    ]
    ranking_df = customers.top_customers(ledger.dim_customer_ltv, mrr_df, count=3)
    assert texts(ranking_df, "position", "customer_id", "revenue_share") == [
        (1, "C1", 1 / 3),
        (2, "C2", 1 / 3),
        (3, "C3", 0),
    ]


def test_materializing_relation_overwrites_table_and_view(spark, tmp_path):
    target = str(tmp_path / "target")
    for name in ("earlier", "later"):
        source = write_tables(
            tmp_path / name, raw_subscriptions=[subscription(name, status=None)]
        )
        queries.rej_subscriptions(spark, source, target=target)
    assert texts(Store(spark, target).read("rej_subscriptions"), "subscription_id") == [
        ("later",)
    ]
    assert texts(spark.table("rej_subscriptions"), "subscription_id") == [("later",)]
