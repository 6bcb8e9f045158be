"""Tests for cleaning, classification and quarantine against hand-computed expected results."""

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from billweave.config import BillingConfig
from tests.rows import customer, invoice, create_ledger, subscription, texts


def test_derives_subscription_state_and_validated_end_date(spark):
    ledger = create_ledger(
        spark,
        subscriptions=[
            subscription("on cutoff", start_date="2026-07-28"),
            subscription("tomorrow", start_date="2026-07-29", status="paused"),
            subscription("notice given", end_date="2026-07-29", status="cancelled"),
            subscription("ends on cutoff", end_date="2026-07-28", status="cancelled"),
            subscription("ends at once", end_date="2026-05-01", status="cancelled"),
            subscription("ends too early", end_date="2026-04-30", status="cancelled"),
            subscription(
                "withdrawn",
                start_date="2026-08-01",
                end_date="2026-09-01",
                status="cancelled",
            ),
            subscription("unusable", plan_name="legacy"),
        ],
    )
    assert texts(
        ledger.stg_subscriptions, "subscription_id", "end_date", "subscription_state"
    ) == [
        ("ends at once", "2026-05-01", "cancelled"),
        ("ends on cutoff", "2026-07-28", "cancelled"),
        ("ends too early", None, "cancelled"),
        ("notice given", "2026-07-29", "pending_cancellation"),
        ("on cutoff", None, "active"),
        ("tomorrow", None, "pending"),
        ("withdrawn", "2026-09-01", "cancelled"),
    ]


def test_subscription_gets_first_matching_reject_reason(spark):
    faults = {
        "unknown_plan": {"plan_name": None},
        "non_positive_price": {"monthly_price": "0.004"},
        "missing_start_date": {"start_date": " "},
        "unknown_status": {"status": "trial"},
    }
    rows = [
        subscription(reason, **overrides)
        for reason, overrides in accumulate_faults_in_reverse(faults)
    ]
    ledger = create_ledger(
        spark,
        subscriptions=[
            *rows,
            subscription("fine", plan_name=" SCALE ", customer_id=None),
        ],
    )
    assert texts(
        ledger.rej_subscriptions, "subscription_id", "reject_reason"
    ) == sorted(zip(faults, faults))


def test_invoice_gets_first_matching_reject_reason(spark):
    faults = {
        "missing_invoice_date": {"invoice_date": ""},
        "missing_amount": {"amount": None},
        "non_positive_amount": {"amount": "0.004"},
        "unsupported_currency": {"currency": "USD"},
        "unknown_status": {"status": "void"},
        "unknown_subscription": {"subscription_id": None},
        "rejected_subscription": {"subscription_id": "S2"},
    }
    ledger = create_ledger(
        spark,
        subscriptions=[
            subscription(),
            subscription("S2", monthly_price="-99"),
            subscription(None),
        ],
        invoices=[
            invoice("fine", status="PAID "),
            *(invoice(r, **v) for r, v in accumulate_faults_in_reverse(faults)),
        ],
    )
    assert texts(ledger.rej_invoices, "invoice_id", "reject_reason") == sorted(
        zip(faults, faults)
    )
    assert texts(ledger.stg_invoices, "invoice_id", "status") == [("fine", "paid")]


def accumulate_faults_in_reverse(faults: dict[str, dict]):
    overrides = {}
    for reason in reversed(faults):
        overrides = overrides | faults[reason]
        yield reason, overrides


def test_currency_conversion_is_exact_and_uses_configured_rates(spark):
    config = BillingConfig(
        eur_rates={"SEK": Decimal("0.087"), "NOK": Decimal("0.08512345")}
    )
    amounts = [
        ("5.00", "SEK"),
        ("15.00", " sek"),
        ("-5.00", "SEK"),
        ("9999999999.99", "NOK"),
        ("1", "EUR"),
    ]
    rows = [
        invoice(str(i), amount=amount, currency=currency)
        for i, (amount, currency) in enumerate(amounts)
    ]
    converted = texts(
        create_ledger(spark, config, invoices=rows).base_invoices,
        "invoice_id",
        "amount_eur",
    )
    assert [amount_eur for _, amount_eur in converted] == [
        "0.44",
        "1.31",
        "-0.44",
        "851234500.00",
        None,
    ]


def test_only_exact_duplicates_are_removed_and_conflicts_fan_out_invoices(spark):
    ledger = create_ledger(
        spark,
        subscriptions=[
            subscription(),
            subscription(),
            subscription(status="ACTIVE"),
            subscription(plan_name="?"),
        ],
        invoices=[invoice()],
    )
    relations = (
        "stg_subscriptions",
        "rej_subscriptions",
        "stg_invoices",
        "rej_invoices",
        "int_paid_invoices",
    )
    assert [ledger[name].count() for name in relations] == [2, 1, 2, 1, 4]
    assert texts(ledger.layer_counts, "stg_s", "rej_s", "stg_i", "rej_i", "paid") == [
        (2, 1, 2, 1, 4)
    ]


def test_customers_retain_raw_values_when_invalid_fields_are_nulled(spark):
    ledger = create_ledger(
        spark,
        customers=[
            customer(
                "C1", email=" not-an-email ", country=" se", created_at="2026-05-02"
            ),
            customer("C2", email=" ", country="", created_at="2026-07-29"),
            customer("C3", created_at=" 2026-07-28"),
        ],
        subscriptions=[
            subscription(plan_name="a rejected row still dates its customer")
        ],
    )
    assert texts(ledger.stg_customers.drop("customer_name")) == [
        ("C1", None, "not-an-email", "SE", None, "2026-05-02"),
        ("C2", None, None, None, None, "2026-07-29"),
        ("C3", "ada@example.com", "ada@example.com", "DE", "2026-07-28", "2026-07-28"),
    ]


@pytest.mark.parametrize(
    ("relation", "table", "row"),
    [
        (
            "base_subscriptions",
            "subscriptions",
            subscription(monthly_price="123456789"),
        ),
        (
            "stg_subscriptions",
            "subscriptions",
            subscription(plan_name=None, end_date="2024-02-30"),
        ),
        ("stg_customers", "customers", customer(None, created_at="2024")),
        ("base_invoices", "invoices", invoice(amount="12,50")),
        (
            "int_paid_invoices",
            "invoices",
            invoice(subscription_id=None, status="void", invoice_date="soon"),
        ),
        (
            "fct_mrr_monthly_by_plan",
            "invoices",
            invoice(subscription_id="S9", invoice_date=None, amount="n/a"),
        ),
        (
            "fct_churn_monthly",
            "invoices",
            invoice(currency="USD", invoice_date="2026-5-1"),
        ),
        ("dim_customer_ltv", "invoices", invoice(status="open", amount="1e3")),
    ],
)
def test_malformed_value_raises_even_if_row_would_be_filtered_out(
    spark, relation, table, row
):
    tables = {
        "customers": [customer()],
        "subscriptions": [subscription()],
        "invoices": [invoice()],
    }
    tables[table].append(row)
    with pytest.raises(PySparkException, match="Malformed"):
        create_ledger(spark, **tables)[relation].collect()
