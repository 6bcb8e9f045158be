"""Accounts receivable analytics: revenue leakage, aging, failed payment streaks and customer statements."""

from pyspark.sql import DataFrame

from billweave.functions.dates import month_of, month_offsets
from billweave.functions.expressions import literal, aliased_columns
from billweave.functions.money import round_money, money_sum
from billweave.operators.ordered import running_totals
from billweave.operators.reshape import sum_by_key, union_by_name
from billweave.operators.skew import salted_join
from billweave.plans.invoices import HAS_NO_DEFECT
from billweave.plans.ledger import Ledger

# Maps each aging report column to a SQL predicate on days since the invoice date.
AGING_BUCKETS = {
    "eur_0_30": "BETWEEN 0 AND 30",
    "eur_31_60": "BETWEEN 31 AND 60",
    "eur_61_90": "BETWEEN 61 AND 90",
    "eur_over_90": "> 90",
}


def unbilled_months(ledger: Ledger) -> DataFrame:
    """Find billable subscription months with no valid invoice, flagging those with a quarantined one.

    Billable subscriptions are already validated, so an invoice's validity depends only on its own fields.
    Due months and invoices can therefore be matched in one aggregation, with no join to classify invoices.
    """
    billing_end = f"least({literal(ledger.config.cutoff)}, end_date)"
    due_date = "add_months(start_date, offset)"
    due_months = (
        ledger.stg_subscriptions.selectExpr(
            "*", f"explode({month_offsets('start_date', billing_end)}) AS offset"
        )
        .filter(f"{due_date} <= {billing_end}")
        .selectExpr(
            "subscription_id", f"{month_of(due_date)} AS due_month", "monthly_price"
        )
    )
    invoices = ledger.typed_invoices.select(
        "subscription_id",
        *aliased_columns(due_month="invoice_month", usable=HAS_NO_DEFECT),
    )
    subscription_months = (
        union_by_name([due_months, invoices])
        .filter("subscription_id IS NOT NULL")
        .groupBy("subscription_id", "due_month")
        .agg(
            *aliased_columns(
                expected_eur=round_money("max(monthly_price)"),
                any_usable="bool_or(usable)",
            )
        )
    )
    return subscription_months.filter(
        "expected_eur IS NOT NULL AND any_usable IS NOT TRUE"
    ).selectExpr(
        "subscription_id",
        "due_month",
        "expected_eur",
        "any_usable IS FALSE AS quarantined",
    )


def receivables_aging(ledger: Ledger) -> DataFrame:
    """Aggregate each customer's open and failed invoices into aging buckets as of the cutoff."""
    age_days = f"datediff({literal(ledger.config.cutoff)}, invoice_date)"
    measures = {"unpaid_eur": money_sum("amount_eur")}
    measures |= {
        bucket: money_sum("amount_eur", f"{age_days} {predicate}")
        for bucket, predicate in AGING_BUCKETS.items()
    }
    unpaid = (
        ledger.typed_invoices.filter(
            f"{HAS_NO_DEFECT} AND status <> 'paid' AND {age_days} >= 0"
        )
        .groupBy("subscription_id")
        .agg(
            *aliased_columns(
                invoices="count(*)", oldest="min(invoice_date)", **measures
            )
        )
    )
    customer_lookup = ledger.stg_subscriptions.groupBy("subscription_id").agg(
        *aliased_columns(customer_id="min(customer_id)", usable_rows="count(*)")
    )
    return (
        unpaid.join(customer_lookup, "subscription_id")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                unpaid_invoices="sum(invoices * usable_rows)",
                oldest_invoice_date="min(oldest)",
                **{name: money_sum(f"{name} * usable_rows") for name in measures},
            )
        )
    )


def failed_payment_streaks(ledger: Ledger) -> DataFrame:
    """Find streaks of two or more failed invoices per subscription and flag whether payment resumed.

    The count of prior payments is the grouping key, as a streak shares it with the payment that ends it.
    Subscriptions with fewer than two failures cannot have a streak, so they are filtered out early.
    """
    invoices = ledger.typed_invoices.selectExpr("*", "int(status = 'paid') AS paid")
    is_attempted = (
        f"status <> 'open' AND invoice_date <= {literal(ledger.config.cutoff)}"
    )
    is_valid_attempt = f"{HAS_NO_DEFECT} AND invoice_id IS NOT NULL AND {is_attempted}"
    failures = invoices.filter(f"{is_valid_attempt} AND paid = 0").selectExpr(
        "subscription_id", "1 AS failures"
    )
    valid_subscriptions = ledger.stg_subscriptions.selectExpr(
        "subscription_id", "1 AS usable_rows"
    )
    candidates = sum_by_key(["subscription_id"], failures, valid_subscriptions).filter(
        "failures > 1 AND usable_rows > 0"
    )
    attempts = (
        salted_join(invoices, candidates, ["subscription_id"], "left_semi")
        .filter(is_valid_attempt)
        .select("subscription_id", "invoice_date", "invoice_id", "paid")
        .distinct()
    )
    with_payment_count = running_totals(
        attempts,
        ["subscription_id"],
        ["invoice_date", "invoice_id", "paid"],
        payments="paid",
    )
    streaks = with_payment_count.groupBy(
        "subscription_id", *aliased_columns(payments_before="payments - paid")
    ).agg(
        *aliased_columns(
            opening="min(struct(invoice_date, invoice_id))",
            last_date="max(if(paid = 0, invoice_date, NULL))",
            failed_invoices="count_if(paid = 0)",
            recovered="bool_or(paid = 1)",
        )
    )
    return streaks.filter("failed_invoices > 1").selectExpr(
        "subscription_id",
        "opening.invoice_id AS first_invoice_id",
        "opening.invoice_date AS first_date",
        "last_date",
        "failed_invoices",
        "recovered",
    )


def customer_statements(paid_invoices: DataFrame) -> DataFrame:
    """Return each paid invoice with the customer's running revenue total and invoice count."""
    line_items = paid_invoices.filter("customer_id IS NOT NULL").selectExpr(
        "customer_id", "invoice_id", "invoice_date", "amount_eur"
    )
    totals = running_totals(
        line_items,
        ["customer_id"],
        ["invoice_date", "invoice_id"],
        paid_to_date_eur="amount_eur",
        invoices_to_date="1",
    )
    return totals.selectExpr(
        *line_items.columns,
        f"{round_money('paid_to_date_eur')} AS paid_to_date_eur",
        "invoices_to_date",
    )
