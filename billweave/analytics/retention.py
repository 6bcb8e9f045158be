"""MRR movement, retention and churn metrics.

Revenue is aggregated per customer and month before applying window functions, so each window
partition has one row per month, even for high-volume customers such as resellers.
"""

from pyspark.sql import DataFrame

from billweave.config import TOTAL_LABEL
from billweave.functions.dates import month_of, month_diff
from billweave.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    literal,
    aliased_columns,
    over,
    record,
)
from billweave.functions.money import round_money, money_or_zero, money_sum, safe_divide
from billweave.functions.sketches import distinct_estimate, distinct_sketch
from billweave.operators.reshape import fill_missing_months, union_by_name
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import churn_totals, earliest_start_months


def mrr_movements(ledger: Ledger) -> DataFrame:
    """Break down monthly billed revenue changes into new, reactivated, expansion, contraction and lost."""
    # Keep invoices that are unpaid or have no customer ID as zeros: they can still start the reporting period.
    monthly = (
        ledger.revenue_rows("customer_id")
        .groupBy("customer_id", "invoice_month")
        .agg(*aliased_columns(eur=money_sum("paid_eur", "customer_id IS NOT NULL")))
    )
    customer_window = over(["customer_id"], ["invoice_month"])
    with_prior_revenue = monthly.select(
        "*",
        *aliased_columns(
            last_eur=f"if(lag(invoice_month) {customer_window} = add_months(invoice_month, -1), lag(eur) {customer_window}, 0)",
            paid_before=f"count_if(eur > 0) {over(['customer_id'], ['invoice_month'], PRECEDING_ROWS_FRAME)} > 0",
        ),
    )
    totals = (
        union_by_name(
            [
                with_prior_revenue,
                earliest_start_months(ledger.stg_subscriptions).dropna(),
            ]
        )
        .groupBy(*aliased_columns(revenue_month="invoice_month"))
        .agg(
            *aliased_columns(
                new_eur=money_sum("eur", "NOT paid_before"),
                reactivated_eur=money_sum("eur", "paid_before AND last_eur = 0"),
                expansion_eur=money_sum(
                    "eur - last_eur", "0 < last_eur AND last_eur < eur"
                ),
                contraction_eur=money_sum(
                    "last_eur - eur", "0 < eur AND eur < last_eur"
                ),
                continued_eur=money_sum("last_eur", "eur > 0"),
                closing_eur=money_sum("eur"),
            )
        )
    )
    opening_mrr = money_or_zero(f"lag(closing_eur) {over((), ['revenue_month'])}")
    return fill_missing_months(
        totals, "revenue_month", ledger.config.cutoff_month
    ).selectExpr(
        "revenue_month",
        f"{opening_mrr} AS opening_eur",
        "new_eur",
        "reactivated_eur",
        "expansion_eur",
        "contraction_eur",
        f"{round_money(f'{opening_mrr} - continued_eur')} AS lost_eur",
        "closing_eur",
    )


def cohort_retention(ledger: Ledger) -> DataFrame:
    """Compute monthly customer retention and revenue for each first-payment cohort."""
    monthly = (
        customer_payments(ledger)
        .groupBy("customer_id", "invoice_month")
        .agg(*aliased_columns(eur=money_sum("paid_eur")))
    )
    totals = (
        monthly.selectExpr(
            "*", f"min(invoice_month) {over(['customer_id'])} AS cohort_month"
        )
        .groupBy("cohort_month", "invoice_month")
        .agg(
            *aliased_columns(paying_customers="count(*)", revenue_eur=money_sum("eur"))
        )
    )
    filled = fill_missing_months(
        totals, "invoice_month", ledger.config.cutoff_month, by=["cohort_month"]
    )
    cohort_window = over(["cohort_month"], ["invoice_month"])
    cohort_size = f"first(paying_customers) {cohort_window}"
    return filled.filter("invoice_month >= cohort_month").selectExpr(
        "cohort_month",
        f"{month_diff('cohort_month', 'invoice_month')} AS months_since",
        f"{cohort_size} AS cohort_customers",
        "paying_customers",
        "revenue_eur",
        f"{safe_divide('paying_customers', cohort_size)} AS retention",
        f"{round_money(f'sum(revenue_eur) {cohort_window}')} AS cumulative_eur",
    )


def net_revenue_retention(ledger: Ledger) -> DataFrame:
    """Compute monthly net and gross revenue retention for customers who paid twelve months earlier."""
    # Emit each payment for its own month and as the baseline twelve months later to avoid a self-join.
    current = record(revenue_month="invoice_month", is_base="false")
    baseline = record(revenue_month="add_months(invoice_month, 12)", is_base="true")
    per_customer = (
        customer_payments(ledger)
        .selectExpr("customer_id", "paid_eur", f"inline(array({current}, {baseline}))")
        .filter(f"revenue_month <= {literal(ledger.config.cutoff_month)}")
        .groupBy("customer_id", "revenue_month")
        .agg(
            *aliased_columns(
                eur_then=money_sum("paid_eur", "is_base"),
                eur_now=money_sum("paid_eur", "NOT is_base"),
            )
        )
    )
    totals = (
        per_customer.filter("eur_then > 0")
        .groupBy("revenue_month")
        .agg(
            *aliased_columns(
                base_customers="count(*)",
                base_eur=money_sum("eur_then"),
                current_eur=money_sum("eur_now"),
                kept_eur=money_sum("least(eur_then, eur_now)"),
            )
        )
    )
    return totals.select(
        "*",
        *aliased_columns(
            net_retention=safe_divide("current_eur", "base_eur"),
            gross_retention=safe_divide("kept_eur", "base_eur"),
        ),
    )


def contractual_mrr(ledger: Ledger) -> DataFrame:
    """Roll forward subscription counts and contractual MRR by month and plan, alongside billed MRR."""
    subscriptions = ledger.stg_subscriptions
    cutoff = ledger.config.cutoff
    starts = subscriptions.filter(f"start_date <= {literal(cutoff)}").selectExpr(
        f"{month_of('start_date')} AS revenue_month",
        "plan_name",
        "1 AS started",
        "monthly_price AS net_eur",
    )
    churn = churn_totals(subscriptions, cutoff, ["plan_name"]).selectExpr(
        "churn_month AS revenue_month",
        "plan_name",
        "churned_subscriptions AS churned",
        "-churned_mrr_eur AS net_eur",
    )
    movements = (
        union_by_name([ledger.fct_mrr_monthly_by_plan, starts, churn])
        .groupBy("revenue_month", "plan_name")
        .agg(
            *aliased_columns(
                started="count(started)",
                churned="coalesce(sum(churned), 0)",
                net_eur=money_sum("net_eur"),
                billed_mrr_eur=money_sum("mrr_eur"),
            )
        )
    )
    plan_window = over(["plan_name"], ["revenue_month"])
    closing_count = f"sum(started - churned) {plan_window}"
    opening_count = f"{closing_count} - started + churned"
    return movements.selectExpr(
        "revenue_month",
        "plan_name",
        f"{opening_count} AS opening_subscriptions",
        "started",
        "churned",
        f"{closing_count} AS closing_subscriptions",
        f"{round_money(f'sum(net_eur) {plan_window}')} AS contractual_mrr_eur",
        "billed_mrr_eur",
        f"{safe_divide('churned', opening_count)} AS churn_rate",
    )


def approx_paying_customers(ledger: Ledger) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct paying customers, per plan and overall.

    All estimates are merged from one HyperLogLog sketch per month and plan, so customer IDs are never shuffled.
    """
    start_months = earliest_start_months(ledger.stg_subscriptions, ["plan_name"])
    sketches = (
        union_by_name([ledger.revenue_rows("customer_id", "plan_name"), start_months])
        .groupBy(*aliased_columns(revenue_month="invoice_month"), "plan_name")
        .agg(
            *aliased_columns(payers=distinct_sketch("customer_id", "paid_invoices > 0"))
        )
        .selectExpr(
            "revenue_month",
            f"explode(array(plan_name, {literal(TOTAL_LABEL)})) AS plan_name",
            "payers",
        )
        .groupBy("revenue_month", "plan_name")
        .agg(*aliased_columns(payers="hll_union_agg(payers)"))
    )
    filled = fill_missing_months(
        sketches,
        "revenue_month",
        ledger.config.cutoff_month,
        by=["plan_name"],
        filler="NULL",
    )

    def estimate_rolling_payers(lookback: str) -> str:
        rolling_window = over(
            ["plan_name"],
            ["revenue_month"],
            f"ROWS BETWEEN {lookback} PRECEDING AND CURRENT ROW",
        )
        return distinct_estimate(f"hll_union_agg(payers) {rolling_window}")

    return filled.select(
        "revenue_month",
        "plan_name",
        *aliased_columns(
            month_customers=distinct_estimate("payers"),
            trailing_year_customers=estimate_rolling_payers("11"),
            to_date_customers=estimate_rolling_payers("UNBOUNDED"),
        ),
    )


def customer_payments(ledger: Ledger) -> DataFrame:
    """Return positive revenue rows with a non-null customer ID, even if it has no matching customer record."""
    return ledger.revenue_rows("customer_id").filter(
        "customer_id IS NOT NULL AND paid_eur > 0"
    )
