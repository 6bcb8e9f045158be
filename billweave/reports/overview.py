"""Warehouse-wide summary metrics."""

from pyspark.sql import DataFrame

from billweave.functions.money import safe_divide
from billweave.operators.ordered import add_row_numbers
from billweave.operators.reshape import grand_totals, combine_summaries, union_by_name
from billweave.plans.ledger import Ledger
from billweave.reports.customers import top_customer_revenue
from billweave.reports.revenue import churn_summary, mrr_peak_and_latest


def cleaning_funnel(layer_counts_df: DataFrame) -> DataFrame:
    """Extend the layer counts with totals for raw rows, removed duplicates, quarantined rows and usable rows."""
    return layer_counts_df.selectExpr(
        "*",
        "raw_c + raw_s + raw_i AS raw_total",
        "raw_c + raw_s - stg_c - stg_s - rej_s AS collapsed",
        "rej_s + rej_i AS quarantined",
        "stg_c + stg_s + stg_i AS usable",
    )


def quarantine_ledger(
    rejected_subscriptions_df: DataFrame, rejected_invoices_df: DataFrame
) -> DataFrame:
    """Return all quarantined records, numbered by reject reason and then ID, with null IDs last."""
    quarantined_df = union_by_name(
        [
            rejected_subscriptions_df.selectExpr(
                "subscription_id AS record_id", "reject_reason"
            ),
            rejected_invoices_df.selectExpr("invoice_id AS record_id", "reject_reason"),
        ]
    )
    return add_row_numbers(
        quarantined_df, ["reject_reason", "record_id IS NULL", "record_id"]
    )


def headline_figures(ledger: Ledger) -> DataFrame:
    """Return one row of KPIs: revenue, latest and peak MRR, customers, concentration, churn and quarantine counts."""
    counts_df = grand_totals(
        ledger.layer_counts.select("paid", "rej_s", "rej_i"),
        ledger.dim_customer_ltv.selectExpr(
            "1 AS customers", "int(current_status = 'active') AS active_customers"
        ),
    )
    revenue_df = mrr_peak_and_latest(ledger.fct_mrr_monthly_by_plan)
    churn_df = churn_summary(ledger.fct_churn_monthly)
    return combine_summaries(
        revenue_df,
        counts_df,
        top_customer_revenue(ledger.dim_customer_ltv, 10),
        churn_df,
    ).selectExpr(
        *revenue_df.columns,
        "paid AS paid_invoices",
        "customers",
        "active_customers",
        f"{safe_divide('top_eur', 'revenue_eur')} AS top10_share",
        *churn_df.columns,
        "rej_s AS quarantined_subscriptions",
        "rej_i AS quarantined_invoices",
    )
