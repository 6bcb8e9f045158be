"""Reports on the MRR and churn marts. Both have only a few rows per month, so unpartitioned windows are safe."""

from pyspark.sql import DataFrame

from billweave.config import PLANS
from billweave.functions.expressions import literal, aliased_columns, over
from billweave.functions.money import money_sum, safe_divide


def mrr_series(mrr_df: DataFrame) -> DataFrame:
    """Add a ``position`` row number to the MRR mart, ordered by month and plan."""
    return mrr_df.selectExpr(
        f"bigint(row_number() {over((), ['revenue_month', 'plan_name'])}) AS position",
        "*",
    )


def churn_series(churn_df: DataFrame, *, nonzero_only: bool = False) -> DataFrame:
    """Add a ``position`` row number to the churn mart, ordered by month, optionally excluding zero-churn months."""
    months_df = (
        churn_df.filter("churned_subscriptions > 0") if nonzero_only else churn_df
    )
    return months_df.selectExpr(
        f"bigint(row_number() {over((), ['churn_month'])}) AS position", "*"
    )


def mrr_pivot(mrr_df: DataFrame) -> DataFrame:
    """Pivot MRR to one row per month, with a column per plan (most expensive first) and totals across plans."""
    plan_aggs = {
        f"{plan}_eur": money_sum("mrr_eur", f"plan_name = {literal(plan)}")
        for plan in reversed(PLANS)
    }
    return mrr_df.groupBy("revenue_month").agg(
        *aliased_columns(
            **plan_aggs,
            total_eur=money_sum("mrr_eur"),
            paying_subscriptions="sum(paying_subscriptions)",
        )
    )


def mrr_peak_and_latest(mrr_df: DataFrame) -> DataFrame:
    """Return one row: total revenue, the first, last and peak month (earliest on ties), and the scale plan's share."""
    return mrr_pivot(mrr_df).agg(
        *aliased_columns(
            revenue_eur=money_sum("total_eur"),
            first_month="min(revenue_month)",
            last_month="max(revenue_month)",
            last_mrr_eur="max_by(total_eur, revenue_month)",
            last_paying_subscriptions="max_by(paying_subscriptions, revenue_month)",
            peak_month="min_by(revenue_month, struct(-total_eur, revenue_month))",
            peak_mrr_eur="max(total_eur)",
            scale_share=safe_divide("sum(scale_eur)", "sum(total_eur)"),
        )
    )


def plan_revenue_share(mrr_df: DataFrame) -> DataFrame:
    """Return each plan's revenue, paid invoice count and share of total revenue across all months."""
    plan_totals_df = mrr_df.groupBy("plan_name").agg(
        *aliased_columns(
            revenue_eur=money_sum("mrr_eur"), paid_invoices="sum(paid_invoices)"
        )
    )
    return plan_totals_df.select(
        "*",
        *aliased_columns(
            revenue_share=safe_divide("revenue_eur", f"sum(revenue_eur) {over()}")
        ),
    )


def churn_summary(churn_df: DataFrame, months: int = 12) -> DataFrame:
    """Return one row: total churned subscriptions, churned MRR, and churn in the mart's last ``months`` months."""
    ranked_df = churn_df.selectExpr(
        "*", f"row_number() {over((), ['churn_month DESC'])} AS age"
    )
    return ranked_df.agg(
        *aliased_columns(
            churned_subscriptions="coalesce(sum(churned_subscriptions), 0)",
            churned_mrr_eur=money_sum("churned_mrr_eur"),
            **{
                f"churned_last_{months}_months": f"coalesce(sum(if(age <= {months}, churned_subscriptions, 0)), 0)"
            },
        )
    )
