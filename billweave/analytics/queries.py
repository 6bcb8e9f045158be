"""Entry points for the analytics jobs, which read from a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from billweave.analytics import (
    breakdowns,
    exchange_rates,
    identity,
    lifecycle,
    projections,
    receivables,
    retention,
)
from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.plans.ledger import Ledger
from billweave.sources.tables import read_table


def mrr_movements(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down monthly billed revenue changes into new, reactivated, expansion, contraction and lost."""
    return retention.mrr_movements(Ledger.open(spark, data_dir, config))


def cohort_retention(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly customer retention and revenue for each first-payment cohort."""
    return retention.cohort_retention(Ledger.open(spark, data_dir, config))


def net_revenue_retention(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute year-over-year net and gross revenue retention for each month."""
    return retention.net_revenue_retention(Ledger.open(spark, data_dir, config))


def contractual_mrr_monthly(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll forward subscription counts and contractual MRR by month and plan, with churn rate and billed MRR."""
    return retention.contractual_mrr(Ledger.open(spark, data_dir, config))


def approx_paying_customers(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate monthly, trailing-year and cumulative distinct paying customers, per plan and overall."""
    return retention.approx_paying_customers(Ledger.open(spark, data_dir, config))


def unbilled_months(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find revenue leakage: months in which a subscription was due for billing but has no valid invoice."""
    return receivables.unbilled_months(Ledger.open(spark, data_dir, config))


def receivables_aging(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate each customer's open and failed invoices into aging buckets as of the cutoff."""
    return receivables.receivables_aging(Ledger.open(spark, data_dir, config))


def failed_payment_streaks(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find streaks of consecutive failed invoices per subscription and flag whether payment resumed."""
    return receivables.failed_payment_streaks(Ledger.open(spark, data_dir, config))


def customer_running_revenue(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build customer statements listing each paid invoice with the customer's running revenue total."""
    return receivables.customer_statements(
        Ledger.open(spark, data_dir, config).int_paid_invoices
    )


def customer_service_periods(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Merge overlapping subscriptions into service periods to show customer-level churn and reactivation."""
    return lifecycle.service_periods(
        Ledger.open(spark, data_dir, config).stg_subscriptions, config.cutoff
    )


def subscription_survival(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate survival curves per plan, treating ongoing subscriptions as right-censored."""
    return lifecycle.survival_curves(
        Ledger.open(spark, data_dir, config).stg_subscriptions, config.cutoff
    )


def subscription_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace consecutive subscriptions to their chain root to distinguish plan changes from churn."""
    return lifecycle.subscription_chains(Ledger.open(spark, data_dir).stg_subscriptions)


def backfill_customer_status(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backfill customer counts and lifetime revenue by status for every past month-end cutoff."""
    return lifecycle.backfill_monthly_status(Ledger.open(spark, data_dir, config))


def revenue_cube(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute revenue and distinct paying customers by quarter, country and plan, with all subtotals."""
    return breakdowns.revenue_cube(Ledger.open(spark, data_dir, config))


def revenue_concentration(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate lifetime revenue by customer percentile band, highest revenue first."""
    return breakdowns.revenue_concentration(
        Ledger.open(spark, data_dir, config).dim_customer_ltv
    )


def approx_ltv_quantiles(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate percentiles of customer lifetime revenue per country and overall."""
    return breakdowns.ltv_quantiles(
        Ledger.open(spark, data_dir, config).dim_customer_ltv
    )


def invoice_distribution_drift(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure month-over-month drift in the distribution of paid amounts for each plan."""
    return breakdowns.amount_drift(Ledger.open(spark, data_dir, config))


def mrr_at_dated_rates(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute billed revenue, converting each invoice at the ``fx_rates`` rate effective on its invoice date."""
    fx_rates = read_table(spark, data_dir, "fx_rates")
    return exchange_rates.mrr_at_historical_rates(
        Ledger.open(spark, data_dir, config), fx_rates
    )


def customer_identity_groups(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Group customer records by matching contact details and compute each group's lifetime revenue."""
    return identity.resolve_customer_identities(Ledger.open(spark, data_dir, config))


def mrr_forecast(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast six months of billed revenue per country and plan from the last twelve complete months."""
    return projections.revenue_forecast(Ledger.open(spark, data_dir, config))


def plan_mix_projection(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Project the plan mix of existing customers for 24 months from observed monthly transitions."""
    return projections.project_plan_mix(
        projections.count_plan_transitions(Ledger.open(spark, data_dir, config))
    )
