"""Entry points that compute report metrics directly from a directory of Parquet exports.

If the warehouse is already built, pass the marts from ``Warehouse.published()`` to the underlying functions instead.
"""

from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.plans.ledger import QUARANTINE, Ledger
from billweave.reports import customers, overview, revenue


def report_headline_figures(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the report's headline KPIs as a single row."""
    return overview.headline_figures(Ledger.open(spark, data_dir, config).summed_once())


def cleaning_funnel(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return row counts per layer, with totals for removed duplicates, quarantined rows and usable rows."""
    return overview.cleaning_funnel(Ledger.open(spark, data_dir, config).layer_counts)


def quarantine_ledger(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all quarantined subscriptions and invoices with row numbers and reject reasons."""
    ledger = Ledger.open(spark, data_dir, config).computing_once(*QUARANTINE)
    return overview.quarantine_ledger(ledger.rej_subscriptions, ledger.rej_invoices)


def masked_active_customers(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return active customers whose latest subscription is not active."""
    return customers.masked_active_customers(
        Ledger.open(spark, data_dir, config).stg_subscriptions
    )


def top_customers(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top 25 customers by lifetime revenue."""
    ledger = Ledger.open(spark, data_dir, config).computing_once("owner_totals")
    total_revenue_df = ledger.owner_totals.selectExpr(
        "sum(lifetime_paid_eur) AS mrr_eur"
    )
    return customers.top_customers(ledger.dim_customer_ltv, total_revenue_df)


def status_distribution(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count customers by their highest-priority subscription state as of the cutoff."""
    return customers.status_distribution(
        Ledger.open(spark, data_dir, config).dim_customer_ltv
    )


def revenue_by_country(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return countries ranked by lifetime revenue, with revenue per customer."""
    return customers.revenue_by_country(
        Ledger.open(spark, data_dir, config).dim_customer_ltv
    )


def mrr_pivot(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly billed revenue pivoted by plan, with monthly totals."""
    return revenue.mrr_pivot(
        Ledger.open(spark, data_dir, config).fct_mrr_monthly_by_plan
    )


def plan_revenue_share(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each plan's share of total billed revenue."""
    return revenue.plan_revenue_share(
        Ledger.open(spark, data_dir, config).fct_mrr_monthly_by_plan
    )
