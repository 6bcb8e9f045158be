"""Entry points for staging, quarantine and the marts, computed from a directory of Parquet exports.

Functions that accept a ``target`` overwrite their result there and register it as a view with the
relation's name. If ``target`` is omitted, they use a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.plans import revenue
from billweave.plans.ledger import Ledger
from billweave.sources.store import Store


def base_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated, cleaned and typed subscriptions, with a reject reason on invalid rows."""
    return Ledger.open(spark, data_dir).base_subscriptions


def base_invoices(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return cleaned and typed invoices converted to EUR, with a reject reason on invalid rows."""
    return Ledger.open(spark, data_dir, config).base_invoices


def stg_customers(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return all customers, with invalid emails and creation dates set to null and the raw values preserved."""
    return Ledger.open(spark, data_dir, config).stg_customers


def stg_subscriptions(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return valid subscriptions with their cleaned end date and their state as of the cutoff."""
    return Ledger.open(spark, data_dir, config).stg_subscriptions


def stg_invoices(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return valid invoices with their month and EUR amount."""
    return Ledger.open(spark, data_dir, config).stg_invoices


def rej_subscriptions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write rejected subscriptions to quarantine."""
    return _write_relation(spark, data_dir, DEFAULT_CONFIG, target, "rej_subscriptions")


def rej_invoices(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Write rejected invoices to quarantine, each with the EUR amount excluded from the marts."""
    return _write_relation(spark, data_dir, config, target, "rej_invoices")


def int_paid_invoices(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the invoices that count as revenue, with their plan and customer."""
    return Ledger.open(spark, data_dir, config).int_paid_invoices


def int_month_spine(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row per reporting month."""
    return Ledger.open(spark, data_dir, config).int_month_spine


def month_plan_grid(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every combination of reporting month and plan in use. Monthly reports must cover these keys."""
    ledger = Ledger.open(spark, data_dir, config)
    return revenue.month_plan_grid(ledger.int_month_spine, ledger.stg_subscriptions)


def fct_mrr_monthly_by_plan(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Write the mart of billed monthly recurring revenue (MRR) by month and plan."""
    return _write_relation(spark, data_dir, config, target, "fct_mrr_monthly_by_plan")


def dim_customer_ltv(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Write the customer mart: lifetime paid revenue, plan mix, status and a quarantine flag."""
    return _write_relation(spark, data_dir, config, target, "dim_customer_ltv")


def fct_churn_monthly(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Write the mart of churned subscriptions and lost MRR by month."""
    return _write_relation(spark, data_dir, config, target, "fct_churn_monthly")


def customer_plan_mix(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return plans and status per customer id with a valid subscription, even if it has no customer record."""
    customer_totals = Ledger.open(spark, data_dir, config).owner_totals
    return customer_totals.filter(
        "customer_id IS NOT NULL AND subscriptions_count > 0"
    ).selectExpr(
        "customer_id",
        "first_subscription_date",
        "subscriptions_count",
        "active_subscriptions",
        "plans_ever",
        "current_plans",
        "current_status",
    )


def customer_revenue(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return revenue per paying customer, including unknown and null ids so it reconciles with the revenue mart."""
    customer_totals = Ledger.open(spark, data_dir, config).owner_totals
    return customer_totals.filter("paid_invoices > 0").selectExpr(
        "customer_id", "lifetime_paid_eur", "paid_invoices"
    )


def customers_with_exclusions(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ids of customers whose metrics exclude a quarantined subscription or invoice."""
    customer_totals = Ledger.open(spark, data_dir, config).owner_totals
    return customer_totals.filter(
        "customer_id IS NOT NULL AND has_excluded_records"
    ).select("customer_id")


def _write_relation(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig,
    target: str | None,
    name: str,
) -> DataFrame:
    return Store.for_job(spark, name, target).replace(
        name, Ledger.open(spark, data_dir, config)[name]
    )
