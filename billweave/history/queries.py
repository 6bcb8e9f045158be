"""Entry points for incremental loads and snapshot comparisons over a directory of Parquet tables.

Given the ``target`` of a previous or interrupted run, a job resumes from there and processes only new data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.history import snapshots
from billweave.history.changes import InvoiceTable
from billweave.history.incremental_mrr import IncrementalMrr
from billweave.history.subscription_versions import SubscriptionHistory
from billweave.plans.ledger import Ledger
from billweave.sources.store import Store
from billweave.sources.tables import read_table

# The change feed extends two months past the exports' cutoff.
FEED_CONFIG = BillingConfig(cutoff=date(2026, 9, 28))


def merge_invoice_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw invoices, merge the change feed in monthly batches, and return the current table."""
    table = InvoiceTable(Store.for_job(spark, "invoices", target))
    table.initialize(read_table(spark, data_dir, "raw_invoices"))
    table.catch_up(read_table(spark, data_dir, "invoice_changes"))
    return table.rows()


def incremental_mrr_update(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = FEED_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Initialize the revenue mart, apply the change feed in monthly batches, and return the mart with MRR deltas."""
    mart = IncrementalMrr(Store.for_job(spark, "incremental_mrr", target))
    mart.initialize(Ledger.open(spark, data_dir, config))
    mart.catch_up(read_table(spark, data_dir, "invoice_changes"))
    return mart.mart()


def subscription_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge each snapshot into a version history of plan, price, status and end date, and return it."""
    history = SubscriptionHistory(Store.for_job(spark, "subscription_history", target))
    history.catch_up(read_table(spark, data_dir, "subscription_snapshots"))
    return history.versions()


def invoice_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices added, changed or removed in each snapshot."""
    return snapshots.diff_invoice_snapshots(
        read_table(spark, data_dir, "invoice_snapshots")
    )


def mrr_restatements(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return closed-month revenue restatements caused by late or corrected records between syncs."""
    return snapshots.find_restatements(
        *_read_billing_snapshots(spark, data_dir), config
    )


def mrr_by_historic_plan(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare revenue by the subscription's plan at invoice time with revenue by its current plan."""
    return snapshots.revenue_by_historic_plan(
        *_read_billing_snapshots(spark, data_dir), config
    )


def _read_billing_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "subscription_snapshots"), read_table(
        spark, data_dir, "invoice_snapshots"
    )
