"""Entry points that stream a stored table through a job in micro-batches and return the final result.

Given the ``target`` of a completed or interrupted run, a job resumes from it and reads only unprocessed
rows. To consume a live source instead, instantiate the job directly and call ``start``.
"""

from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.plans.ledger import Ledger
from billweave.sources.store import Store
from billweave.sources.tables import read_table
from billweave.streaming.backfill import backfill
from billweave.streaming.billing import ChurnByPlan, InvoiceClassification, MrrByPlan
from billweave.streaming.change_feed import (
    DunningSessions,
    FailureWindows,
    InvoiceUpsert,
    PaymentDelays,
)
from billweave.streaming.job import StreamJob


def stream_invoice_classification(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Stage or quarantine incoming invoices and return the stored totals by disposition and month."""
    store = Store.for_job(spark, "invoice_classification", target)
    job = InvoiceClassification(store, Ledger.open(spark, data_dir, config))
    return backfill(job, read_table(spark, data_dir, "raw_invoices"))


def stream_mrr_by_plan(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Incrementally aggregate billed revenue by month and plan, including late-arriving invoices."""
    store = Store.for_job(spark, "mrr_by_plan", target)
    job = MrrByPlan(store, Ledger.open(spark, data_dir, config))
    return backfill(job, read_table(spark, data_dir, "raw_invoices"))


def stream_churn_monthly(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Incrementally aggregate churn by month and plan, deduplicating redelivered subscription rows."""
    job = ChurnByPlan(Store.for_job(spark, "churn_by_plan", target), config)
    return backfill(job, read_table(spark, data_dir, "raw_subscriptions"))


def stream_invoice_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest state of every changed invoice from the out-of-order change feed."""
    job = InvoiceUpsert(Store.for_job(spark, "invoice_upsert", target))
    return backfill(job, read_table(spark, data_dir, "invoice_changes"))


def stream_payment_delays(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Match newly issued invoices with their payments within 30 days and compute the payment delay."""
    return _backfill_change_feed(
        PaymentDelays(Store.for_job(spark, "payment_delays", target)), data_dir
    )


def stream_failure_windows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Monitor the payment failure rate per currency over 24-hour windows that slide every 6 hours."""
    return _backfill_change_feed(
        FailureWindows(Store.for_job(spark, "failure_windows", target)), data_dir
    )


def stream_dunning_sessions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Sessionize each subscription's failed payment attempts using a 72-hour inactivity gap."""
    return _backfill_change_feed(
        DunningSessions(Store.for_job(spark, "dunning_sessions", target)), data_dir
    )


def _backfill_change_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return backfill(
        job, read_table(job.store.spark, data_dir, "invoice_changes"), "received_at"
    )
