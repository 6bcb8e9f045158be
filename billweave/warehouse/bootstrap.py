"""End-to-end pipeline that builds a validated warehouse and report extract from a folder of CSV exports."""

import logging

from pyspark.sql import DataFrame

from billweave.config import DEFAULT_CONFIG, TOTAL_LABEL, BillingConfig
from billweave.functions.expressions import literal
from billweave.operators.reshape import combine_summaries
from billweave.plans.ledger import Ledger
from billweave.quality.suites import summarize_check_results
from billweave.reports.extract import write_extract
from billweave.reports.overview import headline_figures
from billweave.sources.csv_exports import read_exports
from billweave.sources.store import Store
from billweave.warehouse.builds import Warehouse
from billweave.warehouse.names import DEFAULT_SCHEMAS, Schemas
from billweave.warehouse.raw_layer import sync_raw_layer

logger = logging.getLogger(__name__)

SUMMARY_FIGURES = (
    "revenue_eur",
    "paid_invoices",
    "last_month",
    "last_mrr_eur",
    "last_paying_subscriptions",
    "customers",
    "active_customers",
    "churned_subscriptions",
    "churned_mrr_eur",
    "quarantined_subscriptions",
    "quarantined_invoices",
)


def bootstrap(
    export_folder: str,
    store: Store,
    config: BillingConfig = DEFAULT_CONFIG,
    schemas: Schemas = DEFAULT_SCHEMAS,
) -> DataFrame:
    """Load, build, validate and publish the warehouse, write the report extract, and return one summary row.

    If an error-level check fails, nothing is published or exported and the summary metrics are null.
    """
    row_counts = sync_raw_layer(
        read_exports(store.spark, export_folder), store, schemas
    )
    logger.info("Loaded %s", row_counts)
    warehouse = Warehouse(store, schemas)
    build = warehouse.build(Ledger(store.read, config))
    metrics_df = headline_figures(build.ledger).selectExpr(*SUMMARY_FIGURES)
    if build.passed:
        write_extract(warehouse.published(), warehouse.report_store())
    else:
        metrics_df = metrics_df.filter("false")
    check_totals_df = summarize_check_results(build.check_results).filter(
        f"suite = {literal(TOTAL_LABEL)}"
    )
    return combine_summaries(
        check_totals_df.selectExpr("passed", "warned", "failed", "ok AS published"),
        metrics_df,
    )
