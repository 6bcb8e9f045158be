"""Entry points that run the warehouse on a folder of Parquet tables.

``target`` is the warehouse folder. It defaults to a new folder under ``spark.checkpoint.dir``.
"""

from datetime import timedelta
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.operators.reshape import union_with_label
from billweave.plans.ledger import Ledger
from billweave.quality.suites import summarize_check_results
from billweave.reports.extract import read_extract, write_extract
from billweave.sources.store import Store
from billweave.sources.tables import read_raw_tables, read_snapshots
from billweave.warehouse.builds import Warehouse
from billweave.warehouse.names import DEFAULT_SCHEMAS, Schemas
from billweave.warehouse.preview import preview_change
from billweave.warehouse.readings import read_catalog_metrics, record_catalog_metrics

# Default config change to preview: raise the SEK rate and accept NOK invoices.
PROPOSED_CONFIG = BillingConfig(
    eur_rates={"EUR": Decimal("1"), "SEK": Decimal("0.09"), "NOK": Decimal("0.085")}
)


def build_warehouse(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Build and check all relations, publish the marts if no error-level check fails, and return the inventory."""
    build = Warehouse(Store.for_job(spark, "warehouse", target)).build(
        Ledger.open(spark, data_dir, config)
    )
    return build.inventory().selectExpr(
        "*", f"{build.failed_checks}L AS failed_checks", f"{build.passed} AS published"
    )


def warehouse_check_results(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Build and check without publishing; store and return one result per check."""
    warehouse = Warehouse(Store.for_job(spark, "warehouse", target))
    return warehouse.build(
        Ledger.open(spark, data_dir, config), publish=False
    ).check_results


def warehouse_check_totals(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Build and check without publishing; count passes, warnings and errors per suite and overall."""
    return summarize_check_results(
        warehouse_check_results(spark, data_dir, config, target)
    )


def preview_change_impact(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = PROPOSED_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Summarize how each relation of the latest build would change under ``config``, without publishing.

    If the warehouse has no build yet, an unpublished baseline is first built with the default config.
    """
    warehouse = Warehouse(Store.for_job(spark, "warehouse", target))
    if warehouse.latest() is None:
        warehouse.record(warehouse.prepare(Ledger.open(spark, data_dir)), publish=False)
    unsynced_tables = {
        name: df
        for name, df in read_raw_tables(spark, data_dir).items()
        if name not in warehouse.store
    }
    return preview_change(
        warehouse.latest().using(unsynced_tables),
        config,
        warehouse.side_store("preview"),
    )


def report_extract(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the JSON report extract with data from the published build, and read it back.

    If no build is published yet, unvalidated marts are materialized from ``data_dir`` and extracted to a separate store.
    """
    warehouse = Warehouse(Store.for_job(spark, "warehouse", target))
    ledger = warehouse.published()
    report_store = warehouse.report_store()
    if ledger is None:
        aggregated_ledger = Ledger.open(spark, data_dir, config).summed_once()
        report_store = warehouse.side_store("unchecked_report")
        ledger = aggregated_ledger.computing_once(
            "dim_customer_ltv", "fct_churn_monthly", "rej_invoices"
        )
    write_extract(ledger, report_store)
    return read_extract(report_store)
