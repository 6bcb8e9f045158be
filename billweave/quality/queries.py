"""Entry points for checks, findings, audits and reconciliations over a directory of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.functions.text import trimmed
from billweave.operators.cleaning import dedup_exact, normalize_text
from billweave.operators.reshape import repeat_rows, union_with_label
from billweave.plans.ledger import Ledger
from billweave.quality import audits, findings, profiling, reconciliation, suites
from billweave.schemas import CUSTOMER_COLUMNS, RAW_COLUMNS, SNAPSHOT_TABLES
from billweave.sources.tables import read_raw_tables, read_snapshots, read_table

# Columns monitored for skew caused by placeholder ids, shared email addresses or very large accounts.
WATCHED_KEYS = {
    "raw_invoices": "subscription_id",
    "raw_subscriptions": "customer_id",
    "raw_customers": "email",
}


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warn about missing, duplicate, unexpected and orphaned values in the raw tables."""
    return suites.run_column_checks(Ledger.open(spark, data_dir), "source")


def staging_checks(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check keys, required values, domains and monthly billing in staging, at error level."""
    return suites.run_column_checks(Ledger.open(spark, data_dir, config), "staging")


def mart_checks(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check keys, required values, domains and ranges downstream of staging, at error level."""
    return suites.run_column_checks(
        Ledger.open(spark, data_dir, config).summed_once(), "mart"
    )


def business_rule_checks(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate the date audits, billing rules and reconciliations."""
    ledger = Ledger.open(spark, data_dir, config).computing_once(
        "base_subscriptions", "matched_invoices"
    )
    return suites.run_business_rules(ledger.summed_once())


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed dates and numbers in the snapshots that would fail a build."""
    findings_by_table = {
        SNAPSHOT_TABLES[table]: findings.find_malformed_values(
            table, df, "snapshot_date"
        )
        for table, df in read_snapshots(spark, data_dir).items()
    }
    return union_with_label("source_table", findings_by_table).selectExpr(
        "snapshot_date", "source_table", "record_id", "column_name", "raw_value"
    )


def invalid_source_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records that fail not-null, email or positive-amount checks."""
    return findings.find_invalid_values(
        read_raw_tables(spark, data_dir), suites.SOURCE_SUITE
    )


def repeated_keys(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return duplicate ids in raw and staging tables. One variant means exact duplicates; more mean a conflict."""
    ledger = Ledger.open(spark, data_dir, config)
    relation_names = (
        *RAW_COLUMNS,
        "stg_customers",
        "stg_subscriptions",
        "stg_invoices",
    )
    return union_with_label(
        "relation_name",
        {name: findings.find_duplicate_ids(ledger[name]) for name in relation_names},
    )


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw plans, statuses and currencies that are not among the accepted values."""
    return findings.find_unexpected_values(
        Ledger.open(spark, data_dir), suites.SOURCE_SUITE
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw subscriptions with no matching customer and invoices with no matching subscription."""
    return findings.find_orphans(read_raw_tables(spark, data_dir), suites.SOURCE_SUITE)


def double_billed_months(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return months in which a subscription has more than one valid invoice row."""
    return audits.double_billing(Ledger.open(spark, data_dir, config))


def audit_customer_dates(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return customers created after the cutoff or after their first subscription started."""
    ledger = Ledger.open(spark, data_dir, config)
    return union_with_label(
        "problem",
        {
            "created_after_cutoff": audits.created_after_cutoff(ledger),
            "created_after_first_subscription": audits.created_after_first_subscription(
                ledger
            ),
        },
    )


def audit_subscription_dates(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return raw subscriptions that end before they start or have a date after the cutoff."""
    ledger = Ledger.open(spark, data_dir, config)
    return union_with_label(
        "problem",
        {
            "dates_after_cutoff": audits.dates_after_cutoff(ledger),
            "end_before_start": audits.end_before_start(ledger),
        },
    )


def audit_raw_invoice_after_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw invoice once per matching subscription row that ended before the invoice date."""
    return repeat_rows(
        audits.raw_invoices_after_end(Ledger.open(spark, data_dir)), "occurrences"
    )


def audit_invoice_after_trusted_end(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each valid invoice once per matching valid subscription row with an earlier validated end date."""
    return repeat_rows(
        audits.invoices_after_trusted_end(Ledger.open(spark, data_dir, config)),
        "occurrences",
    )


def audit_empty_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts per table and snapshot to detect empty loads."""
    return audits.snapshot_row_counts(
        {name: read_table(spark, data_dir, name) for name in SNAPSHOT_TABLES.values()}
    )


def audit_disposition(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return raw records that do not appear exactly once across staging and quarantine."""
    ledger = Ledger.open(spark, data_dir, config)
    return union_with_label(
        "entity",
        {
            "invoice": reconciliation.invoice_disposition(ledger),
            "subscription": reconciliation.subscription_disposition(ledger),
        },
    )


def audit_ltv_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing or extra customers in a mart built from the earliest snapshot, compared with the latest."""
    snapshots_df = read_table(spark, data_dir, "customer_snapshots")

    def get_customer_snapshot(date_df: DataFrame) -> DataFrame:
        snapshot_df = snapshots_df.filter(F.col("snapshot_date") == date_df.scalar())
        return normalize_text(
            dedup_exact(snapshot_df, CUSTOMER_COLUMNS), customer_id=trimmed
        )

    earliest_date_df, latest_date_df = (
        snapshots_df.agg(agg_func("snapshot_date")) for agg_func in (F.min, F.max)
    )
    return reconciliation.key_differences(
        "customer_id",
        expected=get_customer_snapshot(latest_date_df),
        actual=get_customer_snapshot(earliest_date_df),
    )


def reconcile_paid_revenue(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check that paid source revenue equals the sum of mart, quarantined and post-cutoff revenue."""
    return reconciliation.paid_revenue(Ledger.open(spark, data_dir, config))


def reconcile_ltv_to_mrr(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check that lifetime revenue plus revenue without a customer equals billed revenue."""
    ledger = Ledger.open(spark, data_dir, config).computing_once(
        "owner_totals", "fct_mrr_monthly_by_plan"
    )
    return reconciliation.ltv_to_mrr(ledger)


def reconcile_churn(
    spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Check the churn mart against cancellations selected directly from the raw data."""
    return reconciliation.churn(Ledger.open(spark, data_dir, config))


def approx_source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, padding, length and approximate distinct count for every raw column."""
    tables = read_raw_tables(spark, data_dir)
    return union_with_label(
        "source_table",
        {name: profiling.profile_columns(df) for name, df in tables.items()},
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscription ids, customer ids and emails that appear in about 1% or more of their table's rows."""
    hot_keys_by_table = {
        table: union_with_label(
            "column_name",
            {
                column: profiling.find_hot_keys(
                    read_table(spark, data_dir, table), column
                )
            },
        )
        for table, column in WATCHED_KEYS.items()
    }
    return union_with_label("source_table", hot_keys_by_table)
