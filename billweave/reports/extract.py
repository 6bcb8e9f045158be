"""Read and write the report data as JSON Lines.

Each line is ``{"section": ..., "position": ..., "entry": {...}}``. A single JSON document would have to
hold all quarantined records in one value, whereas lines are written in parallel and need no row limit.
"""

from pyspark.sql import DataFrame

from billweave.functions.expressions import literal, aliased_columns, record
from billweave.operators.reshape import grand_totals, union_with_label
from billweave.plans.ledger import Ledger
from billweave.reports import customers, overview, revenue
from billweave.session import run_concurrently
from billweave.sources.store import Store

EXTRACT_TABLE = "report_extract"

_LINE_FORMAT = '{"section":"%s","position":%d,"entry":%s}'
_LINE_PATTERN = r'(?s)\A\{"section":"(\w+)","position":(\d+),"entry":(.*)\}\z'


def report_entries(ledger: Ledger) -> DataFrame:
    """Return each ``entry`` of the seven report sections as compact JSON, with its ``position`` in the section."""
    section_builders = {
        "counts": _count_entries,
        "mrr": _mrr_entries,
        "churn": _churn_entries,
        "ltv": _top_customer_entries,
        "status": _status_entries,
        "country": _country_entries,
        "rej": _quarantine_entries,
    }
    spark = ledger.dim_customer_ltv.sparkSession
    return union_with_label(
        "section",
        run_concurrently(
            spark, lambda _, build_entries: build_entries(ledger), section_builders
        ),
    )


def write_extract(ledger: Ledger, store: Store) -> None:
    """Overwrite the stored extract with the ledger's report entries."""
    lines_df = report_entries(ledger).select(
        *aliased_columns(
            value=f"printf({literal(_LINE_FORMAT)}, section, position, entry)"
        )
    )
    store.publish(
        {EXTRACT_TABLE: store.write(EXTRACT_TABLE, lines_df, file_format="text")}
    )


def read_extract(store: Store) -> DataFrame:
    """Read the stored entries, preserving their JSON text exactly as written."""
    section, position, entry = (
        f"regexp_extract(value, {literal(_LINE_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    return store.read(EXTRACT_TABLE).select(
        *aliased_columns(section=section, position=f"bigint({position})", entry=entry)
    )


def _count_entries(ledger: Ledger) -> DataFrame:
    masked_active_df = customers.masked_active_customers(ledger.stg_subscriptions)
    counts_df = grand_totals(
        ledger.layer_counts, masked_active_df.selectExpr("1 AS multi")
    )
    return counts_df.selectExpr("1L AS position", "to_json(struct(*)) AS entry")


def _mrr_entries(ledger: Ledger) -> DataFrame:
    series_df = revenue.mrr_series(ledger.fct_mrr_monthly_by_plan)
    return _to_json_entries(
        series_df,
        m="revenue_month",
        p="plan_name",
        eur="mrr_eur",
        inv="paid_invoices",
        subs="paying_subscriptions",
    )


def _churn_entries(ledger: Ledger) -> DataFrame:
    series_df = revenue.churn_series(ledger.fct_churn_monthly)
    return _to_json_entries(
        series_df, m="churn_month", n="churned_subscriptions", eur="churned_mrr_eur"
    )


def _top_customer_entries(ledger: Ledger) -> DataFrame:
    return _to_json_entries(
        customers.top_customers(
            ledger.dim_customer_ltv, ledger.fct_mrr_monthly_by_plan
        ),
        id="customer_id",
        name="customer_name",
        country="country",
        status="current_status",
        plans="plans_ever",
        current="current_plans",
        eur="lifetime_paid_eur",
        inv="paid_invoices",
        excl="has_excluded_records",
        first="first_subscription_date",
    )


def _status_entries(ledger: Ledger) -> DataFrame:
    status_map_expr = (
        "map_from_entries(array_sort(collect_list(struct(current_status, customers))))"
    )
    status_counts_df = customers.status_distribution(ledger.dim_customer_ltv)
    return status_counts_df.agg(
        *aliased_columns(position="1L", entry=f"to_json({status_map_expr})")
    )


def _country_entries(ledger: Ledger) -> DataFrame:
    country_totals_df = customers.revenue_by_country(ledger.dim_customer_ltv)
    return _to_json_entries(
        country_totals_df, c="country", n="customers", eur="revenue_eur"
    )


def _quarantine_entries(ledger: Ledger) -> DataFrame:
    quarantined_df = overview.quarantine_ledger(
        ledger.rej_subscriptions, ledger.rej_invoices
    )
    return _to_json_entries(quarantined_df, id="record_id", reason="reject_reason")


def _to_json_entries(numbered_df: DataFrame, **fields: str) -> DataFrame:
    return numbered_df.selectExpr(
        "position",
        f"to_json({record(**fields)}, map('ignoreNullFields', 'false')) AS entry",
    )
