"""Business rule audits for dates and source loads. Each function returns the violations.

Audits of raw tables match ids exactly and return the raw strings. If a result has an
``occurrences`` column, it gives the number of violations each row represents.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from billweave.functions.expressions import literal, aliased_columns
from billweave.functions.money import round_money, money_sum
from billweave.functions.text import parse_or_fail
from billweave.operators.cleaning import dedup_exact
from billweave.operators.reshape import union_with_label
from billweave.operators.skew import salted_join, hint_shuffle_join, adaptive_skew_join
from billweave.plans.invoices import HAS_NO_DEFECT
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import weighted_invoices
from billweave.schemas import DATE, RAW_COLUMNS

_SUBSCRIPTION_DATE_COLUMNS = ("subscription_id", "start_date", "end_date", "status")
_LATE_INVOICE_COLUMNS = ("invoice_id", "subscription_id", "invoice_date", "end_date")


def created_after_cutoff(ledger: Ledger) -> DataFrame:
    """Return raw customers created after the cutoff."""
    parsed_df = _with_parsed_dates(ledger.raw_customers, created="created_at")
    return parsed_df.filter(f"created > {literal(ledger.config.cutoff)}").selectExpr(
        "customer_id", "created_at"
    )


def created_after_first_subscription(ledger: Ledger) -> DataFrame:
    """Return distinct raw customer ids and creation dates where any subscription, valid or not, starts earlier."""
    first_starts_df = (
        _with_parsed_dates(ledger.raw_subscriptions, starts="start_date")
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                first_start="min(starts)", first_subscription_start="min(start_date)"
            )
        )
    )
    customers_df = _with_parsed_dates(
        dedup_exact(ledger.raw_customers, ["customer_id", "created_at"]),
        created="created_at",
    )
    violations_df = adaptive_skew_join(
        customers_df, hint_shuffle_join(first_starts_df), ["customer_id"]
    ).filter("first_start < created")
    return violations_df.select("customer_id", "created_at", "first_subscription_start")


def dates_after_cutoff(ledger: Ledger) -> DataFrame:
    """Return raw subscriptions with a start or end date after the cutoff."""
    parsed_df = _with_parsed_dates(
        ledger.raw_subscriptions, starts="start_date", ends="end_date"
    )
    return parsed_df.filter(
        f"greatest(starts, ends) > {literal(ledger.config.cutoff)}"
    ).selectExpr(*_SUBSCRIPTION_DATE_COLUMNS)


def end_before_start(ledger: Ledger) -> DataFrame:
    """Return raw subscriptions that end before they start."""
    parsed_df = _with_parsed_dates(
        ledger.raw_subscriptions, starts="start_date", ends="end_date"
    )
    return parsed_df.filter("ends < starts").selectExpr(*_SUBSCRIPTION_DATE_COLUMNS)


def raw_invoices_after_end(ledger: Ledger) -> DataFrame:
    """Return raw invoices dated after any raw end date of their subscription, valid or not."""
    end_dates_df = (
        _with_parsed_dates(ledger.raw_subscriptions, ends="end_date")
        .filter("ends IS NOT NULL")
        .groupBy("subscription_id", "end_date", "ends")
        .agg(*aliased_columns(occurrences="count(*)"))
    )
    invoices_df = _with_parsed_dates(ledger.raw_invoices, billed="invoice_date")
    joined_df = salted_join(
        invoices_df,
        end_dates_df,
        ["subscription_id"],
        hot_keys=ledger.hot_subscriptions,
        both_grow=True,
    )
    return joined_df.filter("billed > ends").selectExpr(
        *_LATE_INVOICE_COLUMNS, "occurrences"
    )


def invoices_after_trusted_end(ledger: Ledger) -> DataFrame:
    """Return valid invoices dated after their subscription's validated end date."""
    joined_df = weighted_invoices(
        ledger.typed_invoices,
        ledger.stg_subscriptions,
        ["end_date"],
        ledger.hot_subscriptions,
    )
    return joined_df.filter(f"{HAS_NO_DEFECT} AND invoice_date > end_date").selectExpr(
        *_LATE_INVOICE_COLUMNS, "weight AS occurrences"
    )


def double_billing(ledger: Ledger) -> DataFrame:
    """Return subscription-months with multiple staged invoices. A single distinct id indicates a duplicate record."""
    monthly_totals_df = (
        ledger.typed_invoices.filter(HAS_NO_DEFECT)
        .groupBy("subscription_id", "invoice_month")
        .agg(
            *aliased_columns(
                exported="count(*)",
                distinct_invoices="count(DISTINCT invoice_id)",
                eur=money_sum("amount_eur"),
            )
        )
    )
    staged_df = monthly_totals_df.join(
        ledger.subscription_ids, "subscription_id"
    ).selectExpr(
        "subscription_id",
        "invoice_month",
        "exported * usable_rows AS invoices",
        "distinct_invoices",
        f"{round_money('eur * usable_rows')} AS amount_eur",
    )
    return staged_df.filter("invoices > 1")


def empty_sources(ledger: Ledger) -> DataFrame:
    """Return the ``source_table`` name of each empty raw table. Counts at most one row per table."""
    counts_df = union_with_label(
        "source_table",
        {name: ledger[name].limit(1).groupBy().count() for name in RAW_COLUMNS},
    )
    return counts_df.filter("count = 0").select("source_table")


def snapshot_row_counts(snapshots: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows for every ``snapshot_date`` found in any table, flagging empty snapshots."""
    labelled_df = union_with_label(
        "origin", {name: df.select("snapshot_date") for name, df in snapshots.items()}
    )
    count_exprs = {name: f"count_if(origin = {literal(name)})" for name in snapshots}
    date_counts_df = labelled_df.groupBy("snapshot_date").agg(
        *aliased_columns(**count_exprs)
    )
    table_counts_df = date_counts_df.unpivot(
        "snapshot_date", list(snapshots), "source_table", "row_count"
    )
    return table_counts_df.selectExpr("*", "row_count = 0 AS is_empty")


def _with_parsed_dates(raw_df: DataFrame, **text_columns: str) -> DataFrame:
    return raw_df.select(
        "*",
        *aliased_columns(
            **{
                name: parse_or_fail(column, DATE)
                for name, column in text_columns.items()
            }
        ),
    )
