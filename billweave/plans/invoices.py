"""Parse raw invoices and split them into valid and quarantined records.

Validation has two steps: row-level checks that set ``defect`` without a join, and subscription checks
that require one. Separating them allows invoices to be aggregated in between, before any shuffle.
"""

from collections.abc import Mapping
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame

from billweave.config import INVOICE_STATUSES
from billweave.functions.dates import month_of
from billweave.functions.expressions import (
    column_mapping,
    first_failed_label,
    literal,
    aliased_columns,
    is_in,
)
from billweave.functions.money import round_money, money_sum
from billweave.functions.text import lowered, trimmed, uppered
from billweave.operators.cleaning import (
    cast_lenient,
    cast_strict,
    convert_currency,
    normalize_text,
)
from billweave.operators.skew import (
    HotKeys,
    salted_join,
    hint_shuffle_join,
    adaptive_skew_join,
)
from billweave.schemas import INVOICE_COLUMNS, RAW_TYPES

# Validation rules keyed by reject reason, in order of precedence:
# row-level checks first, then checks against the matched subscription row.
ROW_REQUIREMENTS = {
    "missing_invoice_date": "invoice_date IS NOT NULL",
    "missing_amount": "amount IS NOT NULL",
    "non_positive_amount": "amount > 0",
    "unsupported_currency": "fx_rate_to_eur IS NOT NULL",
    "unknown_status": is_in("status", INVOICE_STATUSES),
}
MATCH_REQUIREMENTS = {
    "unknown_subscription": "usable_rows IS NOT NULL",
    "rejected_subscription": "match_no <= usable_rows",
}
INVOICE_REJECT_REASONS = (*ROW_REQUIREMENTS, *MATCH_REQUIREMENTS)

STAGED_INVOICE_COLUMNS = (
    "invoice_id",
    "subscription_id",
    "invoice_date",
    "invoice_month",
    "amount",
    "currency",
    "amount_eur",
    "status",
)

HAS_NO_DEFECT = "defect IS NULL"
_MATCH_COUNT = "coalesce(usable_rows + rejected_rows, 1)"

MATCH_NUMBERS = f"explode(sequence(1L, {_MATCH_COUNT})) AS match_no"
_REJECT_REASON = (
    f"coalesce(defect, {first_failed_label(MATCH_REQUIREMENTS)}) AS reject_reason"
)
CLASSIFIED_COLUMNS = (*INVOICE_COLUMNS, "fx_rate_to_eur", _REJECT_REASON, "amount_eur")


def parse_invoices(
    raw_df: DataFrame, eur_rates: Mapping[str, Decimal], *, strict: bool = True
) -> DataFrame:
    """Clean and cast raw invoices, convert amounts to EUR, and add ``invoice_month`` and the row-level ``defect``.

    If ``strict`` is false, malformed values become null. Extra columns in ``raw_df`` are preserved.
    """
    cleaned_df = normalize_text(
        raw_df,
        invoice_id=trimmed,
        subscription_id=trimmed,
        currency=uppered,
        status=lowered,
    )
    typed_df = (cast_strict if strict else cast_lenient)(
        cleaned_df, RAW_TYPES["raw_invoices"]
    )
    return apply_exchange_rates(typed_df, eur_rates)


def apply_exchange_rates(
    typed_df: DataFrame, eur_rates: Mapping[str, Decimal]
) -> DataFrame:
    """Convert and validate parsed invoices using ``eur_rates``, overwriting any previous conversion."""
    return convert_currency(typed_df, eur_rates).withColumns(
        column_mapping(
            invoice_month=month_of("invoice_date"),
            defect=first_failed_label(ROW_REQUIREMENTS),
        )
    )


def is_revenue(cutoff: date) -> str:
    """Return the SQL predicate for typed invoices that count as revenue, assuming a valid subscription."""
    return (
        f"({HAS_NO_DEFECT} AND status = 'paid' AND invoice_date <= {literal(cutoff)})"
    )


def match_subscriptions(
    typed_df: DataFrame, id_counts: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Left join typed invoices to ``id_counts``, the output of ``count_rows_per_id``, on subscription id."""
    return salted_join(
        typed_df,
        id_counts,
        ["subscription_id"],
        "left",
        hot_keys=hot_keys,
        both_grow=True,
    )


def classify_invoices(matched_df: DataFrame) -> DataFrame:
    """Add ``reject_reason``, emitting each invoice once per matching subscription row, or once if unmatched."""
    return matched_df.selectExpr("*", MATCH_NUMBERS).selectExpr(*CLASSIFIED_COLUMNS)


def classify_totals(totals: DataFrame, id_counts: DataFrame) -> DataFrame:
    """Classify totals per ``subscription_id`` and ``defect`` like ``classify_invoices``. ``match_no`` indexes the copies."""
    matched_df = adaptive_skew_join(totals, id_counts, ["subscription_id"], "left")
    return matched_df.selectExpr("*", MATCH_NUMBERS).selectExpr("*", _REJECT_REASON)


def stage_invoices(classified_df: DataFrame) -> DataFrame:
    """Return valid invoices with their ``invoice_month``, regardless of status or date."""
    valid_df = classified_df.filter("reject_reason IS NULL")
    return valid_df.withColumns(
        column_mapping(invoice_month=month_of("invoice_date"))
    ).selectExpr(*STAGED_INVOICE_COLUMNS)


def quarantine(classified_df: DataFrame) -> DataFrame:
    """Return rejected invoices or subscriptions with their reject reasons."""
    return classified_df.filter("reject_reason IS NOT NULL")


def billing_per_subscription(
    typed_df: DataFrame, id_counts: DataFrame, cutoff: date
) -> DataFrame:
    """Compute classification totals per billed subscription id without classifying individual invoices.

    Returns the ``exported``, ``staged``, ``rejected`` and ``staged_paid`` invoice counts, the paid amount
    ``staged_paid_eur``, and the subscription's ``usable_rows``. Invoices are aggregated before the shuffle.
    """
    revenue_condition = is_revenue(cutoff)
    totals = typed_df.groupBy("subscription_id").agg(
        *aliased_columns(
            exported="count(*)",
            sound=f"count_if({HAS_NO_DEFECT})",
            paid=f"count_if({revenue_condition})",
            paid_eur=money_sum("amount_eur", revenue_condition),
        )
    )
    usable_rows_expr = "coalesce(usable_rows, 0)"
    return totals.join(hint_shuffle_join(id_counts), "subscription_id", "left").select(
        "subscription_id",
        "exported",
        *aliased_columns(
            staged=f"sound * {usable_rows_expr}",
            rejected=f"exported * {_MATCH_COUNT} - sound * {usable_rows_expr}",
            staged_paid=f"paid * {usable_rows_expr}",
            staged_paid_eur=round_money(f"paid_eur * {usable_rows_expr}"),
            usable_rows=usable_rows_expr,
        ),
    )
