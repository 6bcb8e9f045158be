"""Customer staging and lifetime value."""

from datetime import date

from pyspark.sql import DataFrame

from billweave.config import NO_SUBSCRIPTION, PLANS, SUBSCRIPTION_STATES
from billweave.functions.expressions import (
    column_mapping,
    first_matching_label,
    literal,
    aliased_columns,
    is_in,
)
from billweave.functions.money import money_or_zero, money_sum
from billweave.functions.text import trim_to_null, trimmed
from billweave.operators.cleaning import (
    cast_strict,
    clean_email,
    dedup_exact,
    normalize_text,
)
from billweave.operators.skew import hint_shuffle_join, adaptive_skew_join
from billweave.plans.subscriptions import subscription_state, clean_end_date
from billweave.schemas import CUSTOMER_COLUMNS, RAW_TYPES

_IS_VALID = "reject_reason IS NULL"
_IS_CURRENT = is_in("subscription_state", ("active", "pending_cancellation"))


def stage_customers(
    raw_df: DataFrame, classified_subscriptions: DataFrame, cutoff: date
) -> DataFrame:
    """Remove exact duplicates and clean raw customers. Invalid values are set to null; no row is rejected."""
    deduped_df = dedup_exact(raw_df, CUSTOMER_COLUMNS)
    cleaned_df = clean_email(
        normalize_text(deduped_df, customer_id=trimmed, customer_name=trimmed)
    ).withColumns(
        column_mapping(
            country=f"upper({trim_to_null('country')})",
            created_at_raw=trim_to_null("created_at"),
        )
    )
    typed_df = cast_strict(cleaned_df, RAW_TYPES["raw_customers"])
    return nullify_invalid_created_at(
        typed_df, classified_subscriptions, cutoff
    ).selectExpr(
        "customer_id",
        "customer_name",
        "email",
        "email_raw",
        "country",
        "created_at",
        "created_at_raw",
    )


def nullify_invalid_created_at(
    customers: DataFrame, classified_subscriptions: DataFrame, cutoff: date
) -> DataFrame:
    """Set ``created_at`` to null if it is after the cutoff or the customer's first subscription, valid or rejected."""
    first_start_dates = classified_subscriptions.groupBy("customer_id").agg(
        *aliased_columns(first_start="min(start_date)")
    )
    is_valid_date = f"created_at <= least({literal(cutoff)}, first_start)"
    return (
        adaptive_skew_join(
            customers, hint_shuffle_join(first_start_dates), ["customer_id"], "left"
        )
        .withColumns(
            column_mapping(created_at=f"if({is_valid_date}, created_at, NULL)")
        )
        .drop("first_start")
    )


def owner_totals(
    classified_subscriptions: DataFrame, subscription_billing: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate plan mix, status, paid revenue and quarantine flag per customer id, including unknown ids.

    ``subscription_billing`` is the output of ``billing_per_subscription``. All aggregates are fixed-width,
    so a reseller's rows are partially aggregated before the shuffle. Spark skips the invoice scan
    entirely if the caller selects no invoice-derived columns.
    """
    subscriptions = subscription_state(clean_end_date(classified_subscriptions), cutoff)
    state_conditions = {
        state: f"bool_or({_IS_VALID} AND subscription_state = {literal(state)})"
        for state in SUBSCRIPTION_STATES
    }
    return (
        adaptive_skew_join(
            subscriptions,
            hint_shuffle_join(subscription_billing),
            ["subscription_id"],
            "left",
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                first_subscription_date=f"min(if({_IS_VALID}, start_date, NULL))",
                subscriptions_count=f"count_if({_IS_VALID})",
                active_subscriptions=f"count_if({_IS_VALID} AND subscription_state = 'active')",
                plans_ever=_plan_list_expr(_IS_VALID),
                current_plans=_plan_list_expr(f"{_IS_VALID} AND {_IS_CURRENT}"),
                current_status=first_matching_label(state_conditions),
                lifetime_paid_eur=money_sum("staged_paid_eur", _IS_VALID),
                paid_invoices=f"coalesce(sum(if({_IS_VALID}, staged_paid, NULL)), 0)",
                has_excluded_records="bool_or(reject_reason IS NOT NULL OR (rejected > 0) IS TRUE)",
            )
        )
    )


def customer_ltv(customers: DataFrame, customer_totals: DataFrame) -> DataFrame:
    """Join staged customers to their ``owner_totals``. Revenue from unknown customer ids is excluded."""
    return adaptive_skew_join(
        customers, hint_shuffle_join(customer_totals), ["customer_id"], "left"
    ).selectExpr(
        *CUSTOMER_COLUMNS,
        "first_subscription_date",
        "coalesce(subscriptions_count, 0) AS subscriptions_count",
        "coalesce(active_subscriptions, 0) AS active_subscriptions",
        "plans_ever",
        "current_plans",
        f"coalesce(current_status, {literal(NO_SUBSCRIPTION)}) AS current_status",
        f"{money_or_zero('lifetime_paid_eur')} AS lifetime_paid_eur",
        "coalesce(paid_invoices, 0) AS paid_invoices",
        "has_excluded_records IS TRUE AS has_excluded_records",
    )


def _plan_list_expr(condition: str) -> str:
    """Build an aggregate expression listing the plans of matching rows alphabetically, or null if there are none."""
    plan_exprs = (
        f"if(bool_or({condition} AND plan_name = {plan}), {plan}, NULL)"
        for plan in map(literal, sorted(PLANS))
    )
    return f"nullif(concat_ws(', ', {', '.join(plan_exprs)}), '')"
