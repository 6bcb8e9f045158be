"""The revenue base and the monthly marts.

These functions take typed invoices and staged subscriptions. If a subscription id has n valid rows,
each of its invoices is staged n times, and each copy counts as revenue for all n rows. This fan-out is
preserved so reconciliation checks detect it, but as a ``weight`` instead of n squared joined rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.config import PLANS
from billweave.functions.dates import month_of, month_offsets
from billweave.functions.expressions import (
    column_mapping,
    literal,
    aliased_columns,
    record,
)
from billweave.functions.money import round_money, money_or_zero, money_sum
from billweave.operators.reshape import fill_missing_months, repeat_rows, union_by_name
from billweave.operators.skew import (
    HotKeys,
    salted_join,
    hint_shuffle_join,
    adaptive_skew_join,
)
from billweave.plans.invoices import HAS_NO_DEFECT, is_revenue
from billweave.plans.subscriptions import churn_date, find_conflicting_ids

PAID_INVOICE_COLUMNS = (
    "invoice_id",
    "subscription_id",
    "customer_id",
    "plan_name",
    "invoice_date",
    "invoice_month",
    "amount_eur",
)

# These columns vary across a subscription's invoices, and every revenue metric already reads them.
_SALT_COLUMNS = ("invoice_date", "amount")


def revenue_weights(subscriptions: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Compute how many times an invoice counts for each combination of subscription id and ``attributes``."""
    with_id_df = subscriptions.filter("subscription_id IS NOT NULL")
    variant_counts = with_id_df.groupBy("subscription_id", *attributes).agg(
        *aliased_columns(variant_rows="count(*)")
    )
    return adaptive_skew_join(
        variant_counts,
        hint_shuffle_join(find_conflicting_ids(with_id_df)),
        ["subscription_id"],
        "left",
    ).selectExpr(
        "subscription_id", *attributes, "variant_rows * coalesce(id_rows, 1) AS weight"
    )


def plan_weights(subscriptions: DataFrame) -> DataFrame:
    """Compute ``revenue_weights`` by ``plan_name`` in one aggregation, since the set of plans is small and fixed."""
    plan_structs = (
        record(plan_name=plan, weight=f"count_if(plan_name = {plan}) * count(*)")
        for plan in map(literal, PLANS)
    )
    grouped_by_id = subscriptions.filter("subscription_id IS NOT NULL").groupBy(
        "subscription_id"
    )
    plans = grouped_by_id.agg(
        *aliased_columns(plans=f"array({', '.join(plan_structs)})")
    )
    return plans.selectExpr("subscription_id", "inline(plans)").filter("weight > 0")


def weighted_invoices(
    invoices: DataFrame,
    subscriptions: DataFrame,
    attributes: Sequence[str],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return invoices that match a valid subscription, with its ``attributes`` and ``weight`` added."""
    weights = revenue_weights(subscriptions, attributes)
    return salted_join(
        invoices,
        weights,
        ["subscription_id"],
        spread_by=_SALT_COLUMNS,
        hot_keys=hot_keys,
        both_grow=True,
    )


def paid_invoices(
    invoices: DataFrame,
    subscriptions: DataFrame,
    cutoff: date,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return the row-level revenue base: valid paid invoices up to the cutoff, with plan and customer."""
    weighted_df = weighted_invoices(
        invoices, subscriptions, ["customer_id", "plan_name"], hot_keys
    )
    return repeat_rows(weighted_df.filter(is_revenue(cutoff)), "weight").selectExpr(
        *PAID_INVOICE_COLUMNS
    )


def paid_invoices_from_staged(
    staged_invoices: DataFrame, subscriptions: DataFrame, cutoff: date
) -> DataFrame:
    """Return the ``paid_invoices`` rows for a small batch of already staged invoices."""
    subscription_lookup = subscriptions.select(
        "subscription_id", "customer_id", "plan_name"
    )
    paid_df = adaptive_skew_join(
        staged_invoices.filter(_is_paid_by_cutoff(cutoff)),
        hint_shuffle_join(subscription_lookup),
        ["subscription_id"],
    )
    return paid_df.selectExpr(*PAID_INVOICE_COLUMNS)


def revenue_per_invoice(
    invoices: DataFrame,
    subscriptions: DataFrame,
    cutoff: date,
    attributes: Sequence[str],
) -> DataFrame:
    """Return valid invoices with subscription ``attributes`` and their contribution to the revenue base.

    ``paid_eur`` and ``paid_invoices`` are 0 for non-revenue invoices, so both can be summed directly.
    """
    is_paid = _is_paid_by_cutoff(cutoff)
    valid_df = weighted_invoices(invoices, subscriptions, attributes).filter(
        HAS_NO_DEFECT
    )
    return _apply_weights(
        valid_df.select(
            "*",
            *aliased_columns(
                paid_eur=f"if({is_paid}, amount_eur, 0)",
                paid_invoices=f"int({is_paid})",
            ),
        )
    )


def subscription_totals(
    invoices: DataFrame, cutoff: date, group_columns: Sequence[str]
) -> DataFrame:
    """Aggregate defect-free invoices into ``paid_eur`` and ``paid_invoices`` by subscription id and ``group_columns``.

    Both are 0 for groups with no paid invoices up to the cutoff. Partial aggregation in each task
    reduces a hot subscription to one row per group before it is shuffled or joined.
    """
    is_paid = _is_paid_by_cutoff(cutoff)
    return (
        invoices.filter(HAS_NO_DEFECT)
        .groupBy("subscription_id", *group_columns)
        .agg(
            *aliased_columns(
                paid_eur=money_sum("amount_eur", is_paid),
                paid_invoices=f"count_if({is_paid})",
            )
        )
    )


def attribute_revenue(totals: DataFrame, weights: DataFrame) -> DataFrame:
    """Join ``subscription_totals`` to the attributes from ``revenue_weights`` and apply the weights."""
    return _apply_weights(adaptive_skew_join(totals, weights, ["subscription_id"]))


def earliest_start_months(
    subscriptions: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each group's earliest start month as ``invoice_month``. Reporting begins no later than this month."""
    return subscriptions.groupBy(*group_columns).agg(
        *aliased_columns(invoice_month=month_of("min(start_date)"))
    )


def month_spine(
    subscriptions: DataFrame, invoices: DataFrame, cutoff: date
) -> DataFrame:
    """Generate every ``month_start`` from the earliest valid subscription start or invoice through the cutoff."""
    first_start_df = earliest_start_months(subscriptions)
    # Only invoices dated before the earliest start can change the first month, so very few are shuffled.
    early_invoices = invoices.filter(HAS_NO_DEFECT).filter(
        F.col("invoice_date") < first_start_df.scalar()
    )
    first_billed_df = early_invoices.groupBy("subscription_id").agg(
        *aliased_columns(invoice_month="min(invoice_month)")
    )
    valid_df = adaptive_skew_join(
        subscriptions.select("subscription_id"),
        hint_shuffle_join(first_billed_df),
        ["subscription_id"],
    )
    first_month_df = union_by_name([first_start_df, valid_df]).agg(
        *aliased_columns(first_month="min(invoice_month)")
    )
    offsets_expr = month_offsets("first_month", literal(cutoff.replace(day=1)))
    return first_month_df.selectExpr(
        "first_month", f"explode({offsets_expr}) AS offset"
    ).selectExpr("add_months(first_month, offset) AS month_start")


def month_plan_grid(spine: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return every combination of reporting month and plan used by a valid subscription."""
    plans_in_use = subscriptions.agg(F.collect_set("plan_name")).scalar()
    return spine.select("month_start", plans_in_use.alias("plans")).selectExpr(
        "month_start", "explode(plans) AS plan_name"
    )


def mrr_by_plan(
    invoices: DataFrame,
    subscriptions: DataFrame,
    cutoff: date,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Compute billed revenue for every reporting month and plan in use, filling gaps with zeros.

    One shuffle of the invoices serves both the join and the aggregation by subscription, month and plan.
    Counting those groups gives distinct subscriptions, once each hot subscription's salt buckets are merged.
    Months with only unpaid invoices are included, so the same pass also yields the first reporting month.
    """
    weights = plan_weights(subscriptions)
    group_columns = ["invoice_month", "plan_name"]
    joined_df = salted_join(
        invoices,
        weights,
        ["subscription_id"],
        spread_by=_SALT_COLUMNS,
        hot_keys=hot_keys,
        keep_lanes=True,
        both_grow=True,
    )
    monthly_totals = _apply_weights(
        subscription_totals(
            joined_df, cutoff, [*group_columns, "weight", "_lane", "_is_spread"]
        )
    )
    partial_totals = monthly_totals.groupBy(
        *group_columns, *aliased_columns(hot_id="if(_is_spread, subscription_id, NULL)")
    ).agg(
        *aliased_columns(
            paid_eur=money_sum("paid_eur"),
            paid_invoices="sum(paid_invoices)",
            payers="count_if(paid_invoices > 0)",
        )
    )
    totals = (
        union_by_name(
            [partial_totals, earliest_start_months(subscriptions, ["plan_name"])]
        )
        .groupBy(*aliased_columns(revenue_month="invoice_month"), "plan_name")
        .agg(
            *aliased_columns(
                mrr_eur=money_sum("paid_eur"),
                paid_invoices="coalesce(sum(paid_invoices), 0)",
                paying_subscriptions="coalesce(sum(if(hot_id IS NULL, payers, least(payers, 1))), 0)",
            )
        )
    )
    return fill_missing_months(
        totals, "revenue_month", cutoff.replace(day=1), by=["plan_name"]
    )


def churn_totals(
    subscriptions: DataFrame, cutoff: date, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Count churned subscriptions and sum their monthly prices by churn month and ``group_columns``."""
    return (
        subscriptions.selectExpr("*", f"{month_of(churn_date(cutoff))} AS churn_month")
        .filter("churn_month IS NOT NULL")
        .groupBy("churn_month", *group_columns)
        .agg(
            *aliased_columns(
                churned_subscriptions="count(*)",
                churned_mrr_eur=money_sum("monthly_price"),
            )
        )
    )


def churn_monthly(
    subscriptions: DataFrame, spine: DataFrame, cutoff: date
) -> DataFrame:
    """Compute churn for every reporting month. Lost revenue uses the contracted price, not the billed amount."""
    months = spine.selectExpr("month_start AS churn_month")
    return months.join(
        churn_totals(subscriptions, cutoff), "churn_month", "left"
    ).select(
        "churn_month",
        *aliased_columns(
            churned_subscriptions="coalesce(churned_subscriptions, 0)",
            churned_mrr_eur=money_or_zero("churned_mrr_eur"),
        ),
    )


def _is_paid_by_cutoff(cutoff: date) -> str:
    return f"status = 'paid' AND invoice_date <= {literal(cutoff)}"


def _apply_weights(df: DataFrame) -> DataFrame:
    weighted_eur_expr = f"if(weight = 1, paid_eur, {round_money('paid_eur * weight')})"
    return df.withColumns(
        column_mapping(
            paid_eur=weighted_eur_expr, paid_invoices="paid_invoices * weight"
        )
    ).drop("weight")
