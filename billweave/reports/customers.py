"""Customer rankings and breakdowns."""

from pyspark.sql import DataFrame

from billweave.config import UNKNOWN_LABEL
from billweave.functions.expressions import literal, aliased_columns, over
from billweave.functions.money import money_sum, safe_divide
from billweave.operators.ordered import add_row_numbers
from billweave.operators.reshape import union_by_name

REPORTED_COUNTRY = f"coalesce(country, {literal(UNKNOWN_LABEL)})"

_RANKED_COLUMNS = (
    "customer_id",
    "customer_name",
    "country",
    "current_status",
    "plans_ever",
    "current_plans",
    "lifetime_paid_eur",
    "paid_invoices",
    "has_excluded_records",
    "first_subscription_date",
)


def top_customers(ltv_df: DataFrame, mrr_df: DataFrame, count: int = 25) -> DataFrame:
    """Return the top customers by lifetime revenue, with their share of total billed revenue.

    The total includes unattributed revenue. Ties are broken by ID, name and country, with nulls last.
    """
    tiebreakers = (
        f"{column} IS NULL, {column}"
        for column in ("customer_id", "customer_name", "country")
    )
    keyed_df = ltv_df.selectExpr(
        *_RANKED_COLUMNS,
        f"struct(-lifetime_paid_eur, {', '.join(tiebreakers)}) AS rank_key",
    )
    top_df = keyed_df.orderBy("rank_key").limit(count)
    return (
        union_by_name([top_df, mrr_df.select("mrr_eur")])
        .select(
            *aliased_columns(
                position=f"bigint(row_number() {over((), ['rank_key NULLS LAST'])})"
            ),
            *top_df.columns,
            *aliased_columns(
                revenue_share=safe_divide("lifetime_paid_eur", f"sum(mrr_eur) {over()}")
            ),
        )
        .filter("rank_key IS NOT NULL")
        .drop("rank_key")
    )


def top_customer_revenue(ltv_df: DataFrame, count: int = 10) -> DataFrame:
    """Return one row with ``top_eur``, the total lifetime revenue of the top ``count`` customers."""
    top_df = (
        ltv_df.select("lifetime_paid_eur")
        .orderBy("lifetime_paid_eur", ascending=False)
        .limit(count)
    )
    return top_df.agg(*aliased_columns(top_eur=money_sum("lifetime_paid_eur")))


def status_distribution(ltv_df: DataFrame) -> DataFrame:
    """Return the count and share of customers for each status present in the data."""
    status_counts_df = ltv_df.groupBy("current_status").agg(
        *aliased_columns(customers="count(*)")
    )
    return status_counts_df.select(
        "*",
        *aliased_columns(
            customer_share=safe_divide("customers", f"sum(customers) {over()}")
        ),
    )


def revenue_by_country(ltv_df: DataFrame) -> DataFrame:
    """Rank countries by lifetime revenue. The unknown-country group is not a market, so its average is null.

    ``country`` is free text in the export, so its cardinality is unbounded.
    """
    country_totals_df = ltv_df.groupBy(*aliased_columns(country=REPORTED_COUNTRY)).agg(
        *aliased_columns(
            customers="count(*)", revenue_eur=money_sum("lifetime_paid_eur")
        )
    )
    return add_row_numbers(country_totals_df, ["-revenue_eur", "country"]).selectExpr(
        "country",
        "position",
        "customers",
        "revenue_eur",
        f"if(country = {literal(UNKNOWN_LABEL)}, NULL, {safe_divide('revenue_eur', 'customers')}) AS eur_per_customer",
    )


def masked_active_customers(subscriptions_df: DataFrame) -> DataFrame:
    """Return customers who have an active subscription but whose latest subscription is not active.

    These cases are why customer status uses the highest-priority subscription state rather than the latest.
    """
    per_customer_df = subscriptions_df.groupBy("customer_id").agg(
        *aliased_columns(
            active_subscriptions="count_if(subscription_state = 'active')",
            latest="max(struct(start_date, subscription_id, subscription_state))",
        )
    )
    return per_customer_df.filter(
        "active_subscriptions > 0 AND latest.subscription_state <> 'active'"
    ).selectExpr(
        "customer_id",
        "active_subscriptions",
        "latest.subscription_id AS latest_subscription_id",
        "latest.subscription_state AS latest_state",
    )
