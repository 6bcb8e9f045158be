"""Revenue converted at historical daily exchange rates instead of fixed rates."""

from datetime import date

from pyspark.sql import DataFrame

from billweave.config import REPORTING_CURRENCY
from billweave.functions.dates import month_of
from billweave.functions.expressions import literal, aliased_columns, over
from billweave.functions.money import round_money, money_sum
from billweave.operators.reshape import explode_date_range
from billweave.operators.skew import adaptive_skew_join
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import weighted_invoices


def daily_rates(fx_rates: DataFrame, end_date: date) -> DataFrame:
    """Return the forward-filled ``eur_rate`` per ``currency`` and ``day``, using the latest corrections.

    With one row per day, the as-of rate lookup becomes an equi-join.
    """
    quotes = (
        fx_rates.filter(f"eur_rate > 0 AND rate_date <= {literal(end_date)}")
        .groupBy("currency", "rate_date")
        .agg(*aliased_columns(eur_rate="max(struct(published_at, eur_rate)).eur_rate"))
    )
    next_rate_date = f"lead(rate_date) {over(['currency'], ['rate_date'])}"
    rate_intervals = quotes.selectExpr(
        "*",
        f"coalesce(date_sub({next_rate_date}, 1), {literal(end_date)}) AS valid_through",
    )
    return explode_date_range(
        rate_intervals, "rate_date", "valid_through", "day"
    ).select("currency", "day", "eur_rate")


def mrr_at_historical_rates(ledger: Ledger, fx_rates: DataFrame) -> DataFrame:
    """Compute billed revenue in EUR by month and plan across all currencies, and count invoices with no rate."""
    cutoff = ledger.config.cutoff
    # Invoices with the same amount, date and currency round identically, so aggregate before converting.
    amounts = (
        weighted_invoices(
            ledger.typed_invoices, ledger.stg_subscriptions, ["plan_name"]
        )
        .filter(f"status = 'paid' AND amount > 0 AND invoice_date <= {literal(cutoff)}")
        .groupBy(
            "plan_name", "currency", "amount", *aliased_columns(day="invoice_date")
        )
        .agg(*aliased_columns(invoices="sum(weight)"))
    )
    converted = adaptive_skew_join(
        amounts, daily_rates(fx_rates, cutoff), ["currency", "day"], "left"
    ).selectExpr(
        "*",
        f"if(currency = {literal(REPORTING_CURRENCY)}, amount, {round_money('amount * eur_rate')}) AS eur",
    )
    return converted.groupBy(
        *aliased_columns(revenue_month=month_of("day")), "plan_name"
    ).agg(
        *aliased_columns(
            mrr_eur=money_sum("eur * invoices"),
            converted_invoices="sum(if(eur IS NULL, 0, invoices))",
            unconverted_invoices="sum(if(eur IS NULL, invoices, 0))",
        )
    )
