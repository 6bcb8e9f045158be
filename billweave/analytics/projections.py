"""Revenue and plan mix projections based on complete months up to the cutoff."""

from pyspark.sql import DataFrame

from billweave.analytics.breakdowns import revenue_by_market
from billweave.config import PLANS
from billweave.functions.dates import month_diff
from billweave.functions.expressions import (
    sql_literal_list,
    literal,
    aliased_columns,
    over,
    record,
)
from billweave.functions.money import money_sum
from billweave.plans.ledger import Ledger

# Possible monthly plan states for a customer, from lowest to highest tier.
PLAN_STATES = ("none", *PLANS)


def revenue_forecast(ledger: Ledger, history: int = 12, horizon: int = 6) -> DataFrame:
    """Forecast revenue per country and plan ``horizon`` months ahead with a least-squares linear trend.

    The fit uses the last ``history`` complete months. Centring the time axis reduces it to two sums,
    to which months without revenue contribute zero. Time is measured in half months so that offsets
    stay integers and the sums stay exact.
    """
    if history < 2 or horizon < 1:
        raise ValueError(
            "a forecast needs at least two months of history and one ahead"
        )
    last_month = literal(ledger.config.last_complete_month)
    age_months = month_diff("invoice_month", last_month)
    recent_revenue = ledger.revenue_rows("customer_id", "plan_name").filter(
        f"{age_months} BETWEEN 0 AND {history - 1}"
    )
    time_weighted_sum = money_sum(f"paid_eur * ({history - 1} - 2 * {age_months})")
    regression_sums = (
        revenue_by_market(
            ledger,
            recent_revenue,
            ["plan_name"],
            eur=money_sum("paid_eur"),
            moment=time_weighted_sum,
        )
        .groupBy("country", "plan_name")
        .agg(*aliased_columns(history_eur=money_sum("eur"), moment="sum(moment)"))
    )
    sum_of_squares = sum(
        (history - 1 - 2 * months_back) ** 2 for months_back in range(history)
    )
    trend = f"double(history_eur * {sum_of_squares} + moment * {history} * ({history - 1} + 2 * ahead)) / {history * sum_of_squares}"
    return regression_sums.selectExpr(
        "*", f"explode(sequence(1, {horizon})) AS ahead"
    ).selectExpr(
        "country",
        "plan_name",
        f"add_months({last_month}, ahead) AS forecast_month",
        "history_eur",
        f"greatest({trend}, 0D) AS forecast_eur",
    )


def count_plan_transitions(ledger: Ledger) -> DataFrame:
    """Count month-to-month transitions from ``origin`` to ``target``, both indexes into ``PLAN_STATES``.

    Rows with a null ``target`` count the customers in ``origin`` in the last complete month. Months
    without a payment are never materialized: their transitions are derived from the gap length.
    """
    last_month = literal(ledger.config.last_complete_month)
    paying_months = (
        ledger.revenue_rows("customer_id", "plan_name")
        .filter(
            f"customer_id IS NOT NULL AND paid_invoices > 0 AND invoice_month <= {last_month}"
        )
        .groupBy(
            "customer_id",
            *aliased_columns(month_no=month_diff(last_month, "invoice_month")),
        )
        .agg(
            *aliased_columns(
                state=f"int(max(array_position(array({sql_literal_list(PLANS)}), plan_name)))"
            )
        )
    )
    customer_window = over(["customer_id"], ["month_no"])
    with_next_state = paying_months.select(
        "state",
        *aliased_columns(
            next_state=f"lead(state) {customer_window}",
            gap=f"lead(month_no, 1, 1) {customer_window} - month_no - 1",
        ),
    )
    transitions = [
        record(origin="state", target="if(gap = 0, next_state, 0)", moves="1"),
        record(origin="0", target="0", moves="gap - 1"),
        record(origin="0", target="next_state", moves="least(gap, 1)"),
    ]
    return (
        with_next_state.selectExpr(f"inline(array({', '.join(transitions)}))")
        .filter("moves > 0")
        .groupBy("origin", "target")
        .agg(*aliased_columns(moves="sum(moves)"))
    )


def project_plan_mix(transitions: DataFrame, horizon: int = 24) -> DataFrame:
    """Project expected customers per state and month with a Markov chain fitted to ``count_plan_transitions``."""
    states = range(len(PLAN_STATES))

    def count_transitions(origin: int, target_predicate: str) -> str:
        return f"double(coalesce(sum(if(origin = {origin} AND target {target_predicate}, moves, 0)), 0))"

    def estimate_probability(origin: int, target: int) -> str:
        observed = f"try_divide({count_transitions(origin, f'= {target}')}, {count_transitions(origin, 'IS NOT NULL')})"
        return f"coalesce({observed}, {int(origin == target)})"

    markov_chain = transitions.agg(
        *aliased_columns(
            today=f"array({', '.join(count_transitions(origin, 'IS NULL') for origin in states)})",
            **{
                f"chance_{origin}_{target}": estimate_probability(origin, target)
                for origin in states
                for target in states
            },
        )
    )
    inflows = (
        " + ".join(f"mix[{origin}] * chance_{origin}_{target}" for origin in states)
        for target in states
    )
    projected = f"aggregate(sequence(1, months_ahead), today, (mix, month) -> array({', '.join(inflows)}))"
    return (
        markov_chain.selectExpr("*", f"explode(sequence(1, {horizon})) AS months_ahead")
        .selectExpr(
            "months_ahead", f"posexplode({projected}) AS (state, expected_customers)"
        )
        .selectExpr(
            "months_ahead",
            f"array({sql_literal_list(PLAN_STATES)})[state] AS plan_state",
            "expected_customers",
        )
    )
