"""Subscription and customer lifecycle: service periods, survival curves, chains and status history."""

from datetime import date

from pyspark.sql import DataFrame

from billweave.config import NO_SUBSCRIPTION, SUBSCRIPTION_STATES
from billweave.functions.dates import month_of
from billweave.functions.expressions import (
    first_matching_label,
    literal,
    aliased_columns,
    over,
    record,
)
from billweave.functions.money import round_money, money_sum
from billweave.operators.graphs import find_roots
from billweave.operators.reshape import fill_missing_months, union_by_name
from billweave.operators.skew import salted_join
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import earliest_start_months
from billweave.plans.subscriptions import churn_date, filter_unique_ids
from billweave.sources.scratch import materialize


def service_periods(subscriptions: DataFrame, cutoff: date) -> DataFrame:
    """Return each customer's continuous service periods, with peak concurrency and the preceding gap.

    Start and end events are pre-aggregated, so each customer's window partition has at most one row per day.
    """
    start_event = record(day="start_date", opened="1", net="1")
    end_event = record(
        day=f"date_add(coalesce({churn_date(cutoff)}, {literal(cutoff)}), 1)",
        opened="0",
        net="-1",
    )
    daily_deltas = (
        subscriptions.filter(
            f"customer_id IS NOT NULL AND start_date <= {literal(cutoff)}"
        )
        .selectExpr("customer_id", f"inline(array({start_event}, {end_event}))")
        .groupBy("customer_id", "day")
        .agg(*aliased_columns(opened="sum(opened)", net="sum(net)"))
    )
    customer_window = over(["customer_id"], ["day"])
    # A new period starts when the running count equals the day's net change, i.e. the previous count was zero.
    periods = (
        daily_deltas.selectExpr("*", f"sum(net) {customer_window} AS running")
        .selectExpr("*", f"count_if(running = net) {customer_window} AS period_no")
        .groupBy("customer_id", "period_no")
        .agg(
            *aliased_columns(
                period_start="min(day)",
                period_end="date_sub(max(day), 1)",
                subscriptions="sum(opened)",
                peak_concurrent="max(running)",
            )
        )
    )
    previous_end = f"lag(period_end) {over(['customer_id'], ['period_no'])}"
    return periods.selectExpr(
        "*", f"datediff(period_start, {previous_end}) - 1 AS gap_days"
    ).drop("period_no")


def survival_curves(subscriptions: DataFrame, cutoff: date) -> DataFrame:
    """Compute the Kaplan-Meier estimate of subscription survival by plan and tenure."""
    churned_on = churn_date(cutoff)
    tenures = (
        subscriptions.filter(f"start_date <= {literal(cutoff)}")
        .groupBy(
            "plan_name",
            *aliased_columns(
                tenure_days=f"datediff(coalesce({churned_on}, {literal(cutoff)}), start_date)"
            ),
        )
        .agg(*aliased_columns(leaving="count(*)", churned=f"count({churned_on})"))
    )
    at_risk = f"sum(leaving) {over(['plan_name'], ['tenure_days DESC'])}"
    return (
        tenures.selectExpr(
            "plan_name", "tenure_days", f"{at_risk} AS at_risk", "churned"
        )
        .filter("churned > 0")
        .select(
            "*",
            *aliased_columns(
                survival="if(churned = at_risk, 0, "
                f"exp(sum(log1p(-churned / at_risk)) {over(['plan_name'], ['tenure_days'])}))"
            ),
        )
    )


def subscription_chains(subscriptions: DataFrame) -> DataFrame:
    """Link each subscription to its predecessor (which ended the day before it started) and its chain root."""
    unique_subscriptions = materialize(
        filter_unique_ids(subscriptions).drop(
            "monthly_price", "end_date_raw", "subscription_state"
        )
    )
    predecessors = (
        unique_subscriptions.filter("status = 'cancelled'")
        .groupBy("customer_id", *aliased_columns(start_date="date_add(end_date, 1)"))
        .agg(*aliased_columns(predecessor_id="min(subscription_id)"))
    )
    edges = materialize(
        salted_join(
            unique_subscriptions, predecessors, ["customer_id", "start_date"]
        ).selectExpr("subscription_id", "predecessor_id")
    )
    roots = find_roots(edges.toDF("node", "parent")).toDF(
        "subscription_id", "root_id", "chain_depth"
    )
    root_attributes = unique_subscriptions.selectExpr(
        "subscription_id AS root_id",
        "start_date AS root_start_date",
        "plan_name AS root_plan",
    )
    return (
        unique_subscriptions.join(edges, "subscription_id", "left")
        .join(
            salted_join(roots, root_attributes, ["root_id"]), "subscription_id", "left"
        )
        .selectExpr(
            "subscription_id",
            "plan_name",
            "predecessor_id",
            "coalesce(root_id, subscription_id) AS root_id",
            "coalesce(chain_depth, 0) AS chain_depth",
            "coalesce(root_start_date, start_date) AS root_start_date",
            "coalesce(root_plan, plan_name) AS root_plan",
        )
    )


def backfill_monthly_status(ledger: Ledger) -> DataFrame:
    """Compute customer counts and lifetime revenue by status as of the end of each reporting month.

    Instead of rebuilding the mart for each month, this emits deltas for changes in a customer's status
    or revenue and derives all months from their running totals. A null month marks the initial state.
    """
    cutoff = ledger.config.cutoff
    customer_states = _monthly_customer_states(ledger)
    customer_window = over(["customer_id"], ["month"])
    addition = record(
        current_status="status",
        customers="records",
        eur=round_money("records * paid_eur"),
    )
    retraction = record(
        current_status="last_status",
        customers="-records",
        eur=round_money("-records * last_eur"),
    )
    deltas = (
        customer_states.select(
            "*",
            *aliased_columns(
                last_status=f"lag(status) {customer_window}",
                last_eur=f"lag(paid_eur) {customer_window}",
            ),
        )
        .selectExpr("month", f"inline(array({addition}, {retraction}))")
        .filter("current_status IS NOT NULL")
    )

    def sum_deltas(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "current_status").agg(
            *aliased_columns(customers="sum(customers)", eur=money_sum("eur"))
        )

    effective_month = f"coalesce(month, min(month) {over()}) AS month"
    monthly_deltas = sum_deltas(
        sum_deltas(deltas).selectExpr(
            effective_month, "current_status", "customers", "eur"
        )
    )
    status_window = over(["current_status"], ["month"])
    return (
        fill_missing_months(
            monthly_deltas, "month", ledger.config.cutoff_month, by=["current_status"]
        )
        .selectExpr(
            f"least(last_day(month), {literal(cutoff)}) AS cutoff_date",
            "current_status",
            f"sum(customers) {status_window} AS customers",
            f"{round_money(f'sum(eur) {status_window}')} AS lifetime_paid_eur",
        )
        .filter("customers > 0")
    )


def _monthly_customer_states(ledger: Ledger) -> DataFrame:
    """Return the month-end record count, status and lifetime revenue per customer ID for months with events."""
    events = union_by_name(
        [
            ledger.stg_customers.selectExpr("customer_id", "1 AS records"),
            ledger.revenue_rows("customer_id").selectExpr(
                "customer_id", "invoice_month AS month", "paid_eur"
            ),
            _state_changes(ledger.stg_subscriptions, ledger.config.cutoff),
            earliest_start_months(ledger.stg_subscriptions).toDF("month"),
        ]
    )
    # No subscriptions or revenue are attributed to null IDs, but their months still count as reporting months.
    has_customer_id = "customer_id IS NOT NULL"
    state_deltas = {
        state: f"sum(if({has_customer_id} AND state = {literal(state)}, step, 0))"
        for state in SUBSCRIPTION_STATES
    }
    monthly = events.groupBy("customer_id", "month").agg(
        *aliased_columns(
            records="count(records)",
            paid_eur=money_sum("paid_eur", has_customer_id),
            **state_deltas,
        )
    )
    customer_window = over(["customer_id"], ["month"])
    highest_priority_state = first_matching_label(
        {state: f"sum({state}) {customer_window} > 0" for state in SUBSCRIPTION_STATES}
    )
    return monthly.select(
        "customer_id",
        "month",
        *aliased_columns(
            records=f"sum(records) {customer_window}",
            status=f"coalesce({highest_priority_state}, {literal(NO_SUBSCRIPTION)})",
            paid_eur=round_money(f"sum(paid_eur) {customer_window}"),
        ),
    )


def _state_changes(subscriptions: DataFrame, cutoff: date) -> DataFrame:
    """Emit a ``step`` of 1 or -1 for each month in which a subscription enters or exits a ``state``.

    A cancelled subscription is ``pending_cancellation`` from its start date to a valid end date, and
    ``cancelled`` otherwise. Other subscriptions are ``pending`` until they start, then take their own
    status. In both cases the initial state has lower priority, so it needs no exit event.
    """
    is_cancelled = "status = 'cancelled'"
    has_cancellation_date = f"({is_cancelled} AND end_date IS NOT NULL)"
    state_after_start = f"if({is_cancelled}, 'pending_cancellation', status)"
    changes = [
        record(
            day="date(NULL)",
            state=f"if({is_cancelled}, status, 'pending')",
            step="1",
            happens="true",
        ),
        record(
            day="start_date",
            state=state_after_start,
            step="1",
            happens=f"{has_cancellation_date} OR NOT {is_cancelled}",
        ),
        record(
            day="end_date",
            state=state_after_start,
            step="-1",
            happens=has_cancellation_date,
        ),
    ]
    return (
        subscriptions.selectExpr("customer_id", f"inline(array({', '.join(changes)}))")
        .filter(f"happens AND (day IS NULL OR day <= {literal(cutoff)})")
        .selectExpr("customer_id", f"{month_of('day')} AS month", "state", "step")
    )
