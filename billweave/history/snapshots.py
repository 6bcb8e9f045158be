"""Change detection across full snapshots of a source that has no change tracking.

All snapshots are compared in one pass. Malformed values are treated as null, as old snapshots cannot be fixed.
The broadcast tables have at most two rows per day, so their size is bounded by the date range.
"""

from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.config import BillingConfig
from billweave.functions.dates import month_of
from billweave.functions.expressions import (
    column_mapping,
    first_matching_label,
    literal,
    aliased_columns,
)
from billweave.functions.money import round_money, money_sum
from billweave.history.subscription_versions import get_valid_subscriptions
from billweave.operators.reshape import explode_date_range, create_literal_table
from billweave.plans.invoices import parse_invoices
from billweave.plans.revenue import (
    attribute_revenue,
    revenue_weights,
    subscription_totals,
)
from billweave.plans.subscriptions import stage_subscription_snapshots
from billweave.schemas import INVOICE_COLUMNS
from billweave.sources.tables import snapshot_dates, filter_snapshot

# A 64-bit mask covers 64 consecutive snapshots, which gives 63 comparisons between adjacent ones.
_COMPARISONS_PER_BITMASK = 63


def diff_invoice_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return invoices ``added``, ``changed`` or ``removed`` since the previous snapshot, comparing raw text.

    A bitmask records which snapshots contain each distinct row, so an unchanged invoice collapses to
    one row per bitmask rather than one per snapshot. Adjacent bits that differ indicate a change.
    """
    comparisons = [
        (*divmod(index, _COMPARISONS_PER_BITMASK), previous_date, snapshot_date)
        for index, (previous_date, snapshot_date) in enumerate(
            pairwise(snapshot_dates(snapshots))
        )
    ]
    bit_positions = {
        (day, page, bit + offset)
        for page, bit, *days in comparisons
        for offset, day in enumerate(days)
    }
    spark = snapshots.sparkSession
    bit_lookup = create_literal_table(
        spark, "snapshot_date date, page int, bit int", sorted(bit_positions)
    )
    snapshot_pairs = create_literal_table(
        spark, "page int, bit int, previous_date date, snapshot_date date", comparisons
    )

    invoices_with_id = snapshots.withColumns(
        column_mapping(invoice_id="trim(invoice_id)")
    ).filter("invoice_id <> ''")
    invoice_bitmasks = (
        invoices_with_id.join(F.broadcast(bit_lookup), "snapshot_date")
        .groupBy("page", *INVOICE_COLUMNS)
        .agg(*aliased_columns(copies="bit_or(shiftleft(1L, bit))"))
        .groupBy("page", "invoice_id")
        .agg(
            *aliased_columns(
                present="bit_or(copies)",
                differs_next="bit_or(copies ^ shiftrightunsigned(copies, 1))",
            )
        )
    )
    all_bits = f"sequence(0, {max((bit for _, bit, *_ in comparisons), default=0)})"
    change_kind = first_matching_label(
        {"added": "getbit(present, bit) = 0", "removed": "getbit(present, bit + 1) = 0"}
    )
    return (
        invoice_bitmasks.selectExpr(
            "*",
            f"explode(filter({all_bits}, bit -> getbit(differs_next, bit) = 1)) AS bit",
        )
        .join(F.broadcast(snapshot_pairs), ["page", "bit"])
        .selectExpr(
            "snapshot_date",
            "previous_date",
            "invoice_id",
            f"coalesce({change_kind}, 'changed') AS change_kind",
        )
    )


def find_restatements(
    subscription_snapshots: DataFrame,
    invoice_snapshots: DataFrame,
    config: BillingConfig,
) -> DataFrame:
    """Return the closed months and plans whose revenue differs from the previous snapshot."""
    # Prefix the join key with the snapshot date so the standard revenue joins never match across snapshots.
    snapshot_scoped_id = column_mapping(
        subscription_id="snapshot_date || '/' || subscription_id"
    )
    subscriptions = stage_subscription_snapshots(subscription_snapshots).withColumns(
        snapshot_scoped_id
    )
    invoices = parse_invoices(
        invoice_snapshots, config.eur_rates, strict=False
    ).withColumns(snapshot_scoped_id)
    # A closed month ends before the cutoffs of both snapshots, so no cutoff needs to be applied.
    totals = subscription_totals(invoices, date.max, ["snapshot_date", "invoice_month"])
    revenue = attribute_revenue(totals, revenue_weights(subscriptions, ["plan_name"]))

    pair_lookup = create_literal_table(
        invoice_snapshots.sparkSession,
        "copied_on date, snapshot_date date, previous_date date",
        [
            (day, pair[1], pair[0])
            for pair in pairwise(snapshot_dates(invoice_snapshots))
            for day in pair
        ],
    )
    return (
        revenue.selectExpr(
            "snapshot_date AS copied_on",
            "invoice_month AS revenue_month",
            "plan_name",
            "paid_eur",
        )
        .join(F.broadcast(pair_lookup), "copied_on")
        .filter(f"revenue_month < {month_of('previous_date')}")
        .groupBy("snapshot_date", "previous_date", "revenue_month", "plan_name")
        .agg(
            *aliased_columns(
                previous_eur=money_sum("paid_eur", "copied_on = previous_date"),
                restated_eur=money_sum("paid_eur", "copied_on = snapshot_date"),
            )
        )
        .filter("restated_eur <> previous_eur")
        .selectExpr("*", f"{round_money('restated_eur - previous_eur')} AS change_eur")
    )


def revenue_by_historic_plan(
    subscription_snapshots: DataFrame,
    invoice_snapshots: DataFrame,
    config: BillingConfig,
) -> DataFrame:
    """Aggregate the latest snapshot's revenue by month, current plan and plan as of the invoice date.

    The version valid on a date comes from the latest snapshot on or before that date. Looking up that
    snapshot in a calendar table turns the range join with the history into an equi-join.
    """
    cutoff = max(snapshot_dates(invoice_snapshots), default=config.cutoff)
    dates_to_cutoff = [
        day for day in snapshot_dates(subscription_snapshots) if day <= cutoff
    ]
    intervals = create_literal_table(
        invoice_snapshots.sparkSession,
        "snapshot_date date, next_date date",
        pairwise([*dates_to_cutoff, None]),
    )
    calendar = explode_date_range(
        intervals,
        "snapshot_date",
        f"coalesce(date_sub(next_date, 1), {literal(cutoff)})",
        "invoice_date",
    )

    invoices = parse_invoices(
        filter_snapshot(invoice_snapshots, cutoff), config.eur_rates, strict=False
    )
    subscriptions = filter_snapshot(
        stage_subscription_snapshots(subscription_snapshots), cutoff
    )
    with_snapshot_date = invoices.join(F.broadcast(calendar), "invoice_date", "left")
    totals = subscription_totals(
        with_snapshot_date, cutoff, ["invoice_month", "snapshot_date"]
    )
    past_plans = get_valid_subscriptions(subscription_snapshots).selectExpr(
        "subscription_id", "snapshot_date", "plan_name AS past_plan"
    )
    with_past_plan = totals.join(
        past_plans, ["subscription_id", "snapshot_date"], "left"
    )
    return (
        attribute_revenue(
            with_past_plan.filter("paid_invoices > 0"),
            revenue_weights(subscriptions, ["plan_name"]),
        )
        .groupBy(
            *aliased_columns(
                revenue_month="invoice_month",
                current_plan="plan_name",
                historic_plan="nvl(past_plan, 'unknown')",
            )
        )
        .agg(
            *aliased_columns(
                paid_invoices="sum(paid_invoices)", mrr_eur=money_sum("paid_eur")
            )
        )
    )
