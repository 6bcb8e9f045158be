"""Predict which active subscriptions will churn within three months.

Features are point-in-time: they use no data dated after the as-of date. The model is trained on
four earlier quarterly as-of dates whose labels were known by the scoring date.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from billweave.config import PLANS
from billweave.functions.dates import shift_months
from billweave.functions.expressions import literal, aliased_columns, record
from billweave.learning.linear import (
    LinearModel,
    classification_metrics,
    fit_logistic,
    publish_backtest,
)
from billweave.plans.invoices import HAS_NO_DEFECT
from billweave.plans.ledger import Ledger
from billweave.plans.subscriptions import churn_date, filter_unique_ids
from billweave.sources.scratch import materialize
from billweave.sources.store import Store

HORIZON_MONTHS = 3
TRAINING_QUARTERS = 4

FEATURES = {
    **{f"is_{plan}": f"double(plan_name = {literal(plan)})" for plan in PLANS[1:]},
    "log_tenure": "ln(1 + datediff(as_of, start_date) / 30)",
    "failed_last_month": "double(last_month_failures > 0)",
    "log_failures_last_quarter": "ln(1 + last_quarter_failures)",
    "failure_rate": "failures / (settled + 2)",
}

# Conditions for the per-subscription invoice counts; `age` is the invoice's age in days on the as-of date.
_INVOICE_COUNTS = {
    "settled": "status <> 'open' AND {age} >= 0",
    "failures": "status = 'failed' AND {age} >= 0",
    "last_month_failures": "status = 'failed' AND {age} BETWEEN 0 AND 30",
    "last_quarter_failures": "status = 'failed' AND {age} BETWEEN 0 AND 90",
}


def build_subscription_features(
    ledger: Ledger, as_of_dates: Sequence[date]
) -> DataFrame:
    """Build the ``FEATURES`` and ``churned`` label for each subscription active on each ``as_of`` date.

    Counts for all dates are aggregated in one pass over the invoices, into one row per subscription.
    """
    count_exprs = ", ".join(map(_invoice_counts, as_of_dates))
    invoice_counts = (
        ledger.typed_invoices.filter(HAS_NO_DEFECT)
        .groupBy("subscription_id")
        .agg(*aliased_columns(counts=f"array({count_exprs})"))
    )
    churned_on = churn_date(ledger.config.cutoff)
    active_subscriptions = (
        filter_unique_ids(ledger.stg_subscriptions)
        .join(invoice_counts, "subscription_id", "left")
        .selectExpr(
            "*",
            f"posexplode(array({', '.join(map(literal, as_of_dates))})) AS (slot, as_of)",
        )
        .filter(f"start_date <= as_of AND ({churned_on} <= as_of) IS NOT TRUE")
        .select(
            "*",
            *aliased_columns(
                **{
                    name: f"coalesce(counts[slot].{name}, 0)"
                    for name in _INVOICE_COUNTS
                }
            ),
        )
    )
    churned = f"({churned_on} <= add_months(as_of, {HORIZON_MONTHS})) IS TRUE"
    return active_subscriptions.select(
        "subscription_id", "as_of", *aliased_columns(churned=churned, **FEATURES)
    )


def score_churn_risk(ledger: Ledger, model: LinearModel) -> DataFrame:
    """Score the ``churn_risk`` of every subscription active at the cutoff, using a stored model."""
    features_df = build_subscription_features(ledger, [ledger.config.cutoff])
    return features_df.selectExpr(
        "subscription_id", f"{model.probability} AS churn_risk"
    )


def backtest_churn_risk(ledger: Ledger, store: Store) -> DataFrame:
    """Train and score as of three months before the cutoff; publish the model, scores and metrics."""
    as_of_dates = [shift_months(ledger.config.cutoff, -HORIZON_MONTHS)]
    for _ in range(TRAINING_QUARTERS):
        as_of_dates.append(shift_months(as_of_dates[-1], -HORIZON_MONTHS))
    scoring_date = literal(as_of_dates[0])
    features_df = materialize(build_subscription_features(ledger, as_of_dates))
    train_df = features_df.filter(f"as_of < {scoring_date}").selectExpr(
        "*", "double(churned) AS label", "1D AS weight"
    )
    model = fit_logistic(train_df, list(FEATURES))
    scores = features_df.filter(f"as_of = {scoring_date}").selectExpr(
        "subscription_id", "churned", f"{model.probability} AS churn_risk"
    )
    return publish_backtest(
        store,
        model,
        scores,
        lambda df: classification_metrics(df, "churned", "churn_risk"),
    )


def _invoice_counts(day: date) -> str:
    age = f"datediff({literal(day)}, invoice_date)"
    return record(
        **{
            name: f"count_if({condition.format(age=age)})"
            for name, condition in _INVOICE_COUNTS.items()
        }
    )
