"""Predict each paying customer's revenue over the next six months.

The prediction is a linear combination of the prices and recent payments of the customer's active
subscriptions. The model is trained on the six months ending on the prediction date.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from billweave.functions.dates import shift_months
from billweave.functions.expressions import literal, aliased_columns, record
from billweave.functions.money import money_sum
from billweave.learning.linear import (
    LinearModel,
    fit_huber_regression,
    publish_backtest,
)
from billweave.operators.reshape import union_by_name
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import revenue_per_invoice
from billweave.plans.subscriptions import churn_date
from billweave.sources.scratch import materialize
from billweave.sources.store import Store

HORIZON_MONTHS = 6

# All features are in euros per month and cover active subscriptions only.
FEATURES = ("monthly_price", "last_quarter_payments", "last_month_payments")


def build_customer_features(
    ledger: Ledger, as_of_dates: Sequence[date], horizon: timedelta
) -> DataFrame:
    """Build ``FEATURES``, ``past_eur`` and the target ``actual_eur`` for customers who had paid by each ``as_of`` date."""
    cutoff = ledger.config.cutoff
    subscriptions = ledger.stg_subscriptions.selectExpr(
        "*", f"{churn_date(cutoff)} AS churned_on"
    )
    payments = revenue_per_invoice(
        ledger.typed_invoices, subscriptions, cutoff, ["customer_id", "churned_on"]
    )
    events = union_by_name(
        [
            payments.filter("paid_invoices > 0").selectExpr(
                "customer_id", "churned_on", "invoice_date", "paid_eur"
            ),
            subscriptions.selectExpr(
                "customer_id", "churned_on", "start_date", "monthly_price"
            ),
        ]
    ).filter("customer_id IS NOT NULL")
    metric_exprs = ", ".join(
        _customer_metrics_as_of(as_of, horizon) for as_of in as_of_dates
    )
    per_customer = events.groupBy("customer_id").agg(
        *aliased_columns(days=f"array({metric_exprs})")
    )
    return (
        per_customer.selectExpr("customer_id", "inline(days)")
        .filter("has_paid")
        .drop("has_paid")
    )


def predict_customer_value(ledger: Ledger, model: LinearModel) -> DataFrame:
    """Return each paying customer's ``predicted_eur`` for the six months after the cutoff, using a stored model."""
    features_df = build_customer_features(ledger, [ledger.config.cutoff], timedelta())
    return features_df.selectExpr(
        "customer_id", "past_eur", f"{_prediction(model)} AS predicted_eur"
    )


def backtest_customer_value(ledger: Ledger, store: Store) -> DataFrame:
    """Train and predict as of six month ends before the cutoff; publish the model, predictions and metrics."""
    prediction_date = shift_months(
        ledger.config.cutoff_month, 1 - HORIZON_MONTHS
    ) - timedelta(days=1)
    horizon = ledger.config.cutoff - prediction_date
    features_df = materialize(
        build_customer_features(
            ledger, [prediction_date - horizon, prediction_date], horizon
        )
    )

    # Normalise each example by its largest feature so that the biggest account does not dominate the fit.
    scale = f"greatest({', '.join(FEATURES)})"
    train_df = features_df.filter(
        f"as_of < {literal(prediction_date)} AND {scale} > 0"
    ).select(
        *aliased_columns(
            label=f"double(actual_eur) / {scale}",
            weight="1D",
            **{feature: f"{feature} / {scale}" for feature in FEATURES},
        )
    )
    model = fit_huber_regression(train_df, FEATURES)
    predictions = features_df.filter(f"as_of = {literal(prediction_date)}").selectExpr(
        "customer_id",
        "past_eur",
        "actual_eur",
        f"{_prediction(model)} AS predicted_eur",
    )
    return publish_backtest(store, model, predictions, _prediction_error)


def _customer_metrics_as_of(as_of: date, horizon: timedelta) -> str:
    """Build the aggregate expression for a customer's metrics as of one date."""
    age = f"datediff({literal(as_of)}, invoice_date)"
    is_active = f"(churned_on <= {literal(as_of)}) IS NOT TRUE"

    def sum_if_active(amount_column: str, condition: str) -> str:
        return f"sum(if({is_active} AND {condition}, double({amount_column}), 0))"

    return record(
        as_of=literal(as_of),
        has_paid=f"bool_or({age} >= 0)",
        past_eur=money_sum("paid_eur", f"{age} >= 0"),
        actual_eur=money_sum("paid_eur", f"{age} BETWEEN {-horizon.days} AND -1"),
        monthly_price=sum_if_active("monthly_price", f"start_date <= {literal(as_of)}"),
        last_quarter_payments=sum_if_active("paid_eur", f"{age} BETWEEN 0 AND 91")
        + " / 3",
        last_month_payments=sum_if_active("paid_eur", f"{age} BETWEEN 0 AND 30"),
    )


def _prediction(model: LinearModel) -> str:
    return f"greatest({model.value}, 0D)"


def _prediction_error(predictions: DataFrame) -> DataFrame:
    absolute_error = "abs(predicted_eur - actual_eur)"
    return predictions.agg(
        *aliased_columns(
            scored_rows="count(*)",
            actual_eur=money_sum("actual_eur"),
            predicted_eur="sum(predicted_eur)",
            mean_absolute_error=f"avg({absolute_error})",
            median_absolute_error=f"percentile_approx({absolute_error}, 0.5)",
        )
    )
