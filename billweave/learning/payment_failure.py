"""Predict invoice payment failures.

Failures cluster by payer, so an invoice is scored on its payer's history from strictly earlier dates.
That history is aggregated per payer and day, which bounds every window by the date range and lets
weighted examples represent all of a reseller's invoices for a day.
"""

from datetime import date

from pyspark.sql import DataFrame

from billweave.functions.dates import shift_months
from billweave.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    literal,
    aliased_columns,
    over,
    record,
)
from billweave.learning.linear import (
    LinearModel,
    classification_metrics,
    fit_logistic,
    publish_backtest,
)
from billweave.operators.skew import salted_join
from billweave.plans.invoices import HAS_NO_DEFECT
from billweave.plans.ledger import Ledger
from billweave.sources.scratch import materialize
from billweave.sources.store import Store

HELD_OUT_MONTHS = 3

_INVOICE_OUTPUT_COLUMNS = (
    "invoice_id",
    "customer_id",
    "subscription_id",
    "invoice_date",
    "amount_eur",
)

# Rates are smoothed with pseudocounts of mostly paid invoices, so that short histories carry less weight.
FEATURES = {
    "log_odds_of_failing": "ln((earlier_failures + 0.25) / (earlier_invoices - earlier_failures + 4))",
    "recent_failure_rate": "recent_failures / (recent_invoices + 1)",
    "last_failure_rate": "last_failure_rate",
    "newness": "1 / (1 + earlier_invoices)",
}


def get_invoices_with_payer(ledger: Ledger) -> DataFrame:
    """Return valid invoices with their ``payer`` and their row count in staging as ``staged_rows``."""
    payers = ledger.stg_subscriptions.groupBy("subscription_id").agg(
        *aliased_columns(customer_id="min(customer_id)", staged_rows="count(*)")
    )
    valid_invoices = salted_join(
        ledger.typed_invoices, payers, ["subscription_id"]
    ).filter(HAS_NO_DEFECT)
    return valid_invoices.selectExpr(
        *_INVOICE_OUTPUT_COLUMNS,
        "coalesce(customer_id, subscription_id) AS payer",
        "status",
        "staged_rows",
    )


def build_payer_day_features(invoices: DataFrame) -> DataFrame:
    """Build the ``FEATURES`` per payer and invoice date, with that day's ``settled`` and ``failures`` counts."""
    daily_counts = invoices.groupBy("payer", "invoice_date").agg(
        *aliased_columns(
            settled="count_if(status <> 'open')", failures="count_if(status = 'failed')"
        )
    )
    window_keys = ["payer"], ["unix_date(invoice_date)"]
    history_window = over(*window_keys, PRECEDING_ROWS_FRAME)
    recent_window = over(*window_keys, "RANGE BETWEEN 100 PRECEDING AND 1 PRECEDING")
    history_exprs = {
        "earlier_invoices": f"sum(settled) {history_window}",
        "earlier_failures": f"sum(failures) {history_window}",
        "recent_invoices": f"sum(settled) {recent_window}",
        "recent_failures": f"sum(failures) {recent_window}",
        "last_failure_rate": f"lag(try_divide(failures, settled)) {over(*window_keys)}",
    }
    with_history = daily_counts.select(
        "*",
        *aliased_columns(
            **{name: f"coalesce({expr}, 0)" for name, expr in history_exprs.items()}
        ),
    )
    return with_history.select(*daily_counts.columns, *aliased_columns(**FEATURES))


def score_open_invoices(ledger: Ledger, model: LinearModel) -> DataFrame:
    """Return every valid open invoice with its customer and its ``failure_risk`` from a stored model."""
    invoices = materialize(get_invoices_with_payer(ledger))
    open_invoices = invoices.filter("status = 'open'")
    return _with_risk(open_invoices, build_payer_day_features(invoices), model).select(
        *_INVOICE_OUTPUT_COLUMNS, "failure_risk"
    )


def backtest_payment_failures(ledger: Ledger, store: Store) -> DataFrame:
    """Train with the last three months held out, then score them; publish the model, scores and metrics."""
    held_out_start = shift_months(ledger.config.cutoff_month, 1 - HELD_OUT_MONTHS)
    invoices = materialize(
        get_invoices_with_payer(ledger).drop(
            "customer_id", "subscription_id", "amount_eur"
        )
    )
    features_df = materialize(build_payer_day_features(invoices))
    weighted_labels = f"{record(label='1D', weight='failures')}, {record(label='0D', weight='settled - failures')}"
    train_df = features_df.filter(
        f"invoice_date < {literal(held_out_start)}"
    ).selectExpr("*", f"inline(array({weighted_labels}))")
    model = fit_logistic(train_df.filter("weight > 0"), list(FEATURES))

    held_out_df = _unique_settled_invoices(
        invoices, held_out_start, ledger.config.cutoff
    )
    scores = _with_risk(
        held_out_df,
        features_df.filter(f"invoice_date >= {literal(held_out_start)}"),
        model,
    ).selectExpr("invoice_id", "status = 'failed' AS failed", "failure_risk")
    return publish_backtest(
        store,
        model,
        scores,
        lambda df: classification_metrics(df, "failed", "failure_risk"),
    )


def _unique_settled_invoices(
    invoices: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the period's paid and failed invoices, excluding ids duplicated in staging across all dates."""
    invoices_with_id = invoices.filter("invoice_id IS NOT NULL")
    duplicate_ids = (
        invoices_with_id.groupBy("invoice_id")
        .agg(*aliased_columns(id_rows="sum(staged_rows)"))
        .filter("id_rows > 1")
    )
    in_period = invoices_with_id.filter(
        f"invoice_date BETWEEN {literal(start_date)} AND {literal(end_date)}"
    )
    return salted_join(
        in_period.filter("status <> 'open'"), duplicate_ids, ["invoice_id"], "left_anti"
    )


def _with_risk(
    invoices: DataFrame, features_df: DataFrame, model: LinearModel
) -> DataFrame:
    risk_scores = features_df.selectExpr(
        "payer", "invoice_date", f"{model.probability} AS failure_risk"
    )
    return salted_join(invoices, risk_scores, ["payer", "invoice_date"])
