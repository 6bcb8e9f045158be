"""Entry points that train a model on a directory of Parquet exports and return its scores.

Each model is stored at its own ``target``, or in a new directory under ``spark.checkpoint.dir``. The three
backtests also store their ``scores`` there, and a one-row ``quality`` table of metrics for the held-out period.
"""

from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.learning import anomalies
from billweave.learning.churn_risk import backtest_churn_risk, score_churn_risk
from billweave.learning.customer_value import backtest_customer_value
from billweave.learning.linear import MODEL_TABLE, LinearModel
from billweave.learning.payment_failure import (
    backtest_payment_failures,
    score_open_invoices,
)
from billweave.learning.segments import Segmentation, build_rfm_features
from billweave.plans.ledger import Ledger
from billweave.sources.scratch import materialize
from billweave.sources.store import Store


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Return the churn risk and actual outcome of each subscription active three months before the cutoff."""
    return backtest_churn_risk(
        Ledger.open(spark, data_dir, config), Store.for_job(spark, "churn_risk", target)
    )


def current_churn_risk(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Return the churn risk of each subscription active at the cutoff, training a model if none is stored."""
    ledger = Ledger.open(spark, data_dir, config)
    store = Store.for_job(spark, "churn_risk", target)
    if MODEL_TABLE not in store:
        backtest_churn_risk(ledger, store)
    return score_churn_risk(ledger, LinearModel.load(store))


def payment_failure_scores(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Return the failure risk and actual outcome of each settled invoice from the last three months."""
    store = Store.for_job(spark, "payment_failure", target)
    return backtest_payment_failures(Ledger.open(spark, data_dir, config), store)


def open_invoice_risk(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Return the failure risk of each valid open invoice, training a model if none is stored."""
    ledger = Ledger.open(spark, data_dir, config)
    store = Store.for_job(spark, "payment_failure", target)
    if MODEL_TABLE not in store:
        backtest_payment_failures(ledger, store)
    return score_open_invoices(ledger, LinearModel.load(store))


def predicted_customer_value(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Return each paying customer's predicted and actual revenue for the six months up to the cutoff."""
    store = Store.for_job(spark, "customer_value", target)
    return backtest_customer_value(Ledger.open(spark, data_dir, config), store)


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Return each paying customer's recency, frequency and monetary value (RFM), and one of five segments."""
    features_df = materialize(build_rfm_features(Ledger.open(spark, data_dir, config)))
    segmentation = Segmentation.fit(features_df)
    segmentation.save(Store.for_job(spark, "customer_segments", target))
    return segmentation.assign(features_df)


def invoice_anomaly_scores(
    spark: SparkSession,
    data_dir: str,
    config: BillingConfig = DEFAULT_CONFIG,
    target: str | None = None,
) -> DataFrame:
    """Return every valid invoice with anomaly scores for its amount, timing and currency, for review."""
    store = Store.for_job(spark, "invoice_anomalies", target)
    features_df = materialize(
        anomalies.build_invoice_features(Ledger.open(spark, data_dir, config))
    )
    anomalies.fit_feature_frequencies(features_df, store)
    return anomalies.score_invoices(features_df, store)
