"""Tests that models are accurate on holdout data, free of temporal leakage, and reloadable from storage."""

from datetime import date

import numpy as np
import pytest

from billweave.config import BillingConfig
from billweave.learning import anomalies, queries
from billweave.learning.churn_risk import score_churn_risk
from billweave.learning.customer_value import predict_customer_value
from billweave.learning.linear import LinearModel
from billweave.learning.segments import Segmentation
from billweave.plans.ledger import Ledger
from billweave.sources.store import Store
from tests.rows import (
    invoice,
    create_ledger,
    read_rows,
    subscription,
    texts,
    write_tables,
)


@pytest.fixture(scope="module")
def history(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize(
    ("query", "rows"),
    [(queries.churn_risk_scores, 1000), (queries.payment_failure_scores, 2000)],
)
def test_risk_scores_meet_auc_and_calibration_thresholds_on_holdout(
    spark, history, tmp_path, query, rows
):
    keys, labels, risks = map(
        np.array, zip(*query(spark, history, target=str(tmp_path)).collect())
    )
    auc = (np.sign(risks[labels][:, None] - risks[~labels]).mean() + 1) / 2
    assert len(set(keys)) == len(keys) >= rows
    assert 0 <= risks.min() and risks.max() <= 1
    assert auc > 0.65
    assert risks.mean() == pytest.approx(labels.mean(), abs=0.02)
    assert Store(spark, str(tmp_path)).read(
        "quality"
    ).first().area_under_roc == pytest.approx(auc, abs=1e-3)


def test_predicted_value_outperforms_median_baseline(spark, history):
    predictions = (
        queries.predicted_customer_value(spark, history)
        .select("actual_eur", "predicted_eur")
        .collect()
    )
    actual, predicted = np.array(predictions, dtype=float).T

    def compute_trimmed_mae(estimate) -> float:
        return np.sort(np.abs(actual - estimate))[
            : len(actual) - len(actual) // 100
        ].mean()

    assert predicted.min() >= 0
    assert compute_trimmed_mae(predicted) < 0.5 * compute_trimmed_mae(np.median(actual))


def write_tables_with_altered_future(source, folder, cutoff: str) -> str:
    """Copy the history, postponing cancellations and changing invoice amounts and statuses after the cutoff."""

    def is_after_cutoff(date_str: str | None) -> bool:
        return (date_str or "").strip() > cutoff

    subscriptions = [
        row | {"end_date": "2030-01-01"} if is_after_cutoff(row["end_date"]) else row
        for row in read_rows(source, "raw_subscriptions")
    ]
    invoices = [
        (
            row | {"amount": "1", "status": "failed"}
            if is_after_cutoff(row["invoice_date"])
            else row
        )
        for row in read_rows(source, "raw_invoices")
    ]
    return write_tables(folder, raw_subscriptions=subscriptions, raw_invoices=invoices)


@pytest.mark.parametrize(
    ("backtest", "score", "day"),
    [
        (queries.churn_risk_scores, score_churn_risk, "2026-04-28"),
        (queries.predicted_customer_value, predict_customer_value, "2026-01-31"),
    ],
)
def test_scores_have_no_leakage_and_saved_model_reproduces_them(
    spark, data_root, tmp_path, backtest, score, day
):
    def collect_scores(scores_df) -> dict:
        return {row[0]: row[-1] for row in scores_df.collect()}

    source = str(data_root / "sf0.001")
    target = str(tmp_path / "model")
    scores = collect_scores(backtest(spark, source, target=target))
    assert collect_scores(
        backtest(
            spark, write_tables_with_altered_future(source, tmp_path / "other", day)
        )
    ) == pytest.approx(scores)
    as_of_ledger = Ledger.open(spark, source, BillingConfig(date.fromisoformat(day)))
    assert collect_scores(
        score(as_of_ledger, LinearModel.load(Store(spark, target)))
    ) == pytest.approx(scores)


def test_current_risk_covers_ongoing_subscriptions_and_reflects_past_churn(
    spark, tmp_path
):
    def make_subscription(key: str | None, plan: str, **overrides) -> dict:
        return subscription(key, plan_name=plan, start_date="2025-01-01", **overrides)

    churned = [
        make_subscription(
            f"gone {n}", "starter", status="cancelled", end_date=f"2025-0{n}-15"
        )
        for n in range(5, 10)
    ]
    ongoing = [
        make_subscription("cheap", "starter"),
        make_subscription("dear", "scale", status="cancelled", end_date="2026-07-29"),
    ]
    ambiguous = [
        make_subscription(None, "scale"),
        make_subscription("twice", "scale"),
        make_subscription("twice", "growth"),
    ]
    rows = [
        *churned,
        *ongoing,
        *ambiguous,
        subscription("not yet", start_date="2026-07-29"),
    ]
    source = write_tables(tmp_path, raw_subscriptions=rows, raw_invoices=[])
    risks = dict(queries.current_churn_risk(spark, source).collect())
    assert set(risks) == {"cheap", "dear"}
    assert 1 > risks["cheap"] > risks["dear"] > 0


def test_payment_failure_risk_uses_only_history_before_invoice_date(spark, tmp_path):
    training = [
        invoice(
            f"{key}-{month}",
            subscription_id=key,
            invoice_date=f"2026-0{month}-01",
            status=status,
        )
        for key, status in [("S1", "paid"), ("S2", "failed"), ("S3", "paid")]
        for month in range(1, 5)
    ]
    holdout = [
        invoice("pays"),
        invoice("fails as usual", subscription_id="S2", status="failed"),
        invoice("fails for once", subscription_id="S3", status="failed"),
        invoice("open", subscription_id="S3", status="open"),
        invoice("S1-1", invoice_date="2026-06-01"),
    ]
    subscriptions = [subscription(key, customer_id=None) for key in ("S1", "S2", "S3")]
    source = write_tables(
        tmp_path / "in",
        raw_subscriptions=subscriptions,
        raw_invoices=training + holdout,
    )
    target = str(tmp_path / "model")
    risks = dict(
        texts(
            queries.payment_failure_scores(spark, source, target=target),
            "invoice_id",
            "failure_risk",
        )
    )
    assert set(risks) == {"pays", "fails as usual", "fails for once"}
    assert risks["fails as usual"] > risks["fails for once"] == risks["pays"]
    open_risk_df = queries.open_invoice_risk(spark, source, target=target)
    assert texts(open_risk_df) == [
        ("open", None, "S3", "2026-05-01", "29.00", risks["pays"])
    ]


def test_segments_are_compact_and_saved_model_reproduces_them(spark, history, tmp_path):
    result_df = queries.customer_segments(spark, history, target=str(tmp_path))
    rows = np.array([row[1:] for row in result_df.collect()], dtype=float)
    log_features = np.log1p(rows[:, :3])
    segments = rows[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == segments).mean() > 0.98
    assert ((points - centroids[segments]) ** 2).sum() < 0.3 * (points**2).sum()
    assert texts(
        Segmentation.load(Store(spark, str(tmp_path))).assign(result_df.drop("segment"))
    ) == texts(result_df)


def test_injected_anomalies_score_highest_with_correct_reason(spark, tmp_path):
    def make_invoice(sub_id: int, month: int) -> dict:
        overrides = {"amount": "333", "currency": "SEK"} if sub_id == 0 else {}
        return invoice(
            f"I{sub_id}-{month}",
            subscription_id=f"S{sub_id}",
            invoice_date=f"2025-{month:02}-05",
            **overrides,
        )

    outliers = [
        make_invoice(1, 6) | {"invoice_id": "amount", "amount": "2900"},
        make_invoice(2, 6) | {"invoice_id": "timing", "invoice_date": "2025-06-19"},
        make_invoice(3, 6)
        | {"invoice_id": "currency", "amount": "333", "currency": "SEK"},
    ]
    subscriptions = [
        subscription(f"S{sub_id}", start_date="2025-01-05") for sub_id in range(20)
    ]
    invoices = [
        make_invoice(sub_id, month) for sub_id in range(20) for month in range(1, 13)
    ] + outliers
    source = write_tables(
        tmp_path / "in", raw_subscriptions=subscriptions, raw_invoices=invoices
    )
    target = str(tmp_path / "model")
    scores_df = queries.invoice_anomaly_scores(spark, source, target=target)
    assert scores_df.count() == len(invoices)
    expected = [("amount", "amount"), ("currency", "currency"), ("timing", "timing")]
    assert (
        texts(scores_df.filter("anomaly_score > 2"), "invoice_id", "main_reason")
        == expected
    )

    new_invoices = [
        make_invoice(4, 1) | {"invoice_id": "new"},
        make_invoice(4, 2) | {"invoice_id": "unheard of", "amount": "0.5"},
    ]
    features_df = anomalies.build_invoice_features(
        create_ledger(spark, subscriptions=subscriptions, invoices=new_invoices)
    )
    new_scores_df = anomalies.score_invoices(
        features_df, Store(spark, target), learned_from=False
    )
    assert texts(new_scores_df.filter("anomaly_score > 2"), "invoice_id") == [
        ("unheard of",)
    ]


def test_invoices_inflated_100x_rank_among_top_anomalies(spark, data_root):
    source = str(data_root / "sf0.1")
    subscriptions_df = Ledger.open(spark, source).stg_subscriptions
    prices_df = (
        subscriptions_df.groupBy("subscription_id")
        .max("monthly_price")
        .toDF("subscription_id", "price")
    )
    scores_df = queries.invoice_anomaly_scores(spark, source).join(
        prices_df, "subscription_id"
    )
    is_inflated = "amount_eur > 50 * price"
    top_scores_df = scores_df.orderBy(scores_df.anomaly_score.desc()).limit(100)
    assert (
        top_scores_df.filter(is_inflated).count()
        >= 0.9 * scores_df.filter(is_inflated).count()
        > 0
    )
