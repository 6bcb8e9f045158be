"""Linear models fitted with MLlib, then stored and applied as plain coefficients.

A coefficient table is easy to inspect and lets scoring run as an ordinary SQL expression.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import aliased_columns, over
from billweave.functions.money import safe_divide
from billweave.operators.reshape import create_literal_table, union_by_name
from billweave.sources.store import Store

MODEL_TABLE = "model"
SCORE_TABLE = "scores"
METRICS_TABLE = "quality"

_INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and one coefficient per feature column."""

    intercept: float
    coefficients: Mapping[str, float]

    @classmethod
    def load(cls, store: Store) -> "LinearModel":
        """Load the most recently published model from a store."""
        terms = dict(store.read(MODEL_TABLE).collect())
        return cls(terms.pop(_INTERCEPT), terms)

    @property
    def value(self) -> str:
        """SQL expression for the intercept plus the weighted sum of the feature columns."""
        return " + ".join(
            [
                f"{self.intercept!r}D",
                *(f"{w!r}D * {name}" for name, w in self.coefficients.items()),
            ]
        )

    @property
    def probability(self) -> str:
        """SQL expression for the predicted probability, treating ``value`` as log odds."""
        return f"1 / (1 + exp(-({self.value})))"


def fit_logistic(train_df: DataFrame, feature_columns: Sequence[str]) -> LinearModel:
    """Fit a logistic regression of ``label`` (0 or 1) on the feature columns, weighting rows by ``weight``."""
    estimator = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4)
    fitted = estimator.fit(_build_training_set(train_df, feature_columns))
    return LinearModel(
        fitted.intercept,
        dict(zip(feature_columns, fitted.coefficients.toArray().tolist())),
    )


def fit_huber_regression(
    train_df: DataFrame, feature_columns: Sequence[str]
) -> LinearModel:
    """Regress ``label`` on the feature columns with no intercept, using Huber loss for robustness to billing errors."""
    estimator = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-4, loss="huber", epsilon=2.5
    )
    fitted = estimator.fit(_build_training_set(train_df, feature_columns))
    return LinearModel(
        0.0, dict(zip(feature_columns, fitted.coefficients.toArray().tolist()))
    )


def publish_backtest(
    store: Store,
    model: LinearModel,
    scores: DataFrame,
    compute_metrics: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Publish a model together with its held-out scores and evaluation metrics; return the stored scores."""
    terms = [(_INTERCEPT, model.intercept), *model.coefficients.items()]
    model_df = create_literal_table(
        store.spark, "term string, coefficient double", terms
    )
    written = store.write_all({MODEL_TABLE: model_df, SCORE_TABLE: scores})
    store.publish(
        {**written, METRICS_TABLE: compute_metrics(store.scan(written[SCORE_TABLE]))}
    )
    return store.read(SCORE_TABLE)


def classification_metrics(
    scores: DataFrame, label_column: str, score_column: str
) -> DataFrame:
    """Return one row with the observed and predicted rates, the Brier score and the ROC AUC.

    Scores are rounded to four decimal places for the ROC curve, so its window never exceeds 10,001 rows.
    """
    score_buckets = scores.groupBy(
        *aliased_columns(level=f"round({score_column}, 4)")
    ).agg(
        *aliased_columns(
            hits=f"count_if({label_column})",
            misses=f"count_if(NOT {label_column})",
            risk=f"sum({score_column})",
            squared_error=f"sum(pow({score_column} - int({label_column}), 2))",
        )
    )
    ranked = score_buckets.selectExpr(
        "*", f"sum(misses) {over((), ['level'])} - misses / 2 AS misses_below"
    )
    return ranked.agg(
        *aliased_columns(
            scored_rows="coalesce(sum(hits + misses), 0)",
            observed_rate=safe_divide("sum(hits)", "sum(hits + misses)"),
            mean_risk=safe_divide("sum(risk)", "sum(hits + misses)"),
            brier_score=safe_divide("sum(squared_error)", "sum(hits + misses)"),
            area_under_roc=safe_divide(
                "sum(hits * misses_below)", "double(sum(hits)) * sum(misses)"
            ),
        )
    )


def _build_training_set(
    train_df: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Assemble feature vectors, adding two zero-vector rows so that empty or single-class data still yields a model."""
    padding_rows = create_literal_table(
        train_df.sparkSession,
        "label double, weight double, features array<double>",
        [(label, 1, [0] * len(feature_columns)) for label in (0, 1)],
    )
    padded_df = union_by_name(
        [
            train_df.selectExpr(
                "label", "weight", f"array({', '.join(feature_columns)}) AS features"
            ),
            padding_rows,
        ]
    )
    return padded_df.withColumn("features", array_to_vector(F.col("features")))
