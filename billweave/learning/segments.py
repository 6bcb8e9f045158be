"""K-means customer segmentation by recency, frequency and monetary value (RFM) of payments."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import literal, aliased_columns
from billweave.functions.money import money_sum
from billweave.operators.reshape import create_literal_table
from billweave.plans.ledger import Ledger
from billweave.sources.store import Store

SEGMENTS = 5
RFM_FEATURES = ("recency_days", "paid_invoices", "lifetime_paid_eur")

_TABLE = "segmentation"
_LOG_FEATURES = [f"log1p({feature})" for feature in RFM_FEATURES]


def build_rfm_features(ledger: Ledger) -> DataFrame:
    """Build the ``RFM_FEATURES`` for every customer id with revenue."""
    payments = ledger.revenue_rows("customer_id").filter(
        "customer_id IS NOT NULL AND paid_invoices > 0"
    )
    return payments.groupBy("customer_id").agg(
        *aliased_columns(
            recency_days=f"datediff({literal(ledger.config.cutoff)}, max(invoice_date))",
            paid_invoices="sum(paid_invoices)",
            lifetime_paid_eur=money_sum("paid_eur"),
        )
    )


@dataclass(frozen=True)
class Segmentation:
    """Standardisation parameters for the log-transformed features, and the cluster centres in that space.

    Segments are numbered in ascending order of revenue. A scale of 0 marks a constant feature.
    """

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, features_df: DataFrame, num_segments: int = SEGMENTS
    ) -> "Segmentation":
        """Fit on the output of ``build_rfm_features``. Materialize it first, as it is read more than once."""
        scales = (
            f"if(min({expr}) < max({expr}), 1 / stddev_pop({expr}), 0)"
            for expr in _LOG_FEATURES
        )
        means = (f"coalesce(avg({expr}), 0)" for expr in _LOG_FEATURES)
        summary = features_df.agg(
            *aliased_columns(
                customers="count(*)",
                means=f"array({', '.join(means)})",
                scales=f"array({', '.join(scales)})",
            )
        ).first()
        single_segment = cls(summary.means, summary.scales, [[0.0] * len(RFM_FEATURES)])
        if summary.customers < 2:
            return single_segment
        feature_vector = array_to_vector(F.expr(single_segment._point)).alias(
            "features"
        )
        fitted = KMeans(k=num_segments, maxIter=100, tol=1e-2, seed=1).fit(
            features_df.select(feature_vector)
        )
        centres = sorted(
            (centre.tolist() for centre in fitted.clusterCenters()),
            key=lambda centre: centre[-1],
        )
        return cls(summary.means, summary.scales, centres)

    @classmethod
    def load(cls, store: Store) -> "Segmentation":
        """Load the most recently saved segmentation from a store."""
        return cls(*store.read(_TABLE).first())

    def save(self, store: Store) -> None:
        """Replace the store's segmentation with this one."""
        schema = (
            "means array<double>, scales array<double>, centres array<array<double>>"
        )
        store.publish(
            {
                _TABLE: create_literal_table(
                    store.spark, schema, [(self.means, self.scales, self.centres)]
                )
            }
        )

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Add a ``segment`` column with the index of the nearest cluster centre."""
        squared_distances = (
            " + ".join(
                f"pow(point[{axis}] - {value!r}D, 2)"
                for axis, value in enumerate(centre)
            )
            for centre in self.centres
        )
        return (
            features_df.selectExpr("*", f"{self._point} AS point")
            .selectExpr("*", f"array({', '.join(squared_distances)}) AS distances")
            .selectExpr(
                *features_df.columns,
                "int(array_position(distances, array_min(distances)) - 1) AS segment",
            )
        )

    @property
    def _point(self) -> str:
        scaled_features = (
            f"({expr} - {mean!r}D) * {scale!r}D"
            for expr, mean, scale in zip(_LOG_FEATURES, self.means, self.scales)
        )
        return f"array({', '.join(scaled_features)})"
