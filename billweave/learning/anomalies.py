"""Anomaly detection on invoice amount, timing and currency.

The model counts the frequency of each feature value, per subscription and globally. An invoice's
surprisal for a feature is the negative log probability of its value, estimated from the subscription's
other invoices and smoothed towards the global frequency when those are few. A customer who always pays
in kronor or a reseller with varying amounts therefore scores low, while a one-off scores high. Amounts
are also penalised by their distance from the subscription's other amounts, more heavily when above them.
"""

from pyspark.sql import DataFrame

from billweave.functions.expressions import (
    first_matching_label,
    aliased_columns,
    over,
    record,
)
from billweave.operators.reshape import repeat_rows
from billweave.operators.skew import salted_join
from billweave.plans.invoices import HAS_NO_DEFECT
from billweave.plans.ledger import Ledger
from billweave.sources.store import Store

# Each feature has at most a few hundred distinct values, which bounds the size of the frequency maps.
# Amounts are bucketed by their ratio to the price in steps of about 28%, and timing is the offset in
# days from the subscription's billing day of the month.
FEATURES = {
    "amount": "string(int(round(4 * ln(greatest(double(amount_eur), 0.01) / double(monthly_price)))))",
    "timing": (
        "if(invoice_date < start_date OR invoice_date > end_date, 'outside_term', "
        "string(pmod(least(day(invoice_date), 28) - least(day(start_date), 28), 28)))"
    ),
    "currency": "currency",
}

# Weight of the global prior, as a pseudocount of invoices per subscription.
PRIOR_INVOICES = 4

# Surprisal per bucket of distance from the typical amount. Proration can explain low amounts, but not high ones.
SURPRISAL_PER_BUCKET_ABOVE = 1.0
SURPRISAL_PER_BUCKET_BELOW = 0.25


def build_invoice_features(ledger: Ledger) -> DataFrame:
    """Return valid invoices with each feature value in a ``<feature>_key`` column."""
    subscription_terms = ledger.stg_subscriptions.groupBy("subscription_id").agg(
        *aliased_columns(
            monthly_price="max(monthly_price)",
            start_date="min(start_date)",
            end_date="if(every(end_date IS NOT NULL), max(end_date), NULL)",
            staged_rows="count(*)",
        )
    )
    valid_invoices = salted_join(
        ledger.typed_invoices, subscription_terms, ["subscription_id"]
    ).filter(HAS_NO_DEFECT)
    key_exprs = {
        f"{feature}_key": f"'{feature}:' || {expr}"
        for feature, expr in FEATURES.items()
    }
    return repeat_rows(valid_invoices, "staged_rows").select(
        "invoice_id",
        "subscription_id",
        "invoice_date",
        "amount_eur",
        "currency",
        *aliased_columns(**key_exprs),
    )


def fit_feature_frequencies(features_df: DataFrame, store: Store) -> None:
    """Publish each feature value's count per subscription and its global relative frequency."""
    key_columns = ", ".join(f"{feature}_key" for feature in FEATURES)
    subscription_counts = (
        features_df.selectExpr(
            "subscription_id", f"explode(array({key_columns})) AS key"
        )
        .groupBy("subscription_id", "key")
        .agg(*aliased_columns(seen="count(*)"))
        .groupBy("subscription_id")
        .agg(
            *aliased_columns(
                habits="map_from_entries(collect_list((key, seen)))",
                invoices=f"sum(seen) DIV {len(FEATURES)}",
                band_total=f"sum(if(startswith(key, 'amount:'), seen * {_amount_bucket('key')}, 0))",
            )
        )
    )
    written_counts = store.write("subscription_habits", subscription_counts)
    global_counts = (
        store.scan(written_counts)
        .selectExpr("explode(habits)")
        .groupBy("key")
        .agg(*aliased_columns(count="sum(value)"))
    )
    global_frequencies = global_counts.selectExpr(
        "key", f"count * {len(FEATURES)} / sum(count) {over()} AS share"
    )
    store.publish(
        {"subscription_habits": written_counts, "common_habits": global_frequencies}
    )


def score_invoices(
    features_df: DataFrame, store: Store, *, learned_from: bool = True
) -> DataFrame:
    """Return each invoice's surprisal per feature, their sum as ``anomaly_score``, and the ``main_reason``.

    Set ``learned_from`` when the stored frequencies include these invoices, to use leave-one-out scoring.
    """
    self_count = int(learned_from)
    global_stats = store.read("common_habits").agg(
        *aliased_columns(
            common=record(
                shares="map_from_entries(collect_list(struct(key, share)))",
                rarest="min(share)",
            )
        )
    )

    def build_surprisal_expr(feature: str) -> str:
        prior = f"{PRIOR_INVOICES} * coalesce(common.shares[{feature}_key], common.rarest / 2)"
        # Billing outside the subscription term stays anomalous no matter how often it recurs.
        observed_count = f"if({feature}_key = 'timing:outside_term', 0, coalesce(habits[{feature}_key] - {self_count}, 0))"
        surprisal = f"ln((coalesce(invoices - {self_count}, 0) + {PRIOR_INVOICES}) / ({observed_count} + {prior}))"
        return (
            f"{surprisal} + {_distance_surprisal(self_count)}"
            if feature == "amount"
            else surprisal
        )

    surprisal_columns = [f"{feature}_surprise" for feature in FEATURES]
    scored = (
        salted_join(
            features_df, store.read("subscription_habits"), ["subscription_id"], "left"
        )
        .withColumn("common", global_stats.scalar())
        .select(
            *(column for column in features_df.columns if not column.endswith("_key")),
            *aliased_columns(
                **dict(zip(surprisal_columns, map(build_surprisal_expr, FEATURES)))
            ),
        )
    )
    reason_conditions = {
        feature: f"{feature}_surprise = greatest({', '.join(surprisal_columns)})"
        for feature in FEATURES
    }
    return scored.select(
        "*",
        *aliased_columns(
            anomaly_score=" + ".join(surprisal_columns),
            main_reason=first_matching_label(reason_conditions),
        ),
    )


def _amount_bucket(amount_key: str) -> str:
    return f"int(substring_index({amount_key}, ':', -1))"


def _distance_surprisal(self_count: int) -> str:
    """Build the penalty for distance from the mean bucket of the subscription's other invoices and price (bucket 0)."""
    bucket = _amount_bucket("amount_key")
    deviation = f"({bucket} - coalesce((band_total - {self_count} * {bucket}) / (invoices - {self_count} + 1), 0))"
    return f"greatest({SURPRISAL_PER_BUCKET_ABOVE}D * {deviation}, -{SURPRISAL_PER_BUCKET_BELOW}D * {deviation})"
