"""Clean raw subscriptions and classify them as valid or quarantined."""

from datetime import date

from pyspark.sql import DataFrame

from billweave.config import PLANS, SUBSCRIPTION_STATUSES
from billweave.functions.expressions import (
    column_mapping,
    first_failed_label,
    literal,
    aliased_columns,
    is_in,
)
from billweave.functions.text import lowered, trimmed
from billweave.operators.cleaning import (
    cast_lenient,
    cast_strict,
    dedup_exact,
    normalize_text,
)
from billweave.operators.skew import adaptive_skew_join
from billweave.schemas import RAW_TYPES, SUBSCRIPTION_COLUMNS

# Maps each reject reason to the condition a valid subscription must meet, in order of precedence.
# An unknown customer or an invalid end date is tolerated, because the subscription was still billed.
SUBSCRIPTION_REQUIREMENTS = {
    "unknown_plan": is_in("plan_name", PLANS),
    "non_positive_price": "monthly_price > 0",
    "missing_start_date": "start_date IS NOT NULL",
    "unknown_status": is_in("status", SUBSCRIPTION_STATUSES),
}

STAGED_SUBSCRIPTION_COLUMNS = (
    "subscription_id",
    "customer_id",
    "plan_name",
    "monthly_price",
    "start_date",
    "end_date",
    "end_date_raw",
    "status",
    "subscription_state",
)

VALID_END_DATE = "if(start_date <= end_date_raw, end_date_raw, NULL)"


def classify_subscriptions(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, cast and normalize raw subscriptions, setting ``reject_reason`` on invalid rows.

    Only exact duplicates are removed. Rows that share an id but differ, even just in whitespace, are
    kept so the quality checks can report them.
    """
    return _classify(dedup_exact(raw_df, SUBSCRIPTION_COLUMNS), strict=True)


def stage_subscriptions(classified_df: DataFrame, cutoff: date) -> DataFrame:
    """Return valid subscriptions with their validated end date and their state at the cutoff."""
    valid_df = clean_end_date(classified_df.filter("reject_reason IS NULL"))
    return subscription_state(valid_df, cutoff).selectExpr(*STAGED_SUBSCRIPTION_COLUMNS)


def filter_valid_subscriptions(raw_df: DataFrame, *, strict: bool = True) -> DataFrame:
    """Return valid rows with their validated end date, preserving duplicates and extra columns.

    If ``strict`` is false, malformed values are cast to null.
    """
    return clean_end_date(
        _classify(raw_df, strict=strict).filter("reject_reason IS NULL")
    ).drop("reject_reason")


def stage_subscription_snapshots(snapshots_df: DataFrame) -> DataFrame:
    """Return the valid subscriptions for each ``snapshot_date``, casting malformed values to null."""
    return filter_valid_subscriptions(
        dedup_exact(snapshots_df, (*SUBSCRIPTION_COLUMNS, "snapshot_date")),
        strict=False,
    )


def clean_end_date(subscriptions_df: DataFrame) -> DataFrame:
    """Add ``end_date``: the raw end date, or null if it precedes the start date."""
    return subscriptions_df.withColumns(column_mapping(end_date=VALID_END_DATE))


def subscription_state(subscriptions_df: DataFrame, cutoff: date) -> DataFrame:
    """Add ``subscription_state``, the state at the cutoff."""
    return subscriptions_df.withColumns(
        column_mapping(subscription_state=state_at(cutoff))
    )


def state_at(cutoff: date) -> str:
    """Return SQL for the state at the cutoff: the status, unless the start or cancellation is still pending."""
    cutoff_sql = literal(cutoff)
    cancelled_state_sql = f"if(start_date <= {cutoff_sql} AND {cutoff_sql} < end_date, 'pending_cancellation', status)"
    return f"if(status = 'cancelled', {cancelled_state_sql}, if({cutoff_sql} < start_date, 'pending', status))"


def churn_date(cutoff: date) -> str:
    """Return SQL for a staged subscription's churn date, which is null if it had not churned by the cutoff."""
    return f"if(status = 'cancelled' AND end_date <= {literal(cutoff)}, end_date, NULL)"


def count_rows_per_id(classified_df: DataFrame) -> DataFrame:
    """Count ``usable_rows`` and ``rejected_rows`` per non-null id. In a clean export they sum to 1."""
    return (
        classified_df.filter("subscription_id IS NOT NULL")
        .groupBy("subscription_id")
        .agg(
            *aliased_columns(
                usable_rows="count_if(reject_reason IS NULL)",
                rejected_rows="count(reject_reason)",
            )
        )
    )


def find_conflicting_ids(subscriptions_df: DataFrame) -> DataFrame:
    """Return duplicate subscription ids with their row count as ``id_rows``."""
    return (
        subscriptions_df.groupBy("subscription_id")
        .agg(*aliased_columns(id_rows="count(*)"))
        .filter("id_rows > 1")
    )


def filter_unique_ids(subscriptions_df: DataFrame) -> DataFrame:
    """Keep rows whose subscription id is non-null and unique."""
    non_null_df = subscriptions_df.filter("subscription_id IS NOT NULL")
    return adaptive_skew_join(
        non_null_df, find_conflicting_ids(non_null_df), ["subscription_id"], "left_anti"
    )


def _classify(raw_df: DataFrame, *, strict: bool) -> DataFrame:
    typed_df = (cast_strict if strict else cast_lenient)(
        raw_df, RAW_TYPES["raw_subscriptions"]
    )
    cleaned_df = normalize_text(
        typed_df,
        subscription_id=trimmed,
        customer_id=trimmed,
        plan_name=lowered,
        status=lowered,
    )
    return cleaned_df.withColumnRenamed("end_date", "end_date_raw").withColumns(
        column_mapping(reject_reason=first_failed_label(SUBSCRIPTION_REQUIREMENTS))
    )
