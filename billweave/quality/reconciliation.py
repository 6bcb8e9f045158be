"""Reconcile row counts and monetary totals between the raw tables and the marts.

The source side of each comparison is taken from the raw tables, independently of staging.
"""

from pyspark.sql import DataFrame

from billweave.config import PLANS
from billweave.functions.expressions import literal, aliased_columns, is_in
from billweave.functions.money import convert_to_eur, money_sum
from billweave.functions.text import lowered, parse_or_fail, trimmed, uppered
from billweave.operators.cleaning import cast_strict, dedup_exact, normalize_text
from billweave.operators.reshape import grand_totals, union_by_name
from billweave.plans.invoices import classify_totals, parse_invoices
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import month_plan_grid
from billweave.schemas import INVOICE_COLUMNS, RAW_TYPES, SUBSCRIPTION_COLUMNS


def invoice_disposition(ledger: Ledger) -> DataFrame:
    """Return invoice ids whose staged or quarantined row counts do not reconcile with the source."""
    return reconcile_disposition(
        "invoice_id", ledger.raw_invoices, ledger.placed_invoices
    )


def subscription_disposition(ledger: Ledger) -> DataFrame:
    """Return subscription ids that do not reconcile with the source, counting exact source duplicates once."""
    source_df = dedup_exact(ledger.raw_subscriptions, SUBSCRIPTION_COLUMNS)
    return reconcile_disposition(
        "subscription_id",
        source_df,
        union_by_name([ledger.stg_subscriptions, ledger.rej_subscriptions]),
    )


def reconcile_disposition(
    key: str, source_df: DataFrame, target_df: DataFrame
) -> DataFrame:
    """Return ids that are ``missing`` from, ``extra`` in, or present in ``both`` staging and quarantine.

    ``target_df`` contains staged and quarantined rows, distinguished by ``reject_reason``. Counting rows
    per id and location detects all three problems without set differences or a join.
    """
    combined_df = union_by_name(
        [
            source_df.selectExpr(f"{trimmed(key)} AS record_id", "1 AS in_export"),
            target_df.select(
                *aliased_columns(
                    record_id=key,
                    in_staging="nvl2(reject_reason, NULL, 1)",
                    in_quarantine="reject_reason",
                )
            ),
        ]
    )
    count_diff_sql = "count(in_export) - count(in_staging) - count(in_quarantine)"
    discrepancies_df = combined_df.groupBy("record_id").agg(
        *aliased_columns(
            missing=count_diff_sql,
            extra=f"-({count_diff_sql})",
            both="if(record_id IS NULL, 0, count(in_staging) * count(in_quarantine))",
        )
    )
    return (
        discrepancies_df.filter("missing <> 0 OR `both` > 0")
        .unpivot("record_id", ["missing", "extra", "both"], "problem", "occurrences")
        .filter("occurrences > 0")
        .selectExpr("problem", "record_id", "occurrences")
    )


def paid_revenue(ledger: Ledger) -> DataFrame:
    """Return one row, ``balanced`` if paid source revenue equals mart plus quarantined plus post-cutoff revenue.

    Materialized invoices are checked as stored. If there are none, one pass over the raw invoices computes
    both the source and excluded totals per subscription, so only the mart needs a separate scan.
    """
    rates = ledger.config.eur_rates
    is_after_cutoff = f"invoice_date > {literal(ledger.config.cutoff)}"
    amount_eur_sql = convert_to_eur(
        parse_or_fail("amount", RAW_TYPES["raw_invoices"]["amount"]),
        uppered("currency"),
        rates,
    )
    source_df = ledger.raw_invoices.select(
        *INVOICE_COLUMNS,
        *aliased_columns(
            source_eur=f"if({lowered('status')} = 'paid', {amount_eur_sql}, NULL)"
        ),
    )
    excluded_amount_columns = aliased_columns(
        quarantined_eur="if(reject_reason IS NOT NULL, amount_eur, 0)",
        after_cutoff_eur="if(reject_reason IS NULL AND is_late, amount_eur, 0)",
    )
    if ledger.stores_any("typed_invoices", "matched_invoices", "base_invoices"):
        paid_df = ledger.base_invoices.filter("status = 'paid'").select(
            "*", *aliased_columns(is_late=is_after_cutoff)
        )
        amounts_df = union_by_name(
            [source_df.select("source_eur"), paid_df.select(*excluded_amount_columns)]
        )
    else:
        grouped_invoices = parse_invoices(source_df, rates).groupBy(
            "subscription_id", "defect", *aliased_columns(is_late=is_after_cutoff)
        )
        sum_columns = aliased_columns(
            source_eur=money_sum("source_eur"),
            amount_eur=money_sum("amount_eur", "status = 'paid'"),
        )
        classified_df = classify_totals(
            grouped_invoices.agg(*sum_columns), ledger.subscription_ids
        )
        amounts_df = classified_df.select(
            *aliased_columns(source_eur="if(match_no = 1, source_eur, 0)"),
            *excluded_amount_columns,
        )
    component_columns = ("mart_eur", "quarantined_eur", "after_cutoff_eur")
    totals_df = grand_totals(
        amounts_df, ledger.fct_mrr_monthly_by_plan.selectExpr("mrr_eur AS mart_eur")
    )
    return totals_df.selectExpr(
        "source_eur",
        *component_columns,
        f"source_eur = {' + '.join(component_columns)} AS balanced",
    )


def ltv_to_mrr(ledger: Ledger) -> DataFrame:
    """Return one row, ``balanced`` if customer lifetime revenue plus unattributed revenue equals billed revenue."""
    paid_df = ledger.owner_totals.selectExpr(
        "customer_id", "lifetime_paid_eur AS paid_eur"
    )
    known_customers_df = ledger.stg_customers.selectExpr(
        "customer_id", "customer_id AS known_id"
    )
    unattributed_df = (
        union_by_name([paid_df, known_customers_df])
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                unattributed_eur=money_sum("paid_eur"), records="count(known_id)"
            )
        )
        .filter("records = 0")
    )
    return grand_totals(
        ledger.dim_customer_ltv.selectExpr("lifetime_paid_eur AS ltv_eur"),
        unattributed_df.select("unattributed_eur"),
        ledger.fct_mrr_monthly_by_plan.select("mrr_eur"),
    ).selectExpr("*", "ltv_eur + unattributed_eur = mrr_eur AS balanced")


def churn(ledger: Ledger) -> DataFrame:
    """Return one row, ``balanced`` if the churn mart's count and lost MRR match the raw cancellations."""
    deduped_df = dedup_exact(ledger.raw_subscriptions, SUBSCRIPTION_COLUMNS)
    cancellations_df = (
        normalize_text(
            cast_strict(deduped_df, RAW_TYPES["raw_subscriptions"]),
            status=lowered,
            plan_name=lowered,
        )
        .filter(
            f"status = 'cancelled' AND start_date <= end_date AND end_date <= {literal(ledger.config.cutoff)}"
        )
        .filter(f"monthly_price > 0 AND {is_in('plan_name', PLANS)}")
    )
    return grand_totals(
        cancellations_df.selectExpr("1L AS source_n", "monthly_price AS source_lost"),
        ledger.fct_churn_monthly.selectExpr(
            "churned_subscriptions AS mart_n", "churned_mrr_eur AS mart_lost"
        ),
    ).selectExpr(
        "source_n",
        "mart_n",
        "source_lost",
        "mart_lost",
        "source_n = mart_n AND source_lost = mart_lost AS balanced",
    )


def ltv_coverage(ledger: Ledger) -> DataFrame:
    """Return customer ids with fewer (``missing``) or more (``extra``) rows in the LTV mart than in staging."""
    return key_differences(
        "customer_id", expected=ledger.stg_customers, actual=ledger.dim_customer_ltv
    )


def spine_coverage(ledger: Ledger) -> DataFrame:
    """Return missing or extra months in the churn mart and month-plan pairs in the MRR mart."""
    spine_df = ledger.int_month_spine
    grid_df = month_plan_grid(spine_df, ledger.stg_subscriptions)
    expected = union_by_name(
        [
            grid_df.selectExpr(
                "'mrr' AS mart", "month_start || ' ' || plan_name AS mart_key"
            ),
            spine_df.selectExpr("'churn' AS mart", "string(month_start) AS mart_key"),
        ]
    )
    actual = union_by_name(
        [
            ledger.fct_mrr_monthly_by_plan.selectExpr(
                "'mrr' AS mart", "revenue_month || ' ' || plan_name AS mart_key"
            ),
            ledger.fct_churn_monthly.selectExpr(
                "'churn' AS mart", "string(churn_month) AS mart_key"
            ),
        ]
    )
    differences_df = key_differences(
        "mart", "mart_key", expected=expected, actual=actual
    )
    return differences_df.selectExpr(
        "mart || '_' || problem AS problem", "mart_key", "occurrences"
    )


def key_differences(*keys: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Return keys ``missing`` from or ``extra`` in ``actual``, counting duplicates and treating nulls as equal."""
    signed_df = union_by_name(
        [
            expected.selectExpr(*keys, "-1 AS sign"),
            actual.selectExpr(*keys, "1 AS sign"),
        ]
    )
    mismatched_df = (
        signed_df.groupBy(*keys)
        .agg(*aliased_columns(surplus="sum(sign)"))
        .filter("surplus <> 0")
    )
    return mismatched_df.selectExpr(
        "if(surplus < 0, 'missing', 'extra') AS problem",
        *keys,
        "abs(surplus) AS occurrences",
    )
