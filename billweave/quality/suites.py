"""Data quality checks run on every build. Warnings flag source data issues; errors block publishing."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from billweave.config import (
    CUSTOMER_STATUSES,
    INVOICE_STATUSES,
    PLANS,
    REPORTING_CURRENCY,
    SUBSCRIPTION_STATES,
    SUBSCRIPTION_STATUSES,
    TOTAL_LABEL,
    BillingConfig,
)
from billweave.functions.expressions import column_mapping, literal, aliased_columns
from billweave.functions.text import matches
from billweave.operators.reshape import sum_by_key, create_literal_table, union_by_name
from billweave.plans.invoices import INVOICE_REJECT_REASONS, STAGED_INVOICE_COLUMNS
from billweave.plans.ledger import Ledger
from billweave.plans.subscriptions import (
    STAGED_SUBSCRIPTION_COLUMNS,
    SUBSCRIPTION_REQUIREMENTS,
)
from billweave.quality import audits, reconciliation
from billweave.quality.checks import (
    Sampler,
    Suite,
    accepted_values,
    count_failures,
    non_negative,
    not_null,
    positive,
    positive_text,
    relationship,
    satisfies,
    unique,
    unique_combination,
    valid_email,
)
from billweave.schemas import AMOUNT, PRICE, RAW_COLUMNS

WARN = "warn"
ERROR = "error"
COLUMN_SEVERITY = {"source": WARN, "staging": ERROR, "mart": ERROR}

SOURCE_SUITE: Suite = {
    "raw_customers": [
        *map(not_null, ["customer_id", "country", "created_at"]),
        unique("customer_id"),
        valid_email("email"),
    ],
    "raw_subscriptions": [
        *map(
            not_null, ["subscription_id", "customer_id", "monthly_price", "start_date"]
        ),
        unique("subscription_id"),
        relationship("customer_id", parent="raw_customers"),
        positive_text("monthly_price", PRICE),
        accepted_values("plan_name", PLANS),
        accepted_values("status", SUBSCRIPTION_STATUSES),
    ],
    "raw_invoices": [
        *map(not_null, ["invoice_id", "subscription_id", "invoice_date", "amount"]),
        unique("invoice_id"),
        relationship("subscription_id", parent="raw_subscriptions"),
        positive_text("amount", AMOUNT),
        accepted_values("currency", [REPORTING_CURRENCY]),
        accepted_values("status", INVOICE_STATUSES),
    ],
}

MART_SUITE: Suite = {
    "rej_subscriptions": [
        *map(not_null, ["subscription_id", "reject_reason"]),
        accepted_values("reject_reason", SUBSCRIPTION_REQUIREMENTS),
    ],
    "rej_invoices": [
        *map(not_null, ["invoice_id", "reject_reason"]),
        accepted_values("reject_reason", INVOICE_REJECT_REASONS),
    ],
    "int_paid_invoices": [not_null("invoice_id"), unique("invoice_id")],
    "int_month_spine": [not_null("month_start"), unique("month_start")],
    "fct_mrr_monthly_by_plan": [
        *map(
            not_null,
            [
                "revenue_month",
                "plan_name",
                "mrr_eur",
                "paid_invoices",
                "paying_subscriptions",
            ],
        ),
        accepted_values("plan_name", PLANS),
        non_negative("mrr_eur"),
    ],
    "dim_customer_ltv": [
        *map(
            not_null,
            [
                "customer_id",
                "subscriptions_count",
                "active_subscriptions",
                "current_status",
            ],
        ),
        *map(not_null, ["lifetime_paid_eur", "paid_invoices", "has_excluded_records"]),
        unique("customer_id"),
        accepted_values("current_status", CUSTOMER_STATUSES),
        non_negative("lifetime_paid_eur"),
    ],
    "fct_churn_monthly": [
        *map(not_null, ["churn_month", "churned_subscriptions", "churned_mrr_eur"]),
        unique("churn_month"),
        *map(non_negative, ["churned_subscriptions", "churned_mrr_eur"]),
    ],
}


def staging_suite(config: BillingConfig) -> Suite:
    """Build the staging check suite. Any currency with a configured exchange rate is accepted."""
    return {
        "stg_customers": [
            *map(not_null, ["customer_id", "customer_name"]),
            unique("customer_id"),
            valid_email("email"),
            satisfies("country", matches("country", r"\A[A-Z]{2}\z"), "two_capitals"),
        ],
        "stg_subscriptions": [
            *(
                not_null(column)
                for column in STAGED_SUBSCRIPTION_COLUMNS
                if not column.startswith("end_date")
            ),
            unique("subscription_id"),
            positive("monthly_price"),
            accepted_values("plan_name", PLANS),
            accepted_values("status", SUBSCRIPTION_STATUSES),
            accepted_values("subscription_state", SUBSCRIPTION_STATES),
        ],
        "stg_invoices": [
            *map(not_null, STAGED_INVOICE_COLUMNS),
            unique("invoice_id"),
            relationship("subscription_id", parent="stg_subscriptions"),
            positive("amount"),
            accepted_values("currency", config.eur_rates),
            accepted_values("status", INVOICE_STATUSES),
            unique_combination("subscription_id", "invoice_month"),
        ],
    }


@dataclass(frozen=True)
class BusinessRule:
    """A cross-column or cross-table rule. It depends on the tables in ``reads`` and can run once ``layer`` is built."""

    name: str
    severity: str
    layer: str
    violations: Callable[[Ledger], DataFrame]
    reads: tuple[str, ...] = tuple(RAW_COLUMNS)


def _invariant_rule(
    name: str, layer: str, violations: Callable[[Ledger], DataFrame], input_tables: str
) -> BusinessRule:
    return BusinessRule(name, ERROR, layer, violations, tuple(input_tables.split()))


def _reconciliation_rule(
    name: str, reconcile: Callable[[Ledger], DataFrame], input_tables: str
) -> BusinessRule:
    return _invariant_rule(
        name,
        "mart",
        lambda ledger: reconcile(ledger).filter("NOT balanced"),
        input_tables,
    )


_MRR_TABLE = "fct_mrr_monthly_by_plan"

BUSINESS_RULES = (
    BusinessRule(
        "created_after_first_subscription",
        WARN,
        "source",
        audits.created_after_first_subscription,
    ),
    BusinessRule("created_after_cutoff", WARN, "source", audits.created_after_cutoff),
    BusinessRule("dates_after_cutoff", WARN, "source", audits.dates_after_cutoff),
    BusinessRule("end_before_start", WARN, "source", audits.end_before_start),
    BusinessRule(
        "raw_invoice_after_end", WARN, "source", audits.raw_invoices_after_end
    ),
    BusinessRule("empty_sources", ERROR, "source", audits.empty_sources),
    _invariant_rule(
        "invoice_disposition",
        "staging",
        reconciliation.invoice_disposition,
        "stg_invoices rej_invoices",
    ),
    _invariant_rule(
        "subscription_disposition",
        "staging",
        reconciliation.subscription_disposition,
        "stg_subscriptions rej_subscriptions",
    ),
    _invariant_rule(
        "invoice_after_trusted_end",
        "staging",
        audits.invoices_after_trusted_end,
        "stg_invoices stg_subscriptions",
    ),
    _reconciliation_rule(
        "reconcile_paid_revenue",
        reconciliation.paid_revenue,
        f"base_invoices {_MRR_TABLE}",
    ),
    _reconciliation_rule(
        "reconcile_ltv_to_mrr",
        reconciliation.ltv_to_mrr,
        f"stg_customers dim_customer_ltv {_MRR_TABLE}",
    ),
    _reconciliation_rule("reconcile_churn", reconciliation.churn, "fct_churn_monthly"),
    _invariant_rule(
        "ltv_coverage",
        "mart",
        reconciliation.ltv_coverage,
        "stg_customers dim_customer_ltv",
    ),
    _invariant_rule(
        "spine_coverage",
        "mart",
        reconciliation.spine_coverage,
        f"int_month_spine fct_churn_monthly {_MRR_TABLE}",
    ),
)


def run_column_checks(
    ledger: Ledger,
    layer: str,
    suite: Suite | None = None,
    sample: Sampler | None = None,
) -> DataFrame:
    """Count failures for a layer's column checks (all by default). ``status`` is "pass" or the layer's severity."""
    failure_counts_df = count_failures(
        ledger, suite or _layer_suite(ledger.config, layer), sample
    )
    return failure_counts_df.withColumns(
        column_mapping(status=_status_expr(literal(COLUMN_SEVERITY[layer])))
    )


def run_business_rules(
    ledger: Ledger, rules: Sequence[BusinessRule] = BUSINESS_RULES
) -> DataFrame:
    """Return one row per rule with its severity, failure count and status."""

    def get_failures(rule: BusinessRule) -> DataFrame:
        violations_df = rule.violations(ledger)
        count_expr = "occurrences" if "occurrences" in violations_df.columns else "1L"
        return violations_df.select(
            *aliased_columns(
                check_name=literal(rule.name),
                severity=literal(rule.severity),
                failures=count_expr,
            )
        )

    failures_df = union_by_name(map(get_failures, rules))
    schema = "check_name string, severity string, failures bigint"
    all_rules_df = create_literal_table(
        failures_df.sparkSession,
        schema,
        [(rule.name, rule.severity, 0) for rule in rules],
    )
    return sum_by_key(
        ["check_name", "severity"], all_rules_df, failures_df
    ).withColumns(column_mapping(status=_status_expr("severity")))


def run_layer_checks(
    ledger: Ledger,
    layer: str,
    reading: Collection[str] | None = None,
    sample: Sampler | None = None,
) -> DataFrame | None:
    """Run a layer's column checks and business rules without failing fast, returning one row per check.

    If ``reading`` is given, run only the checks that depend on those tables, and return None if no column check does.
    ``sample`` is passed to ``count_failures``.
    """

    def is_selected(*tables: str) -> bool:
        return reading is None or any(table in reading for table in tables)

    suite = {
        name: selected_checks
        for name, checks in _layer_suite(ledger.config, layer).items()
        if (
            selected_checks := [
                check
                for check in checks
                if is_selected(name, getattr(check, "parent", name))
            ]
        )
    }
    if not suite:
        return None
    column_results_df = run_column_checks(ledger, layer, suite, sample).selectExpr(
        f"'{layer}_checks' AS suite",
        "concat_ws('.', relation_name, column_name, rule_name) AS check_name",
        f"{literal(COLUMN_SEVERITY[layer])} AS severity",
        "rows_checked",
        "failures",
        "status",
    )
    rules = [
        rule
        for rule in BUSINESS_RULES
        if rule.layer == layer and is_selected(*rule.reads)
    ]
    if not rules:
        return column_results_df
    return union_by_name(
        [
            column_results_df,
            run_business_rules(ledger, rules).selectExpr(
                "'business_rule_checks' AS suite", "*"
            ),
        ]
    )


def summarize_check_results(results_df: DataFrame) -> DataFrame:
    """Count passed, warned and failed checks per suite and overall. ``ok`` is true if none failed."""
    return (
        results_df.selectExpr(
            f"explode(array(suite, {literal(TOTAL_LABEL)})) AS suite",
            "status",
            "failures",
        )
        .groupBy("suite")
        .agg(
            *aliased_columns(
                checks="count(*)",
                passed="count_if(status = 'pass')",
                warned=f"count_if(status = {literal(WARN)})",
                failed=f"count_if(status = {literal(ERROR)})",
                violations="sum(failures)",
                ok=f"every(status <> {literal(ERROR)})",
            )
        )
    )


def _layer_suite(config: BillingConfig, layer: str) -> Suite:
    return {
        "source": SOURCE_SUITE,
        "staging": staging_suite(config),
        "mart": MART_SUITE,
    }[layer]


def _status_expr(severity: str) -> str:
    return f"if(failures = 0, 'pass', {severity})"
