"""Data quality checks must pass on valid data and fail on deliberately corrupted data."""

from collections import Counter
from datetime import date

import pytest
from pyspark.errors import PySparkException

from billweave.functions.expressions import column_mapping
from billweave.operators.reshape import create_literal_table
from billweave.plans.ledger import MARTS
from billweave.quality import checks, profiling, queries, reconciliation, suites
from billweave.schemas import AMOUNT, RAW_COLUMNS
from tests.rows import customer, invoice, create_ledger, read_rows, subscription, texts


@pytest.fixture(scope="module")
def sound(spark):
    ledger = create_ledger(
        spark,
        customers=[customer()],
        subscriptions=[
            subscription(),
            subscription("S2", status="cancelled", end_date="2026-06-15"),
        ],
        invoices=[
            invoice(),
            invoice("I2", subscription_id="S2"),
            invoice("I3", invoice_date="2026-08-01"),
        ],
    )
    return ledger.summed_once().computing_once(
        "matched_invoices", "stg_customers", *MARTS
    )


def test_failure_counts_match_violation_rows(spark):
    df = create_literal_table(
        spark,
        "id string, kind string, size int, text string",
        [
            ("a", "x", 1, "0.004"),
            ("a", "X", 0, " 0.00 "),
            ("a", "X", -1, "-3"),
            ("aX", "", None, " "),
            (None, None, 2, None),
            (None, None, 2, "5"),
        ],
    )
    expected = {
        checks.not_null("id"): 2,
        checks.unique("id"): 1,
        checks.unique_combination("id", "kind"): 2,
        checks.accepted_values("kind", ["x"]): 2,
        checks.positive("size"): 2,
        checks.non_negative("size"): 1,
        checks.positive_text("text", AMOUNT): 2,
        checks.valid_email("kind"): 4,
        checks.satisfies("size", "size < 2"): 2,
    }
    assert {check: check.violations(df).count() for check in expected} == expected

    parent_df = create_literal_table(
        spark, "id string", [["aX"], ["aX"], ["unused"], [None]]
    )
    foreign_key_check = checks.relationship("id", parent="parents")
    assert texts(foreign_key_check.violations(df, parent_df), "id") == [("a",)] * 3

    expected[foreign_key_check] = 3
    counts_df = checks.count_failures(
        {"rows": df, "parents": parent_df}, {"rows": list(expected)}
    )
    assert texts(counts_df) == sorted(
        ("rows", c.column_name, c.rule, 6, failures) for c, failures in expected.items()
    )


def test_source_checks_raise_on_malformed_amount(spark):
    with pytest.raises(PySparkException, match="Malformed amount"):
        suites.run_column_checks(
            create_ledger(spark, invoices=[invoice(amount="1O")]), "source"
        ).collect()


def test_all_checks_pass_on_valid_data(sound):
    reports = [
        suites.run_layer_checks(sound, layer) for layer in suites.COLUMN_SEVERITY
    ]
    assert Counter(row.status for report in reports for row in report.collect()) == {
        "pass": 101
    }


@pytest.mark.parametrize(
    ("rule", "relation", "damage", "failures"),
    [
        ("empty_sources", "raw_invoices", lambda df: df.limit(0), 1),
        (
            "invoice_disposition",
            "stg_invoices",
            lambda df: df.filter("invoice_id = 'I1'"),
            2,
        ),
        ("subscription_disposition", "stg_subscriptions", lambda df: df.union(df), 2),
        (
            "invoice_after_trusted_end",
            "stg_subscriptions",
            {"end_date": "DATE'2026-07-31'"},
            1,
        ),
        (
            "reconcile_paid_revenue",
            "fct_mrr_monthly_by_plan",
            {"mrr_eur": "least(mrr_eur, 57.99)"},
            1,
        ),
        (
            "reconcile_ltv_to_mrr",
            "dim_customer_ltv",
            {"lifetime_paid_eur": "lifetime_paid_eur + 0.01"},
            1,
        ),
        ("reconcile_churn", "fct_churn_monthly", {"churned_subscriptions": "0L"}, 1),
        (
            "reconcile_churn",
            "fct_churn_monthly",
            {"churned_mrr_eur": "churned_mrr_eur * 2"},
            1,
        ),
        ("ltv_coverage", "dim_customer_ltv", {"customer_id": "string(NULL)"}, 2),
        ("spine_coverage", "fct_mrr_monthly_by_plan", {"plan_name": "'scale'"}, 6),
    ],
)
def test_error_level_rules_detect_corrupted_data(
    sound, rule, relation, damage, failures
):
    df = sound[relation]
    corrupted = sound.using(
        {
            relation: (
                damage(df)
                if callable(damage)
                else df.withColumns(column_mapping(**damage))
            )
        }
    )
    result_df = suites.run_business_rules(
        corrupted, [r for r in suites.BUSINESS_RULES if r.name == rule]
    )
    assert texts(result_df) == [(rule, "error", failures, "error")]


def test_spine_coverage_reports_keys_missing_from_stale_mart(sound):
    stale_df = sound.at(date(2026, 6, 30)).fct_mrr_monthly_by_plan
    findings_df = reconciliation.spine_coverage(
        sound.using({"fct_mrr_monthly_by_plan": stale_df})
    )
    assert texts(findings_df) == [("mrr_missing", "2026-07-01 starter", 1)]


def test_profile_is_exact_except_for_distinct_estimate(spark, data_root):
    source_dir = data_root / "sf0.01"
    profiles = queries.approx_source_profile(spark, str(source_dir)).collect()
    assert len(profiles) == 18
    tables = {name: read_rows(source_dir, name) for name in RAW_COLUMNS}
    for profile in profiles:
        values = [row[profile.column_name] for row in tables[profile.source_table]]
        non_null_values = [value for value in values if value is not None]
        assert (profile.row_count, profile.null_count) == (
            len(values),
            len(values) - len(non_null_values),
        )
        assert profile.blank_count == sum(
            not value.strip(" ") for value in non_null_values
        )
        assert profile.padded_count == sum(
            value.strip(" ") not in ("", value) for value in non_null_values
        )
        assert profile.max_bytes == max(
            len(value.encode()) for value in non_null_values
        )
        assert profile.distinct_estimate == pytest.approx(
            len(set(non_null_values)), rel=0.03
        )


def test_find_hot_keys_excludes_frequent_keys_below_threshold(spark):
    key_sql = "CASE WHEN id < 1000 THEN '' WHEN id < 1499 THEN 'frequent' WHEN id < 100000 THEN string(id) END AS key"
    ((value, estimate),) = profiling.find_hot_keys(
        spark.range(200_000).selectExpr(key_sql), "key"
    ).collect()
    assert (value, estimate) == ("", pytest.approx(1000, abs=100))


def test_approx_hot_keys_match_exact_counts_within_tolerance(spark, awkward_dir):
    estimates = {
        row[:3]: row.estimated_rows
        for row in queries.approx_hot_keys(spark, awkward_dir).collect()
    }
    for table, column in queries.WATCHED_KEYS.items():
        counts = Counter(
            row[column]
            for row in read_rows(awkward_dir, table)
            if row[column] is not None
        )
        for value, count in counts.items():
            if (table, column, value) in estimates:
                assert count >= 0.005 * counts.total()
                assert estimates[table, column, value] == pytest.approx(
                    count, abs=0.005 * counts.total()
                )
            else:
                assert count < 0.01 * counts.total()
