"""Tests that each query with a plain SQL equivalent matches the result of running that SQL in DuckDB."""

import pytest

from billweave import catalog, plain_sql
from tests.awkward import write_edge_case_tables
from tests.compare import assert_matches_sql

QUERIES = catalog.jobs()
QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.find_sql_files()]

# The marts, warehouse build and row-level joins, whose plans change most when broadcast joins are disabled.
QUERIES_WITH_JOINS = (
    "base_invoices",
    "int_paid_invoices",
    "fct_mrr_monthly_by_plan",
    "fct_churn_monthly",
    "dim_customer_ltv",
    "build_warehouse",
    "audit_raw_invoice_after_end",
    "orphan_references",
    "merge_invoice_changes",
)

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.exhaustive
@pytest.mark.parametrize("size", [0, 0.03])
@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_and_small_tables(spark, tmp_path, name, size):
    folder = write_edge_case_tables(tmp_path, seed=3, size=size)
    result_df = QUERIES[name](spark, folder)
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result_df, plain_sql.build_statement(name), folder)
    else:
        result_df.collect()
