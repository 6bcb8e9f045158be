"""Revenue breakdowns by customer, market and invoice amount."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from billweave.config import TOTAL_LABEL
from billweave.functions.expressions import (
    column_mapping,
    sql_literal_list,
    literal,
    aliased_columns,
    over,
    record,
)
from billweave.functions.money import money_sum, safe_divide
from billweave.operators.ordered import running_totals
from billweave.operators.skew import salted_join
from billweave.plans.ledger import Ledger
from billweave.reports.customers import REPORTED_COUNTRY
from billweave.sources.scratch import materialize

PERCENTILES = (10, 25, 50, 75, 90, 99)


def revenue_by_market(
    ledger: Ledger, revenue_rows: DataFrame, by: Sequence[str], **measures: str
) -> DataFrame:
    """Aggregate paid rows by customer and the ``by`` columns, then join a single ``country`` per customer."""
    per_customer = (
        revenue_rows.filter("paid_invoices > 0")
        .groupBy("customer_id", *by)
        .agg(*aliased_columns(**measures))
    )
    countries = ledger.stg_customers.groupBy("customer_id").agg(
        *aliased_columns(country="min(country)")
    )
    return per_customer.join(countries, "customer_id", "left").withColumns(
        column_mapping(country=REPORTED_COUNTRY)
    )


def revenue_cube(ledger: Ledger) -> DataFrame:
    """Compute revenue and exact paying customer counts by quarter, country and plan, with all subtotals.

    Each customer has one country, so double counting can only occur across quarters and plans.
    Flagging one row per customer in each subtotal turns the distinct count into a sum, which avoids
    shuffling every row eight times.
    """
    revenue = ledger.revenue_rows("customer_id", "plan_name").selectExpr(
        "*", "trunc(invoice_date, 'quarter') AS quarter"
    )
    customer_revenue = revenue_by_market(
        ledger,
        revenue,
        ["quarter", "plan_name"],
        paid_eur=money_sum("paid_eur"),
        paid_invoices="sum(paid_invoices)",
    )

    def is_first_customer_row(*partition_cols: str) -> str:
        row_number = f"row_number() {over(['customer_id', *partition_cols], ['quarter', 'plan_name'])}"
        return f"customer_id IS NOT NULL AND {row_number} = 1"

    flagged = customer_revenue.select(
        "*",
        *aliased_columns(
            first_of_all=is_first_customer_row(),
            first_in_quarter=is_first_customer_row("quarter"),
            first_in_plan=is_first_customer_row("plan_name"),
        ),
    )
    payer_count = """
        CASE grouping(quarter) * 2 + grouping(plan_name)
            WHEN 0 THEN count(customer_id)
            WHEN 1 THEN count_if(first_in_quarter)
            WHEN 2 THEN count_if(first_in_plan)
            ELSE count_if(first_of_all)
        END"""
    cube = flagged.cube("quarter", "country", "plan_name").agg(
        *aliased_columns(
            revenue_eur=money_sum("paid_eur"),
            paid_invoices="sum(paid_invoices)",
            paying_customers=payer_count,
        )
    )
    labels = {
        "revenue_quarter": "lpad(year(quarter), 4, '0') || '-Q' || quarter(quarter)",
        "country": "country",
        "plan_name": "plan_name",
    }
    return cube.selectExpr(
        *(
            f"coalesce({label}, {literal(TOTAL_LABEL)}) AS {name}"
            for name, label in labels.items()
        ),
        "revenue_eur",
        "paid_invoices",
        "paying_customers",
    )


def revenue_concentration(ltv: DataFrame) -> DataFrame:
    """Aggregate lifetime revenue by customer percentile band, highest revenue first.

    Customers tied on revenue share a range of ranks, which is then split at band boundaries.
    """
    histogram = materialize(
        ltv.groupBy(*aliased_columns(eur="lifetime_paid_eur")).agg(
            *aliased_columns(size="count(*)")
        )
    )
    ranked = running_totals(histogram, (), ["-eur"], last_place="size").withColumn(
        "total", histogram.agg(*aliased_columns(total="sum(size)")).scalar()
    )

    def rank_to_band(rank: str) -> str:
        return f"(100 * ({rank}) + total - 1) DIV total"

    bands = f"sequence({rank_to_band('last_place - size + 1')}, {rank_to_band('last_place')})"
    customers_in_band = "least(last_place, band * total DIV 100) - greatest(last_place - size, (band - 1) * total DIV 100)"
    totals = (
        ranked.selectExpr("*", f"explode({bands}) AS band")
        .selectExpr(
            "int(band) AS percent_band", "eur", f"{customers_in_band} AS customers"
        )
        .filter("customers > 0")
        .groupBy("percent_band")
        .agg(
            *aliased_columns(
                customers="sum(customers)",
                revenue_eur=money_sum("eur * customers"),
                lowest_eur="min(eur)",
            )
        )
    )
    share = safe_divide(
        f"sum(revenue_eur) {over((), ['percent_band'])}", f"sum(revenue_eur) {over()}"
    )
    return totals.selectExpr("*", f"{share} AS cumulative_share")


def ltv_quantiles(
    ltv: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate lifetime revenue percentiles per country and overall, with at most 0.1% rank error."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    country_quantiles = (
        ltv.selectExpr(
            f"explode(array({REPORTED_COUNTRY}, {literal(TOTAL_LABEL)})) AS country",
            "lifetime_paid_eur",
        )
        .groupBy("country")
        .agg(
            *aliased_columns(
                customers="count(*)",
                amounts=f"percentile_approx(lifetime_paid_eur, array({fractions}), 1000)",
            )
        )
    )
    return country_quantiles.selectExpr(
        "*", "posexplode(amounts) AS (slot, ltv_eur)"
    ).selectExpr(
        "country",
        f"array({sql_literal_list(percentiles)})[slot] AS percentile",
        "customers",
        "ltv_eur",
    )


def amount_drift(ledger: Ledger) -> DataFrame:
    """Compute exact paid amount statistics and month-over-month drift for each month and plan.

    Drift is the Kolmogorov-Smirnov statistic. All metrics are derived from a single histogram, with
    each bin emitted twice: once for its own month and once as the next month's baseline.
    """
    keys = ["invoice_month", "plan_name"]
    histogram = materialize(
        ledger.revenue_rows("plan_name")
        .filter("paid_invoices > 0")
        .groupBy(*keys, "amount_eur")
        .agg(*aliased_columns(height="sum(paid_invoices)"))
    )
    current = record(invoice_month="invoice_month", now="height", before="0L")
    baseline = record(
        invoice_month="add_months(invoice_month, 1)", now="0L", before="height"
    )
    bins = histogram.selectExpr(
        "plan_name", "amount_eur", f"inline(array({current}, {baseline}))"
    )
    invoice_counts = (
        bins.groupBy(*keys)
        .agg(*aliased_columns(invoices="sum(now)", invoices_before="sum(before)"))
        .filter("invoices > 0")
    )
    cumulative = running_totals(
        bins, keys, ["amount_eur"], now_so_far="now", before_so_far="before"
    )
    cdf_diff = f"{safe_divide('now_so_far', 'invoices')} - {safe_divide('before_so_far', 'invoices_before')}"
    return (
        salted_join(cumulative, invoice_counts, keys)
        .groupBy(*keys, "invoices")
        .agg(
            *aliased_columns(
                mean_eur=safe_divide("sum(amount_eur * now)", "invoices"),
                median_eur="min(if(100 * now_so_far >= 50 * invoices, amount_eur, NULL))",
                p99_eur="min(if(100 * now_so_far >= 99 * invoices, amount_eur, NULL))",
                drift=f"max(abs({cdf_diff}))",
            )
        )
    )
