"""Identity resolution for customer records that belong to the same payer."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from billweave.functions.expressions import aliased_columns
from billweave.functions.money import money_sum
from billweave.operators.graphs import connected_components
from billweave.operators.reshape import union_by_name
from billweave.operators.skew import salted_join
from billweave.plans.ledger import Ledger
from billweave.sources.scratch import materialize


def build_identity_edges(customers: DataFrame) -> DataFrame:
    """Build edges between customer IDs that match on email, or on name and country, ignoring ASCII case.

    Each ID is linked only to the smallest ID with the same match key, so the edge count grows
    linearly rather than quadratically with the number of records sharing a key.
    """
    email_key = "'email:' || email"
    name_country_key = (
        "length(customer_name) || ':' || nullif(customer_name, '') || country"
    )
    match_keys = (
        f"translate({key}, '{ascii_uppercase}', '{ascii_lowercase}')"
        for key in (email_key, name_country_key)
    )
    customer_keys = customers.selectExpr(
        "customer_id", f"explode(array({', '.join(match_keys)})) AS detail"
    ).dropna()
    shared_keys = (
        customer_keys.groupBy("detail")
        .agg(*aliased_columns(other="min(customer_id)", records="count(*)"))
        .filter("records > 1")
    )
    return salted_join(customer_keys, shared_keys, ["detail"]).selectExpr(
        "customer_id AS node", "other"
    )


def resolve_customer_identities(ledger: Ledger) -> DataFrame:
    """Return each customer ID with the smallest ID, size and paid revenue of its connected component."""
    customers_with_id = ledger.stg_customers.filter("customer_id IS NOT NULL")
    customers = materialize(
        customers_with_id.select("customer_id", "customer_name", "email", "country")
    )
    components = connected_components(build_identity_edges(customers)).toDF(
        "customer_id", "root"
    )
    revenue = ledger.owner_totals.selectExpr(
        "customer_id", "lifetime_paid_eur AS paid_eur"
    )
    members = materialize(
        union_by_name(
            [customers.selectExpr("customer_id", "true AS on_record"), revenue]
        )
        .groupBy("customer_id")
        .agg(
            *aliased_columns(
                on_record="bool_or(on_record)", paid_eur=money_sum("paid_eur")
            )
        )
        .filter("on_record")
        .join(components, "customer_id", "left")
        .selectExpr(
            "customer_id", "coalesce(root, customer_id) AS group_id", "paid_eur"
        )
    )
    group_totals = members.groupBy("group_id").agg(
        *aliased_columns(group_size="count(*)", group_paid_eur=money_sum("paid_eur"))
    )
    return salted_join(members, group_totals, ["group_id"]).select(
        "customer_id", "group_id", "group_size", "group_paid_eur"
    )
