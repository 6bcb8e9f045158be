"""Persistent SQL views for the warehouse's relations, registered in the catalog with one schema per layer.

Each view reads the Parquet folder that holds the current data, so any session or SQL client sharing the
catalog can query it without this library. Replacing a view also repoints every view that depends on it.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.functions.dates import month_of
from billweave.functions.expressions import literal
from billweave.plans import invoices, subscriptions
from billweave.plans.ledger import LAYERS
from billweave.plans.revenue import PAID_INVOICE_COLUMNS
from billweave.schemas import RAW_COLUMNS
from billweave.session import run_concurrently
from billweave.sources.store import Store, Written

Schemas = Mapping[str, str]

LAYER_BY_RELATION = {
    name: layer
    for layer, names in {"raw": RAW_COLUMNS, **LAYERS}.items()
    for name in names
}

_CUTOFF_PROPERTY = "billweave.cutoff"


def prefixed_schemas(prefix: str) -> Schemas:
    """Map each layer (raw, staging, quarantine and marts) to a schema named ``<prefix><layer>``."""
    return {layer: prefix + layer for layer in LAYER_BY_RELATION.values()}


DEFAULT_PREFIX = "billweave_"
DEFAULT_SCHEMAS = prefixed_schemas(DEFAULT_PREFIX)


def qualified_name(schemas: Schemas, relation: str) -> str:
    """Return the schema-qualified name of a relation's catalog view."""
    return f"{schemas[LAYER_BY_RELATION[relation]]}.{relation}"


def create_views(
    store: Store,
    schemas: Schemas,
    statements: Mapping[str, str],
    cutoff: date | None = None,
) -> None:
    """Create or replace each relation's view from its statement, storing any ``cutoff`` as a table property."""
    for schema in {schemas[LAYER_BY_RELATION[relation]] for relation in statements}:
        location = literal(store.folder.absolute_path(f"_schemas/{schema}"))
        store.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
    properties_clause = (
        f"TBLPROPERTIES ({literal(_CUTOFF_PROPERTY)} = '{cutoff}')" if cutoff else ""
    )

    def create_view(relation: str, statement: str) -> None:
        store.spark.sql(
            f"CREATE OR REPLACE VIEW {qualified_name(schemas, relation)} {properties_clause} AS {statement}"
        )

    run_concurrently(store.spark, create_view, statements)


def get_view_cutoff(spark: SparkSession, view_name: str) -> date | None:
    """Return the cutoff date from a view's table properties, or None if it is not set."""
    cutoff_str = dict(spark.sql(f"SHOW TBLPROPERTIES {view_name}").collect()).get(
        _CUTOFF_PROPERTY
    )
    return cutoff_str and date.fromisoformat(cutoff_str)


def stored_table_statement(store: Store, written: Written) -> str:
    """Return a SELECT statement for a table stored in a single Parquet folder."""
    (folder,) = written.folders
    return f"SELECT * FROM parquet.`{store.folder.absolute_path(folder).replace('`', '``')}`"


def staging_statements(
    table_statements: Mapping[str, str], cutoff: date
) -> dict[str, str]:
    """Build the SQL for all staging and quarantine views from the statements for the materialized tables."""
    matches_sql = f"SELECT *, {invoices.MATCH_NUMBERS} FROM ({table_statements['matched_invoices']})"
    base_invoices_sql = (
        f"SELECT {', '.join(invoices.CLASSIFIED_COLUMNS)} FROM ({matches_sql})"
    )
    with_month_sql = f"SELECT *, {month_of('invoice_date')} AS invoice_month FROM ({base_invoices_sql}) WHERE reject_reason IS NULL"
    stg_invoices_sql = (
        f"SELECT {', '.join(invoices.STAGED_INVOICE_COLUMNS)} FROM ({with_month_sql})"
    )

    base_subscriptions_sql = table_statements["base_subscriptions"]
    with_end_date_sql = f"SELECT *, {subscriptions.VALID_END_DATE} AS end_date FROM ({base_subscriptions_sql}) WHERE reject_reason IS NULL"
    with_state_sql = f"SELECT *, {subscriptions.state_at(cutoff)} AS subscription_state FROM ({with_end_date_sql})"
    stg_subscriptions_sql = f"SELECT {', '.join(subscriptions.STAGED_SUBSCRIPTION_COLUMNS)} FROM ({with_state_sql})"
    return {
        **{
            name: statement
            for name, statement in table_statements.items()
            if name in LAYER_BY_RELATION
        },
        "base_invoices": base_invoices_sql,
        "stg_invoices": stg_invoices_sql,
        "stg_subscriptions": stg_subscriptions_sql,
        # Force a sort-merge join: both sides grow with the data, so neither is safe to broadcast via a reader's driver.
        "int_paid_invoices": (
            f"SELECT /*+ MERGE(invoice) */ {', '.join(PAID_INVOICE_COLUMNS)} FROM ({stg_invoices_sql}) AS invoice "
            f"JOIN ({stg_subscriptions_sql}) USING (subscription_id) "
            f"WHERE invoice.status = 'paid' AND invoice_date <= {literal(cutoff)}"
        ),
        "rej_invoices": f"SELECT * FROM ({base_invoices_sql}) WHERE reject_reason IS NOT NULL",
        "rej_subscriptions": f"SELECT * FROM ({base_subscriptions_sql}) WHERE reject_reason IS NOT NULL",
    }


def failing_statement(template_df: DataFrame, message: str) -> str:
    """Return a SELECT statement with the schema of ``template_df`` that raises an error when executed."""
    columns = ", ".join(
        f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in template_df.dtypes
    )
    return (
        f"SELECT {columns} FROM range(1) WHERE boolean(raise_error({literal(message)}))"
    )
