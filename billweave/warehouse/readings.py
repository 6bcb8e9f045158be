"""Row counts and EUR totals of the warehouse's catalog views, as seen by a SQL client after each refresh."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.functions.expressions import literal, aliased_columns
from billweave.functions.money import round_money, money_sum
from billweave.operators.reshape import union_by_name
from billweave.schemas import MONEY
from billweave.warehouse.builds import Warehouse
from billweave.warehouse.names import LAYER_BY_RELATION, get_view_cutoff, qualified_name
from billweave.warehouse.refresh import last_run

_TABLE = "catalog_readings"
_SCHEMA = f"snapshot_date date, layer string, relation_name string, data_date date, row_count bigint, total_eur {MONEY}"
_EURO_COLUMNS = ("amount_eur", "mrr_eur", "lifetime_paid_eur", "churned_mrr_eur")


def record_catalog_metrics(warehouse: Warehouse) -> None:
    """Record each catalog view's row count and EUR total once per refresh, querying from a separate session."""
    store, run = warehouse.store, last_run(warehouse)
    if run is None or store.notes.get("read_after_run") == run.number:
        return
    reader_session = store.spark.newSession()
    view_names = {
        relation: qualified_name(warehouse.schemas, relation)
        for relation in warehouse.readable_relations()
    }
    metrics_df = union_by_name(
        _compute_relation_metrics(reader_session, run.day, relation, name)
        for relation, name in view_names.items()
    )
    history_df = read_catalog_metrics(warehouse).filter(
        f"snapshot_date <> {literal(run.day)}"
    )
    combined_df = union_by_name(
        [history_df, store.scan(store.write(_TABLE, metrics_df))]
    )
    store.publish({_TABLE: combined_df.hint("rebalance")}, read_after_run=run.number)


def read_catalog_metrics(warehouse: Warehouse) -> DataFrame:
    """Return the recorded metrics, with one row per refresh and readable view."""
    return warehouse.store.read_or_empty(_TABLE, _SCHEMA)


def _compute_relation_metrics(
    spark: SparkSession, snapshot_date: date, relation: str, view_name: str
) -> DataFrame:
    df = spark.table(view_name)
    sum_exprs = (money_sum(column) for column in _EURO_COLUMNS if column in df.columns)
    labels = {
        "snapshot_date": snapshot_date,
        "layer": LAYER_BY_RELATION[relation],
        "relation_name": relation,
        "data_date": get_view_cutoff(spark, view_name),
    }
    return df.agg(
        *aliased_columns(
            **{column: literal(value) for column, value in labels.items()}
        ),
        *aliased_columns(
            row_count="count(*)", total_eur=next(sum_exprs, round_money("NULL"))
        ),
    )
