"""Helpers for building small test tables. All names, addresses and amounts in the tests are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.plans.ledger import Ledger
from billweave.schemas import SCHEMAS

FEED_START = datetime(2026, 8, 1)

# Disable automatic broadcast joins and partition coalescing so that small tables are planned like large ones.
LARGE_TABLE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,8)": pa.decimal128(18, 8),
}


def customer(customer_id: str | None = "C1", **overrides) -> dict:
    defaults = {
        "customer_name": "Ada Test",
        "email": "ada@example.com",
        "country": "DE",
        "created_at": "2025-01-01",
    }
    return {"customer_id": customer_id, **defaults, **overrides}


def subscription(subscription_id: str | None = "S1", **overrides) -> dict:
    defaults = {
        "customer_id": "C1",
        "plan_name": "starter",
        "monthly_price": "29",
        "start_date": "2026-05-01",
    }
    return {
        "subscription_id": subscription_id,
        **defaults,
        "end_date": None,
        "status": "active",
        **overrides,
    }


def invoice(invoice_id: str | None = "I1", **overrides) -> dict:
    defaults = {
        "subscription_id": "S1",
        "invoice_date": "2026-05-01",
        "amount": "29",
        "currency": "EUR",
        "status": "paid",
    }
    return {"invoice_id": invoice_id, **defaults, **overrides}


def change(
    change_id: int, op: str = "update", hour: float = 0, delay: float = 0, **overrides
) -> dict:
    """Build an invoice change event that occurs ``hour`` hours after ``FEED_START`` and arrives ``delay`` hours later."""
    changed_at = FEED_START + timedelta(hours=hour)
    timestamps = {
        "changed_at": changed_at,
        "received_at": changed_at + timedelta(hours=delay),
    }
    return {"change_id": change_id, "op": op, **timestamps, **invoice(**overrides)}


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def exports(
    spark: SparkSession, customers=(), subscriptions=(), invoices=()
) -> dict[str, DataFrame]:
    tables = {
        "raw_customers": customers,
        "raw_subscriptions": subscriptions,
        "raw_invoices": invoices,
    }
    return {
        table_name: create_df(spark, table_name, rows)
        for table_name, rows in tables.items()
    }


def create_ledger(
    spark: SparkSession, config: BillingConfig = DEFAULT_CONFIG, **tables
) -> Ledger:
    return Ledger.of(exports(spark, **tables), config)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    folder.mkdir(exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            create_arrow_table(table_name, rows), folder / f"{table_name}.parquet"
        )
    return str(folder)


def read_rows(folder: Path | str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def texts(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with dates and decimals converted to strings."""

    def to_primitive(value):
        return (
            value
            if value is None or isinstance(value, (int, float, str))
            else str(value)
        )

    rows = (
        tuple(map(to_primitive, row)) for row in df.select(*columns or "*").collect()
    )
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
