"""Readers for the billing system's tables, each stored as a ``<name>.parquet`` file or directory."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billweave.errors import LateSnapshotError
from billweave.functions.expressions import literal
from billweave.operators.reshape import union_by_name, union_with_label
from billweave.schemas import RAW_COLUMNS, SCHEMAS, SNAPSHOT_TABLES


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of a table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the three raw tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in RAW_COLUMNS}


def read_snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the dated full snapshots of the three raw tables, keyed by raw table name."""
    return {
        name: read_table(spark, data_dir, snapshot_table)
        for name, snapshot_table in SNAPSHOT_TABLES.items()
    }


def snapshot_dates(*snapshot_dfs: DataFrame) -> list[date]:
    """Return the sorted distinct snapshot dates across all tables. Collects at most one row per calendar day."""
    dates_df = union_by_name(
        df.select("snapshot_date") for df in snapshot_dfs
    ).distinct()
    return sorted(row.snapshot_date for row in dates_df.collect())


def get_pending_dates(
    available_dates: Sequence[date], processed_dates: Collection[date]
) -> list[date]:
    """Return the ordered snapshot dates starting from the first unprocessed one.

    A late-arriving snapshot therefore causes all later snapshots to be reprocessed.
    """
    first_pending = next(
        (day for day in available_dates if day not in processed_dates), date.max
    )
    if missing_dates := sorted(
        day
        for day in processed_dates
        if day > first_pending and day not in available_dates
    ):
        raise LateSnapshotError(
            f"the snapshot of {first_pending} is late, and that of {missing_dates[0]} cannot be taken again"
        )
    return [day for day in available_dates if day >= first_pending]


def filter_snapshot(snapshots_df: DataFrame, snapshot_date: date) -> DataFrame:
    """Return the snapshot for one date, without the ``snapshot_date`` column."""
    return snapshots_df.filter(f"snapshot_date = {literal(snapshot_date)}").drop(
        "snapshot_date"
    )


def union_raw_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three raw tables, recording each row's origin in ``source_table``."""
    return union_with_label(
        "source_table",
        {name: tables[name].selectExpr(*RAW_COLUMNS[name]) for name in RAW_COLUMNS},
    )
