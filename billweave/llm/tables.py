"""Helpers for checkpointing intermediate tables to shared storage and joining results back to documents."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.sources.scratch import materialize_with_count

BROADCAST_ROWS = 250_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action, so that the largest step bounds peak disk usage."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` to a shared Parquet table that survives executor loss. Return it with its row count."""
    with freeing_shuffles(rows.sparkSession):
        return materialize_with_count(rows)


def checkpoint_table(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to a shared Parquet table and return it."""
    return checkpoint_with_count(rows)[0]


def checkpoint_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a narrow, fixed-width lookup table, adding a broadcast hint up to ``BROADCAST_ROWS`` rows."""
    table, row_count = checkpoint_with_count(rows)
    return F.broadcast(table) if row_count <= BROADCAST_ROWS else table


def document_key() -> Column:
    """Build a non-null ``key`` column that distinguishes documents even when ids are null or duplicated."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash")).alias("key")


def pack_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` and nest all columns in a ``row`` struct to avoid name collisions. Unpack with ``row.*``."""
    return docs.select(key, F.struct("*").alias("row"))


def pack_unique_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Apply ``pack_rows`` and deduplicate by key, keeping the row whose JSON without ``text`` sorts first."""
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    return (
        pack_rows(docs, key)
        .groupBy("key")
        .agg(F.min_by("row", tiebreaker).alias("row"))
    )


def unpack_rows(rows: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the ``added`` columns, replacing any with the same name."""
    fields = [
        name for name in rows.schema["row"].dataType.names if name.lower() not in added
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in fields),
        *(column.alias(name) for name, column in added.items()),
    )
