"""Group by high-cardinality keys while keeping task size independent of table size.

A plain ``groupBy`` aggregates before the shuffle, so each task holds every distinct key of its input split,
which can be many millions for compressed files. These operators shuffle first, scaling the partition count
with the table size.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

from billweave.functions.expressions import aliased_columns, is_in
from billweave.operators.skew import HotKeys, estimate_source_bytes

# Target bytes of stored input per partition.
GROUP_BYTES_SETTING = "spark.billweave.group.portionBytes"
DEFAULT_GROUP_BYTES = 4 << 20

_MAX_SALT_BUCKETS = 20_000

# Spark reports an unknown size as the maximum possible value.
_UNKNOWN_BYTES = 1 << 62


def salt_hot_keys(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add a ``_salt`` column and repartition for grouping by ``_salt``, ``keys`` and any other columns.

    The salt is null for keys whose rows stay in one group. Hot keys are spread over several salts so that no
    single task reads all their rows; the caller must merge the partial aggregates. The shuffle is skipped if
    the input needs at most one partition per core, or if its size is unknown.
    """
    spark = df.sparkSession
    source_bytes = estimate_source_bytes(df)
    partition_bytes = int(spark.conf.get(GROUP_BYTES_SETTING, str(DEFAULT_GROUP_BYTES)))
    null_salt = aliased_columns(_salt="bigint(NULL)")
    if (
        not spark.sparkContext.defaultParallelism * partition_bytes
        < source_bytes
        < _UNKNOWN_BYTES
    ):
        return df.select("*", *null_salt)
    num_partitions = min(ceil(source_bytes / partition_bytes), _MAX_SALT_BUCKETS)
    hot_key_hashes = (hot_keys or HotKeys(lambda: df, keys)).hashes_by_salts(
        num_partitions
    )
    if not hot_key_hashes:
        return df.repartition(num_partitions, *keys).select("*", *null_salt)
    is_hot = is_in(
        f"xxhash64({', '.join(keys)})",
        [key_hash for hashes in hot_key_hashes.values() for key_hash in hashes],
    )
    # The hash spreads the rows of one partition, and the partition id separates identical rows.
    salt = f"pmod(spark_partition_id() + bigint(hash({', '.join(df.columns)})), {num_partitions})"
    return df.select(
        "*", *aliased_columns(_salt=f"if({is_hot}, {salt}, NULL)")
    ).repartition(num_partitions, *keys, "_salt")


def partial_distinct_counts(df: DataFrame, output_col: str) -> DataFrame:
    """Return partial counts in ``output_col`` that sum to the exact distinct row count. Nulls compare equal."""
    hot_row = aliased_columns(
        hot_row=f"if(_salt IS NULL, NULL, struct({', '.join(df.columns)}))"
    )
    group_counts = salt_hot_keys(df, df.columns).distinct().groupBy(*hot_row).count()
    return group_counts.selectExpr(f"if(hot_row IS NULL, count, 1) AS {output_col}")
