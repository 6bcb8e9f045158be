"""Prefilter a large table to the rows that may match a batch, without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.functions.expressions import aliased_columns

NUM_HASH_BUCKETS = 1 << 22

# A broadcast row uses far more memory than a bucket id, so adjacent buckets are packed into one row.
_BUCKETS_PER_ROW = 64


def possible_matches(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all rows whose keys are in ``batch``, plus some false positives.

    Key types must match on both sides, and nulls compare equal. Keys are hashed into ``NUM_HASH_BUCKETS``
    buckets and the batch's bucket ids are broadcast, which bounds the broadcast size for any batch.
    Larger batches produce more false positives, so callers must follow up with an exact join.
    """
    return _filter_by_hash_bucket(rows, batch, keys, "left_semi")


def definite_non_matches(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows that ``possible_matches`` filters out."""
    return _filter_by_hash_bucket(rows, batch, keys, "left_anti")


def _filter_by_hash_bucket(
    rows: DataFrame, batch: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    bucket = f"int(pmod(xxhash64({', '.join(keys)}), {NUM_HASH_BUCKETS}))"
    batch_buckets = batch.groupBy(
        *aliased_columns(_row=f"{bucket} DIV {_BUCKETS_PER_ROW}")
    ).agg(*aliased_columns(_slots=f"collect_set({bucket})"))
    join_condition = F.expr(
        f"_slot DIV {_BUCKETS_PER_ROW} = _row AND array_contains(_slots, _slot)"
    )
    return (
        rows.select("*", *aliased_columns(_slot=bucket))
        .join(F.broadcast(batch_buckets), join_condition, how)
        .drop("_slot")
    )
