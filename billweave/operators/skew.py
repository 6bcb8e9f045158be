"""Skew-resistant equi-joins for cases where one key accounts for a large share of the left side's rows."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from math import ceil, inf, log2
from threading import Lock

from pyspark.sql import DataFrame

from billweave.functions.expressions import aliased_columns, is_in

SAMPLE_FRACTION = 0.01

# Minimum size of a hot key and target size of each salt bucket, as fractions of an average partition.
HOT_KEY_THRESHOLD = 0.5
SALT_BUCKET_SIZE = 0.125

# Approximate ratio of uncompressed data size to compressed file size.
DECOMPRESSION_FACTOR = 10

_LEFT_DRIVEN_JOINS = ("inner", "left", "left_semi", "left_anti")
_SOURCE_SIZE_PATTERN = re.compile(
    r"^[ :+-]*(?:\w*Relation\w*|\w*RDD|Range)\b.*sizeInBytes=([^,)]+)", re.MULTILINE
)
_SIZE_PATTERN = re.compile(r"(-?[\d.]+(?:e\+\d+)?) ?([kmgtpe]?)i?b?")


class HotKeys:
    """Detect a table's hot keys, including null, by sampling on first use and caching the result.

    An instance can be shared across joins of the same DataFrame or of DataFrames derived from it, since it
    only affects partitioning. Set ``fraction`` to 1 if the input is already sampled.
    """

    def __init__(
        self,
        rows: Callable[[], DataFrame],
        keys: Sequence[str],
        fraction: float = SAMPLE_FRACTION,
    ) -> None:
        self._rows = rows
        self._keys = keys
        self._fraction = fraction
        self._lock = Lock()
        self._found: dict[int, dict[int, list[int]]] = {}

    def hashes_by_salts(self, num_partitions: int) -> dict[int, list[int]]:
        """Return hot key hashes grouped by required salt count. The threshold bounds the number of hot keys."""
        with self._lock:
            if num_partitions not in self._found:
                self._found[num_partitions] = self._sample(num_partitions)
            return self._found[num_partitions]

    def _sample(self, num_partitions: int) -> dict[int, list[int]]:
        df = self._rows()
        sample_df = df.select(
            *aliased_columns(value=_join_key_hash(df, df, self._keys))
        ).sample(self._fraction, seed=0)
        top_counts = (
            sample_df.rollup("value")
            .count()
            .orderBy("count", ascending=False)
            .take(ceil(num_partitions / HOT_KEY_THRESHOLD) + 1)
        )
        hashes_by_salt_count = defaultdict(list)
        for key_hash, count in top_counts:
            relative_size = num_partitions * count / top_counts[0]["count"]
            if key_hash is not None and relative_size >= HOT_KEY_THRESHOLD:
                hashes_by_salt_count[
                    min(
                        2 ** ceil(log2(relative_size / SALT_BUCKET_SIZE)),
                        num_partitions,
                    )
                ].append(key_hash)
        return hashes_by_salt_count


def sample_rows(rows: DataFrame) -> DataFrame:
    """Sample ``rows`` for hot key detection."""
    return rows.sample(SAMPLE_FRACTION, seed=0)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
    keep_lanes: bool = False,
    both_grow: bool = False,
) -> DataFrame:
    """Perform ``left.join(right, keys, how)`` with salting, for foreign keys where skew is expected.

    If the source size of ``right`` is within the broadcast threshold, Spark broadcasts it. Otherwise
    each hot key's left rows are salted across a number of partitions based on its size, and its right
    rows are replicated to those partitions. The salt is derived from the partition id and the
    ``spread_by`` columns, which default to the first non-key column, usually a record id.

    With ``keep_lanes``, the result also includes ``_lane`` and ``_is_spread``. Grouping by ``_lane`` and the
    join keys needs no further shuffle, and ``_is_spread`` flags keys salted across multiple partitions.

    Set ``both_grow`` when ``right`` has one narrow row per source record. ``left`` is then never broadcast,
    and ``right`` only if its uncompressed size is within the threshold; otherwise a shuffle hash join is used.

    Filter after this join rather than before it: Spark still pushes the filter below the shuffle, and
    sampling then reads only the key columns.
    """
    if how not in _LEFT_DRIVEN_JOINS:
        raise ValueError(
            f"a salted join must be one of {_LEFT_DRIVEN_JOINS}, not {how!r}"
        )
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = _join_key_hash(left, right, keys)
    hot_keys = hot_keys or HotKeys(lambda: left, keys)
    can_broadcast = _within_broadcast_threshold(
        right, DECOMPRESSION_FACTOR if both_grow else 1
    )
    hashes_by_salt_count = (
        {} if can_broadcast else hot_keys.hashes_by_salts(num_partitions)
    )
    when_clauses = " ".join(
        f"WHEN {is_in(key_hash, hashes)} THEN {count}"
        for count, hashes in hashes_by_salt_count.items()
    )
    salt_count_expr = f"CASE {when_clauses} ELSE 1 END" if hashes_by_salt_count else "1"

    def apply_salt(rows: DataFrame, salt_expr: str) -> DataFrame:
        if not hashes_by_salt_count:
            return rows.select("*", *aliased_columns(_lane=key_hash))
        salted_df = rows.select("*", *aliased_columns(_salt=salt_expr))
        partition_expr = (
            f"int((pmod({key_hash}, {num_partitions}) + _salt) % {num_partitions})"
        )
        return (
            salted_df.select("*", *aliased_columns(_lane=partition_expr))
            .drop("_salt")
            .repartitionById(num_partitions, "_lane")
        )

    # Unlike a random salt, both terms are deterministic across task retries. The hash distributes
    # rows from the same partition, and the partition id separates identical rows.
    spread_by = (
        spread_by
        or [*(column for column in left.columns if column not in keys), *keys][:1]
    )
    salted_left = apply_salt(
        left,
        f"pmod(spark_partition_id() + bigint(hash({', '.join(spread_by)})), {salt_count_expr})",
    )
    replicated_right = apply_salt(right, f"explode(sequence(0, {salt_count_expr} - 1))")
    if both_grow:
        replicated_right = replicated_right.hint(
            "broadcast" if can_broadcast else "shuffle_hash"
        )
    joined_df = salted_left.join(replicated_right, [*keys, "_lane"], how)
    return (
        joined_df.select("*", *aliased_columns(_is_spread=f"{salt_count_expr} > 1"))
        if keep_lanes
        else joined_df.drop("_lane")
    )


def adaptive_skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform ``left.join(right, keys, how)`` without a sampling pass, for keys skewed only in a bad export.

    Adaptive query execution (AQE) splits a skewed partition only if both sides are shuffled solely
    for the join. It cannot when one side was just grouped by the same keys, or when the next step
    relies on the join's partitioning. Adding a derived join key prevents both cases.
    """
    derived_key_expr = f"{_join_key_hash(left, right, keys)} AS _lane"
    return (
        left.selectExpr("*", derived_key_expr)
        .join(right.selectExpr("*", derived_key_expr), [*keys, "_lane"], how)
        .drop("_lane")
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent broadcasting when both sides grow with the data.

    Spark estimates size from compressed files, so it could otherwise send millions of rows through the driver.
    """
    return rows.hint("merge")


def estimate_source_bytes(rows: DataFrame) -> float:
    """Estimate the total stored size of the sources of ``rows``. Unknown sizes are treated as very large."""
    # Spark uncaches a DataFrame passed as an argument to spark.sql(), so pass a derived one instead.
    derived_df = rows.selectExpr("struct(*) AS row")
    [(plan,)] = rows.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=derived_df
    ).collect()
    sizes = [_parse_bytes(size) for size in _SOURCE_SIZE_PATTERN.findall(plan)]
    return sum(sizes) if sizes else inf


def _join_key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> str:
    """Build the join key hash expression. Reject mismatched types, which hash differently and silently drop rows."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if mismatched_keys := [key for key in keys if left_types[key] != right_types[key]]:
        raise TypeError(
            f"the join keys {mismatched_keys} must have the same type on both sides"
        )
    return f"xxhash64({', '.join(keys)})"


def _within_broadcast_threshold(rows: DataFrame, size_factor: int) -> bool:
    """Return whether the source size of ``rows`` times ``size_factor`` is within the broadcast threshold."""
    threshold = _parse_bytes(
        rows.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold")
    )
    return threshold >= 0 and size_factor * estimate_source_bytes(rows) <= threshold


def _parse_bytes(size: str) -> float:
    """Convert a size from a Spark config or query plan, such as ``10m`` or ``451.0 KiB``, to bytes."""
    number, unit = _SIZE_PATTERN.fullmatch(size.strip().lower()).groups()
    return float(number) * 1024 ** "bkmgtpe".index(unit or "b")
