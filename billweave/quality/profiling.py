"""Profile raw data in a single scan using fixed-size sketches, without shuffling the input rows."""

from pyspark.sql import DataFrame

from billweave.functions.expressions import literal, aliased_columns, record
from billweave.functions.sketches import distinct_estimate, distinct_sketch

# The frequent-items sketch's error is less than 3.5 / MAX_TRACKED_VALUES of the total row count.
MAX_TRACKED_VALUES = 4096


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact null, blank and padded counts and an approximate distinct count for each string column."""
    profile_exprs = (
        record(
            column_name=literal(column),
            row_count="count(*)",
            null_count=f"count(*) - count({column})",
            blank_count=f"count_if(trim({column}) = '')",
            padded_count=f"count_if(trim({column}) NOT IN ('', {column}))",
            max_bytes=f"bigint(max(octet_length({column})))",
            distinct_estimate=distinct_estimate(distinct_sketch(column)),
        )
        for column in df.columns
    )
    return df.agg(
        *aliased_columns(profiles=f"array({', '.join(profile_exprs)})")
    ).selectExpr("inline(profiles)")


def find_hot_keys(df: DataFrame, column: str, min_fraction: float = 0.01) -> DataFrame:
    """Return every value in at least ``min_fraction`` of the non-null rows, and none below half that frequency."""
    if min_fraction / 4 < 3.5 / MAX_TRACKED_VALUES:
        raise ValueError(
            f"a share of {min_fraction} is too small to tell from the sketch's error"
        )
    threshold = 0.75 * min_fraction
    top_k_sql = (
        f"approx_top_k({column}, {int(1 / threshold) + 1}, {MAX_TRACKED_VALUES})"
    )
    return (
        df.filter(f"{column} IS NOT NULL")
        .agg(*aliased_columns(total="count(*)", candidates=top_k_sql))
        .selectExpr("total", "inline(candidates) AS (key_value, estimated_rows)")
        .filter(f"estimated_rows >= {threshold} * total")
        .drop("total")
    )
