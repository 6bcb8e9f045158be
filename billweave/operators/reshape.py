"""Reshaping helpers: unions, row replication, aggregation and gap filling."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from billweave.functions.dates import month_offsets
from billweave.functions.expressions import literal, aliased_columns, over
from billweave.functions.money import money_sum

_COPIES_PER_BLOCK = 100_000


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[str | date, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, but prepend a ``label_col`` column holding each DataFrame's key in ``dfs``."""
    return union_by_name(
        df.selectExpr(f"{literal(label)} AS {label_col}", "*")
        for label, df in dfs.items()
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times and drop that column. Counts must be at least 1.

    Copies are generated in blocks. A row's first block stays in its source partition, so typical rows are not
    shuffled. Extra blocks are distributed across the cluster, using a second scan for the rows that need them.
    """
    block_starts = (
        f"sequence({_COPIES_PER_BLOCK}L, {count_col} - 1, {_COPIES_PER_BLOCK}L)"
    )
    extra_blocks = df.filter(f"{count_col} > {_COPIES_PER_BLOCK}").selectExpr(
        "*", f"explode({block_starts}) AS _made"
    )
    # An explicit partition count stops AQE from coalescing partitions that are small before the explode.
    repartitioned = extra_blocks.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    blocks = df.selectExpr("*", "0L AS _made").union(repartitioned)
    copies = f"array_repeat(true, int(least({count_col} - _made, {_COPIES_PER_BLOCK})))"
    return blocks.selectExpr("*", f"explode({copies}) AS _copy").drop(
        "_made", "_copy", count_col
    )


def explode_date_range(
    df: DataFrame, start: str, end: str, output_col: str
) -> DataFrame:
    """Emit a row per day from ``start`` through ``end``, with the date in ``output_col``. Requires ``start <= end``."""
    offsets = df.selectExpr(
        "*", f"explode(sequence(0, datediff({end}, {start}))) AS _offset"
    )
    return offsets.selectExpr(
        *df.columns, f"date_add({start}, _offset) AS {output_col}"
    )


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Union the DataFrames and sum every non-key column (money or counts) by ``keys``. Empty sums are 0."""
    combined = union_by_name(dfs)
    sums = {
        name: (
            money_sum(name)
            if data_type.startswith("decimal")
            else f"coalesce(sum({name}), 0)"
        )
        for name, data_type in combined.dtypes
        if name not in keys
    }
    return combined.groupBy(*keys).agg(*aliased_columns(**sums))


def grand_totals(*dfs: DataFrame) -> DataFrame:
    """Apply ``sum_by_key`` with no keys, combining all totals into exactly one row without a join."""
    return sum_by_key((), *dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    combined = union_by_name(summaries)
    return combined.agg(
        *aliased_columns(
            **{column: f"any_value({column}, true)" for column in combined.columns}
        )
    )


def fill_missing_months(
    totals: DataFrame,
    month_col: str,
    last_month: date,
    by: Sequence[str] = (),
    filler: str = "0",
) -> DataFrame:
    """Fill gaps so every group has a row for each month from the earliest in ``totals`` through ``last_month``.

    ``totals`` must have at most one row per month and group, and few groups, so window sizes are bounded
    by the number of months. Each row is exploded over the gap to the next one, which reads ``totals`` once;
    joining to a calendar derived from it would compute it twice. Months after ``last_month`` are dropped.
    """
    measures = [
        column for column in totals.columns if column != month_col and column not in by
    ]
    month_window = over(by, [month_col])
    month_ranges = totals.select(
        "*",
        *aliased_columns(
            _first=f"if(lag({month_col}) {month_window} IS NULL, min({month_col}) {over()}, {month_col})",
            _last=f"least(add_months(lead({month_col}) {month_window}, -1), {literal(last_month)})",
        ),
    )
    filled_month = "add_months(_first, _offset)"
    return month_ranges.selectExpr(
        "*", f"explode({month_offsets('_first', '_last')}) AS _offset"
    ).selectExpr(
        f"{filled_month} AS {month_col}",
        *by,
        *(
            f"if({filled_month} = {month_col}, {measure}, {filler}) AS {measure}"
            for measure in measures
        ),
    )


def create_literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Embed a few Python rows in the query plan as a literal, so reading them needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
