"""List the records that fail quality checks so they can be fixed at the source."""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame

from billweave.functions.expressions import literal, aliased_columns, record
from billweave.functions.text import is_malformed
from billweave.operators.portions import salt_hot_keys
from billweave.operators.reshape import union_by_name
from billweave.quality.checks import (
    Check,
    DomainCheck,
    RelationshipCheck,
    RowCheck,
    Suite,
)
from billweave.schemas import RAW_COLUMNS, RAW_TYPES


def find_malformed_values(
    table: str, df: DataFrame, *passthrough_exprs: str
) -> DataFrame:
    """Return dates and numbers in the raw ``table`` that would fail a build, selecting ``passthrough_exprs`` first."""
    finding_exprs = (
        f"if({is_malformed(column, data_type)}, {record(column_name=literal(column), raw_value=column)}, NULL)"
        for column, data_type in RAW_TYPES[table].items()
    )
    return _explode_findings(
        df, [*passthrough_exprs, f"{RAW_COLUMNS[table][0]} AS record_id"], finding_exprs
    )


def find_invalid_values(raw_tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return one row per raw row and failed row-level check, scanning each table once."""
    finding_dfs = []
    for table, checks in suite.items():
        finding_exprs = (
            f"if(NOT ({check.requirement}), {_finding_struct(check)}, NULL)"
            for check in checks
            if isinstance(check, RowCheck)
        )
        finding_dfs.append(
            _explode_findings(raw_tables[table], _record_labels(table), finding_exprs)
        )
    return union_by_name(finding_dfs)


def find_unexpected_values(
    raw_tables: Mapping[str, DataFrame], suite: Suite
) -> DataFrame:
    """Count the ``occurrences`` of each value outside its column's accepted list, scanning each table once."""
    finding_dfs = []
    for table, checks in suite.items():
        finding_exprs = [
            f"if({check.tally_key} IS NOT NULL, {_finding_struct(check)}, NULL)"
            for check in checks
            if isinstance(check, DomainCheck)
        ]
        if finding_exprs:
            finding_dfs.append(
                _explode_findings(
                    raw_tables[table],
                    [f"{literal(table)} AS source_table"],
                    finding_exprs,
                )
            )
    return (
        union_by_name(finding_dfs)
        .groupBy("source_table", "column_name", "raw_value")
        .agg(*aliased_columns(occurrences="count(*)"))
    )


def find_orphans(raw_tables: Mapping[str, DataFrame], suite: Suite) -> DataFrame:
    """Return raw rows whose foreign key has no matching parent record."""
    return union_by_name(
        check.violations(raw_tables[table], raw_tables[check.parent]).selectExpr(
            *_record_labels(table), f"{check.column_name} AS missing_key"
        )
        for table, check in _iter_relationship_checks(suite)
    )


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return duplicate ids in the first column, with their ``occurrences`` and distinct row count (``variants``)."""
    key = df.columns[0]
    salted_df = salt_hot_keys(df.filter(f"{key} IS NOT NULL"), [key])
    variants_df = salted_df.groupBy(*df.columns, "_salt").agg(
        *aliased_columns(copies="count(*)")
    )
    hot_key_variants_df = (
        variants_df.filter("_salt IS NOT NULL")
        .groupBy(*df.columns)
        .agg(*aliased_columns(copies="sum(copies)"))
    )
    id_groupings = (
        variants_df.filter("_salt IS NULL").groupBy(key, "_salt"),
        hot_key_variants_df.groupBy(key),
    )
    return (
        union_by_name(
            grouped.agg(
                *aliased_columns(occurrences="sum(copies)", variants="count(*)")
            )
            for grouped in id_groupings
        )
        .filter("occurrences > 1")
        .selectExpr(f"{key} AS key_value", "occurrences", "variants")
    )


def _iter_relationship_checks(suite: Suite) -> Iterator[tuple[str, RelationshipCheck]]:
    for table, checks in suite.items():
        yield from (
            (table, check) for check in checks if isinstance(check, RelationshipCheck)
        )


def _record_labels(table: str) -> list[str]:
    return [
        f"{literal(table)} AS source_table",
        f"{RAW_COLUMNS[table][0]} AS record_id",
    ]


def _finding_struct(check: Check) -> str:
    return record(
        column_name=literal(check.column_name),
        rule_name=literal(check.rule),
        raw_value=check.column_name,
    )


def _explode_findings(
    df: DataFrame, label_exprs: list[str], finding_exprs: Iterable[str]
) -> DataFrame:
    """Emit one row per finding. ``finding_exprs`` are struct expressions that are null when a row passes."""
    return df.selectExpr(
        *label_exprs, f"inline(array({', '.join(finding_exprs)}))"
    ).filter("column_name IS NOT NULL")
