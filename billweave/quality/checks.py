"""Reusable column checks and single-pass failure counting.

A check can also be run on its own to list its violations::

    unique("invoice_id").violations(invoices).show()

Nulls fail only ``not_null``.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from billweave.functions.expressions import (
    sql_literal_list,
    literal,
    aliased_columns,
    is_in,
    record,
)
from billweave.functions.text import is_email, matches, parse_or_fail
from billweave.operators.portions import salt_hot_keys
from billweave.operators.reshape import union_by_name
from billweave.operators.skew import HotKeys, salted_join, sample_rows


@dataclass(frozen=True)
class Check(ABC):
    """A named validation rule on one or more columns of a relation."""

    rule: str
    columns: tuple[str, ...]

    @property
    def column_name(self) -> str:
        """Comma-separated names of the checked columns, as shown in results."""
        return ",".join(self.columns)

    @property
    @abstractmethod
    def tally_key(self) -> str:
        """SQL expression for a row's string grouping key; null if the check ignores the row."""

    @property
    @abstractmethod
    def failures_per_key(self) -> str:
        """SQL expression for a key's failure count, given its ``own_rows`` and ``parent_rows``."""


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts one failure per row where ``requirement`` is false."""

    requirement: str

    failures_per_key = "own_rows"

    @property
    def tally_key(self) -> str:
        return f"if(NOT ({self.requirement}), '', NULL)"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(f"NOT ({self.requirement})")


@dataclass(frozen=True)
class DomainCheck(Check):
    """Counts one failure per distinct value not in ``values``. Case- and whitespace-sensitive."""

    values: tuple[str, ...]

    failures_per_key = "1"

    @property
    def tally_key(self) -> str:
        return f"if({is_in(self.column_name, self.values)}, NULL, CAST({self.column_name} AS string))"

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the unexpected values with their ``occurrences``."""
        unexpected_df = df.filter(f"NOT {is_in(self.column_name, self.values)}")
        return unexpected_df.groupBy(*self.columns).agg(
            *aliased_columns(occurrences="count(*)")
        )


@dataclass(frozen=True)
class UniqueCheck(Check):
    """Counts one failure per duplicated value or combination of values."""

    failures_per_key = "if(own_rows > 1, 1, 0)"

    @property
    def tally_key(self) -> str:
        cast_exprs = [f"CAST({column} AS string)" for column in self.columns]
        if len(cast_exprs) == 1:
            return cast_exprs[0]
        # Length-prefix each value so composite keys cannot collide and no value is mistaken for a null.
        return "concat({})".format(
            ", ".join(
                f"coalesce(octet_length({expr}) || ':' || {expr}, '-')"
                for expr in cast_exprs
            )
        )

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the duplicate values with their ``occurrences``."""
        counts_df = (
            df.filter(f"{self.tally_key} IS NOT NULL")
            .groupBy(*self.columns)
            .agg(*aliased_columns(occurrences="count(*)"))
        )
        return counts_df.filter("occurrences > 1")


@dataclass(frozen=True)
class RelationshipCheck(Check):
    """Counts one failure per row whose foreign key is missing from the same-named column of relation ``parent``."""

    parent: str

    failures_per_key = "if(parent_rows = 0, own_rows, 0)"

    @property
    def tally_key(self) -> str:
        return f"CAST({self.column_name} AS string)"

    def violations(self, df: DataFrame, parent: DataFrame) -> DataFrame:
        """Return the orphaned rows."""
        parent_keys_df = parent.select(*self.columns).distinct()
        return salted_join(df, parent_keys_df, self.columns, "left_anti").filter(
            f"{self.column_name} IS NOT NULL"
        )


Suite = Mapping[str, Sequence[Check]]
Sampler = Callable[[str], DataFrame]


def satisfies(column: str, requirement: str, rule: str = "expression") -> RowCheck:
    """Check that the SQL condition is never false."""
    return RowCheck(rule, (column,), requirement)


def not_null(column: str) -> RowCheck:
    """Check that the column has no nulls. Blank strings pass."""
    return satisfies(column, f"{column} IS NOT NULL", "not_null")


def valid_email(column: str) -> RowCheck:
    """Check that values are email addresses with no surrounding whitespace."""
    return satisfies(column, is_email(column), "valid_email")


def at_least(
    column: str, minimum: int, *, inclusive: bool = True, rule: str = "range"
) -> RowCheck:
    """Check that values are at least ``minimum``, or strictly greater if ``inclusive`` is false."""
    return satisfies(
        column, f"{column} {'>=' if inclusive else '>'} {literal(minimum)}", rule
    )


def positive(column: str) -> RowCheck:
    """Check that values are greater than 0."""
    return at_least(column, 0, inclusive=False, rule="positive")


def non_negative(column: str) -> RowCheck:
    """Check that values are at least 0."""
    return at_least(column, 0, rule="non_negative")


def positive_text(column: str, data_type: str) -> RowCheck:
    """Check that raw numeric strings are positive before rounding, by inspecting their sign and digits."""
    is_positive = matches(column, r"\A[^-]*[1-9]")
    return satisfies(
        column,
        f"{parse_or_fail(column, data_type)} IS NULL OR {is_positive}",
        "positive",
    )


def accepted_values(column: str, values: Iterable[str]) -> DomainCheck:
    """Check that the column contains only the given values."""
    return DomainCheck("accepted_values", (column,), tuple(values))


def unique(column: str) -> UniqueCheck:
    """Check that the column has no duplicate values."""
    return UniqueCheck("unique", (column,))


def unique_combination(*columns: str) -> UniqueCheck:
    """Check that the columns form a unique composite key, treating nulls as equal."""
    return UniqueCheck("unique_combination", columns)


def relationship(column: str, parent: str) -> RelationshipCheck:
    """Check that every foreign key exists in the parent relation."""
    return RelationshipCheck("relationship", (column,), parent)


def count_failures(
    relations: Mapping[str, DataFrame], suite: Suite, sampler: Sampler | None = None
) -> DataFrame:
    """Return one row per check with ``rows_checked`` and ``failures``.

    All checks share one pass over each relation and one aggregation, with no joins. For large
    relations, hot keys are detected from a sample and salted to spread them across partitions.
    ``sampler`` returns a relation's sample by name; without it, each relation is recomputed for sampling.
    """
    checks = [
        (name, check)
        for name, relation_checks in suite.items()
        for check in relation_checks
    ]
    count_specs = defaultdict(list)
    check_nos_by_expr = defaultdict(list)
    # One check per relation also provides its row count. Prefer a uniqueness check, which counts nearly every row anyway.
    row_count_check_nos = {}
    for check_no, (name, check) in enumerate(checks):
        count_specs[name].append((check_no, check.tally_key, 1))
        check_nos_by_expr[check.failures_per_key].append(check_no)
        if isinstance(check, RelationshipCheck):
            count_specs[check.parent].append((check_no, check.tally_key, 0))
        if name not in row_count_check_nos or isinstance(check, UniqueCheck):
            row_count_check_nos[name] = check_no

    def build_check_rows(read_relation: Callable[[str], DataFrame]) -> DataFrame:
        return union_by_name(
            _explode_check_counts(
                read_relation(name), specs, row_count_check_nos.get(name)
            )
            for name, specs in count_specs.items()
        )

    keys = ("check_no", "key")
    hot_keys = HotKeys(
        lambda: build_check_rows(
            sampler or (lambda name: sample_rows(relations[name]))
        ),
        keys,
        1.0,
    )
    when_clauses = " ".join(
        f"WHEN {is_in('check_no', check_nos)} THEN {sql}"
        for sql, check_nos in check_nos_by_expr.items()
    )
    key_failures_sql = f"CASE WHEN key IS NULL THEN 0 {when_clauses} END"
    check_counts_df = (
        salt_hot_keys(build_check_rows(relations.__getitem__), keys, hot_keys)
        .groupBy(*keys, "_salt")
        .agg(*aliased_columns(own_rows="sum(own)", parent_rows="sum(1 - own)"))
        # Evaluate unsalted keys immediately, and hot keys after merging their partial counts.
        .select(
            "*",
            *aliased_columns(
                judged=f"if(_salt IS NULL, {key_failures_sql}, 0)",
                hot_key="if(_salt IS NULL, NULL, key)",
            ),
        )
        .groupBy("check_no", "hot_key")
        .agg(
            *aliased_columns(
                judged="sum(judged)",
                own_rows="sum(own_rows)",
                parent_rows="sum(parent_rows)",
            )
        )
        .withColumnRenamed("hot_key", "key")
        .groupBy("check_no")
        .agg(
            *aliased_columns(
                counts=record(
                    size="sum(own_rows)", failures=f"sum(judged + {key_failures_sql})"
                )
            )
        )
        .agg(
            *aliased_columns(
                found="map_from_entries(collect_list(struct(check_no, counts)))"
            )
        )
    )
    check_metadata = (
        f"({sql_literal_list([name, check.column_name, check.rule, row_count_check_nos[name], check_no])})"
        for check_no, (name, check) in enumerate(checks)
    )
    label_columns = ("relation_name", "column_name", "rule_name")
    results_df = check_counts_df.selectExpr(
        "*",
        f"inline(array({', '.join(check_metadata)})) AS ({', '.join(label_columns)}, size_no, check_no)",
    )
    count_columns = aliased_columns(
        rows_checked="nvl(found[size_no].size, 0)",
        failures="nvl(found[check_no].failures, 0)",
    )
    return results_df.select(*label_columns, *count_columns)


def _explode_check_counts(
    df: DataFrame,
    count_specs: Sequence[tuple[int, str, int]],
    row_count_check_no: int | None,
) -> DataFrame:
    """Emit one row per input row and applicable check. ``own`` is 0 on the parent side of a relationship.

    Check ``row_count_check_no`` counts every row, using a null key for rows it would otherwise ignore.
    """
    check_nos, key_exprs, own_flags = zip(*count_specs)
    row_count_slots = [
        slot
        for slot, (check_no, _, is_own) in enumerate(count_specs)
        if is_own and check_no == row_count_check_no
    ]
    return (
        df.selectExpr(f"posexplode(array({', '.join(key_exprs)})) AS (slot, key)")
        .filter(f"key IS NOT NULL OR {is_in('slot', row_count_slots)}")
        .selectExpr(
            f"array({sql_literal_list(check_nos)})[slot] AS check_no",
            "key",
            f"array({sql_literal_list(own_flags)})[slot] AS own",
        )
    )
