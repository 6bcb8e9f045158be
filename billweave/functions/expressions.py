"""General-purpose SQL expression builders."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def aliased_columns(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg`` from ``name="expression"`` arguments."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def column_mapping(**expressions: str) -> dict[str, Column]:
    """Build a ``withColumns`` mapping from ``name="expression"`` arguments."""
    return {name: F.expr(expression) for name, expression in expressions.items()}


def literal(value: str | date | Decimal | int) -> str:
    """Format a Python value as a SQL literal."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, Decimal):
        return f"{value:f}BD"
    return str(value)


def sql_literal_list(values: Iterable[str | date | int]) -> str:
    """Format values as comma-separated SQL literals."""
    return ", ".join(map(literal, values))


def is_in(expression: str, values: Iterable[str | date | int]) -> str:
    """Build an ``IN`` predicate that is null for null input, even if ``values`` is empty."""
    literals = sql_literal_list(values)
    return (
        f"{expression} IN ({literals})" if literals else f"{expression} <> {expression}"
    )


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the label of the first true condition, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} END"


def first_failed_label(conditions: Mapping[str, str]) -> str:
    """Return the label of the first false or null condition, or null if all pass."""
    return first_matching_label(
        {label: f"({condition}) IS NOT TRUE" for label, condition in conditions.items()}
    )


def record(**fields: str) -> str:
    """Build a struct with the given fields, in order."""
    return "named_struct({})".format(
        ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    )


def over(
    partition_by: Sequence[str] = (), order_by: Sequence[str] = (), frame: str = ""
) -> str:
    """Build an ``OVER`` clause. Callers must keep window partitions small, since each is sorted by one task."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {frame})"


PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
