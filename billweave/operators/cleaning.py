"""Row-level cleaning of exports whose columns are all strings."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame

from billweave.functions.expressions import column_mapping
from billweave.functions.money import fixed_rate, convert_to_eur
from billweave.functions.text import (
    is_email,
    trim_to_null,
    parse_or_fail,
    parse_or_null,
)


def dedup_exact(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate rows on ``columns``, dropping all other columns, such as row ids."""
    return rows.selectExpr(*columns).distinct()


def normalize_text(rows: DataFrame, **normalizers: Callable[[str], str]) -> DataFrame:
    """Apply a normalizer from ``functions.text`` to each column, passed as ``column=normalizer``."""
    return rows.withColumns(
        column_mapping(
            **{column: normalize(column) for column, normalize in normalizers.items()}
        )
    )


def cast_strict(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast strings to dates and decimals. Blanks become null; malformed values fail jobs that use the column."""
    return rows.withColumns(
        column_mapping(
            **{
                column: parse_or_fail(column, data_type)
                for column, data_type in types.items()
            }
        )
    )


def cast_lenient(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Like ``cast_strict``, but malformed values become null. Intended for historical data that cannot be fixed."""
    return rows.withColumns(
        column_mapping(
            **{
                column: parse_or_null(column, data_type)
                for column, data_type in types.items()
            }
        )
    )


def clean_email(customers: DataFrame) -> DataFrame:
    """Set invalid ``email`` values to null and preserve the trimmed source value in ``email_raw``."""
    trimmed = trim_to_null("email")
    return customers.withColumns(
        column_mapping(
            email=f"if({is_email(trimmed)}, {trimmed}, NULL)", email_raw=trimmed
        )
    )


def convert_currency(
    invoices: DataFrame, eur_rates: Mapping[str, Decimal]
) -> DataFrame:
    """Add ``fx_rate_to_eur`` and ``amount_eur``. Amounts are rounded per invoice, before any aggregation."""
    return invoices.withColumns(
        column_mapping(
            fx_rate_to_eur=fixed_rate("currency", eur_rates),
            amount_eur=convert_to_eur("amount", "currency", eur_rates),
        )
    )
