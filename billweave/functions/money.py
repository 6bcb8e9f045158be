"""Exact decimal arithmetic for monetary amounts. Only ratios use floating point."""

from collections.abc import Mapping
from decimal import Decimal

from billweave.functions.expressions import literal
from billweave.schemas import MONEY, RATE


def round_money(expression: str) -> str:
    """Round to cents, half away from zero."""
    return f"CAST({expression} AS {MONEY})"


def money_or_zero(expression: str) -> str:
    """Cast to the money type, replacing null with 0."""
    return round_money(f"coalesce({expression}, 0)")


def money_sum(expression: str, where: str | None = None) -> str:
    """Sum amounts over the rows matching ``where``, returning 0 if there are none.

    The sum uses integer cents because Spark would widen a decimal sum beyond 64 bits, which makes
    aggregation and shuffles much slower.
    """
    cents = f"bigint(({expression}) * 100)"
    return round_money(
        f"coalesce(sum({f'if({where}, {cents}, 0)' if where else cents}), 0) * 0.01"
    )


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS double), CAST({denominator} AS double))"


def fixed_rate(currency: str, eur_rates: Mapping[str, Decimal]) -> str:
    """Look up the exchange rate in euros per unit; null if the currency has no rate."""
    return _case_by_currency(
        currency,
        {code: f"CAST({literal(rate)} AS {RATE})" for code, rate in eur_rates.items()},
    )


def convert_to_eur(amount: str, currency: str, eur_rates: Mapping[str, Decimal]) -> str:
    """Convert an amount to euros at the fixed rate, rounded to cents; null if the currency has no rate."""
    return _case_by_currency(
        currency,
        {
            code: round_money(amount if rate == 1 else f"{amount} * {literal(rate)}")
            for code, rate in eur_rates.items()
        },
    )


def _case_by_currency(currency: str, values: Mapping[str, str]) -> str:
    branches = " ".join(
        f"WHEN {literal(code)} THEN {value}" for code, value in values.items()
    )
    return f"CASE {currency} {branches} END"
