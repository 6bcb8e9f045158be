"""Tests for parsing and validating raw string values."""

from datetime import date
from decimal import Decimal

import pytest

from billweave.config import BillingConfig
from billweave.functions.dates import from_micros, shift_months, to_micros
from billweave.functions.expressions import literal
from billweave.functions.text import is_email, is_malformed, parse_or_null
from billweave.operators.reshape import create_literal_table
from billweave.schemas import DATE, PRICE
from tests.rows import texts


def evaluate(spark, expression: str, values) -> dict:
    df = create_literal_table(spark, "value string", [[value] for value in values])
    return dict(texts(df.selectExpr("value", f"{expression} AS result")))


def test_date_parsing_requires_valid_iso_dates(spark):
    valid = {
        "2024-02-29": "2024-02-29",
        "  2026-07-28 ": "2026-07-28",
        "0001-01-01": "0001-01-01",
        " ": None,
    }
    malformed = [
        "2024",
        "2024-03",
        "2024-3-5",
        "2023-02-29",
        "0000-01-01",
        "2024-03-05 junk",
        "2024-03-05\n",
    ]
    malformed += ["\t2024-03-05", "٢٠٢٤-٠٣-٠٥", "05.03.2024"]
    assert evaluate(spark, parse_or_null("value", DATE), valid) == valid
    results = evaluate(spark, is_malformed("value", DATE), [*valid, *malformed])
    assert results == dict.fromkeys(valid, False) | dict.fromkeys(malformed, True)


def test_decimal_parsing_requires_plain_notation_and_rounds_half_away_from_zero(spark):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004": "0.00",
        " +7 ": "7.00",
        "99999999.994": "99999999.99",
    }
    valid |= {"0" * 50 + "1": "1.00", "1." + "4" * 50: "1.44", "": None}
    malformed = [
        "1e3",
        ".5",
        "5.",
        "1,5",
        "NaN",
        "- 1",
        "99999999.995",
        "1" * 50,
        "1\t",
    ]
    assert evaluate(spark, parse_or_null("value", PRICE), valid) == valid
    results = evaluate(spark, is_malformed("value", PRICE), [*valid, *malformed])
    assert results == dict.fromkeys(valid, False) | dict.fromkeys(malformed, True)


def test_email_validation(spark):
    # All addresses are synthetic test data.
    valid = ["sam@example.com", "ü@ü.ü", "a@..b", "a@b.c."]
    invalid = [
        "x y@z.io",
        "x@@z.io",
        "x@z",
        "x@.io",
        "x@z.",
        "@z.io",
        "x@z.io\n",
        "x\v@z.io",
        " x@z.io",
        "",
    ]
    results = evaluate(spark, is_email("value"), valid + invalid)
    assert results == dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "line\nbreak",
        "100%_\\%",
        date(1, 2, 3),
        Decimal("1E-8"),
        -5,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_timestamp_conversion_ignores_session_time_zone_dst_gap(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    micros = to_micros("TIMESTAMP_NTZ'2026-03-29 02:30:00.000001'")
    converted = (
        spark.range(1).selectExpr(micros, f"string({from_micros(micros)})").first()
    )
    assert tuple(converted) == (1_774_751_400_000_001, "2026-03-29 02:30:00.000001")


def test_month_arithmetic():
    assert shift_months(date(2026, 5, 31), -3) == date(2026, 2, 28)
    assert shift_months(date(2025, 12, 15), 1) == date(2026, 1, 15)
    assert BillingConfig(date(2026, 7, 30)).last_complete_month == date(2026, 6, 1)
    assert BillingConfig(date(2026, 7, 31)).last_complete_month == date(2026, 7, 1)


@pytest.mark.parametrize(
    "rates",
    [
        {},
        {"sek": Decimal(1)},
        {"SEK": 0.087},
        {"SEK": Decimal(0)},
        {"SEK": Decimal("0.000000001")},
    ],
)
def test_config_rejects_invalid_exchange_rates(rates):
    with pytest.raises((TypeError, ValueError)):
        BillingConfig(eur_rates=rates)
