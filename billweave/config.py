"""Billing domain constants and run configuration."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, timedelta
from decimal import Decimal

# Plans in ascending price order, and the statuses that the billing system may export.
PLANS = ("starter", "growth", "scale")
SUBSCRIPTION_STATUSES = ("active", "paused", "cancelled")
INVOICE_STATUSES = ("paid", "failed", "open")

# Subscription states at the cutoff, in priority order. A customer's status is their highest-priority state.
SUBSCRIPTION_STATES = (
    "active",
    "pending_cancellation",
    "paused",
    "pending",
    "cancelled",
)
NO_SUBSCRIPTION = "no_eligible_subscription"
CUSTOMER_STATUSES = (*SUBSCRIPTION_STATES, NO_SUBSCRIPTION)

# The reporting currency and the default exchange rates, in euros per unit of each supported currency.
REPORTING_CURRENCY = "EUR"
DEFAULT_EUR_RATES = {"EUR": Decimal("1"), "SEK": Decimal("0.087")}

# Report labels for a missing country or currency, and for subtotal rows.
UNKNOWN_LABEL = "??"
TOTAL_LABEL = "all"


@dataclass(frozen=True)
class BillingConfig:
    """Run parameters. Results never depend on the current time, so reruns are deterministic.

    Attributes:
        cutoff: Last day of the reporting period, inclusive.
        eur_rates: Euros per unit by upper-case currency code; other currencies are quarantined.
    """

    cutoff: date = date(2026, 7, 28)
    eur_rates: Mapping[str, Decimal] = field(default_factory=DEFAULT_EUR_RATES.copy)

    def __post_init__(self) -> None:
        if not self.eur_rates:
            raise ValueError("at least one exchange rate is required")
        for currency, rate in self.eur_rates.items():
            if not currency or currency != currency.strip().upper():
                raise ValueError(
                    f"currency {currency!r} must be an upper-case code without padding"
                )
            if not isinstance(rate, Decimal):
                raise TypeError(
                    f"the rate of {currency} must be a Decimal, since floats lose cents"
                )
            if not rate.is_finite() or rate <= 0 or rate != round(rate, 8):
                raise ValueError(
                    f"the rate of {currency} must be positive, with at most 8 decimals"
                )

    def to_json(self) -> dict:
        """Serialize to a JSON-compatible dict that ``from_json`` restores losslessly."""
        rates = {currency: str(rate) for currency, rate in self.eur_rates.items()}
        return {"cutoff": self.cutoff.isoformat(), "eur_rates": rates}

    @classmethod
    def from_json(cls, settings: Mapping) -> "BillingConfig":
        """Deserialize a config from the output of ``to_json``."""
        rates = {
            currency: Decimal(rate) for currency, rate in settings["eur_rates"].items()
        }
        return cls(date.fromisoformat(settings["cutoff"]), rates)

    @property
    def cutoff_month(self) -> date:
        """First day of the last reporting month, which may be incomplete."""
        return self.cutoff.replace(day=1)

    @property
    def last_complete_month(self) -> date:
        """First day of the latest month that has ended by the cutoff."""
        first_incomplete_month = (self.cutoff + timedelta(days=1)).replace(day=1)
        return (first_incomplete_month - timedelta(days=1)).replace(day=1)


DEFAULT_CONFIG = BillingConfig()
