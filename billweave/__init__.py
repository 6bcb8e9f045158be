"""Subscription billing analytics on Spark: validated revenue, LTV and churn metrics from raw exports."""

from billweave.config import BillingConfig
from billweave.plans.ledger import Ledger

__all__ = ["BillingConfig", "Ledger"]
