"""Dependency graph of the billing model's relations."""

from collections.abc import Callable, Collection, Mapping
from dataclasses import replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.operators.reshape import grand_totals, union_by_name
from billweave.operators.skew import HotKeys
from billweave.plans import customers, invoices, revenue, subscriptions
from billweave.session import run_concurrently
from billweave.sources.scratch import materialize
from billweave.sources.tables import read_table

# Relations exposed by the warehouse, grouped by layer.
STAGING = (
    "base_subscriptions",
    "base_invoices",
    "stg_customers",
    "stg_subscriptions",
    "stg_invoices",
    "int_paid_invoices",
    "int_month_spine",
)
QUARANTINE = ("rej_subscriptions", "rej_invoices")
MARTS = ("fct_mrr_monthly_by_plan", "dim_customer_ltv", "fct_churn_monthly")
LAYERS = {"staging": STAGING, "quarantine": QUARANTINE, "marts": MARTS}


class Ledger:
    """Expose each relation derived from a set of exports as a lazy DataFrame attribute of the same name.

    Args:
        read_raw: Returns ``raw_customers``, ``raw_subscriptions`` or ``raw_invoices`` by name. It
            is called only for the tables that are needed.
        config: Cutoff date and exchange rates.
        precomputed: Relations that are already computed. They override the definitions below and
            are also used by downstream relations.
        hot_subscriptions: Hot subscription ids in the invoices; detected by sampling if omitted.
    """

    def __init__(
        self,
        read_raw: Callable[[str], DataFrame],
        config: BillingConfig = DEFAULT_CONFIG,
        precomputed: Mapping[str, DataFrame] | None = None,
        hot_subscriptions: HotKeys | None = None,
    ) -> None:
        self.config = config
        self.hot_subscriptions = hot_subscriptions or HotKeys(
            lambda: self.typed_invoices, ["subscription_id"]
        )
        self._read_raw = read_raw
        self._stored = dict(precomputed or {})
        vars(self).update(self._stored)

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, config: BillingConfig = DEFAULT_CONFIG
    ) -> "Ledger":
        """Create a ledger from a directory of Parquet exports."""
        return cls(partial(read_table, spark, data_dir), config)

    @classmethod
    def of(
        cls, raw_tables: Mapping[str, DataFrame], config: BillingConfig = DEFAULT_CONFIG
    ) -> "Ledger":
        """Create a ledger from raw DataFrames keyed by table name."""
        return cls(raw_tables.__getitem__, config)

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def stores_any(self, *names: str) -> bool:
        """Return whether any of the named relations is precomputed."""
        return not self._stored.keys().isdisjoint(names)

    def at(self, cutoff: date) -> "Ledger":
        """Return a ledger over the same exports with a different cutoff."""
        return Ledger(self._read_raw, replace(self.config, cutoff=cutoff))

    def under(self, config: BillingConfig, outdated: Collection[str]) -> "Ledger":
        """Return a ledger over the same exports with a new config, keeping precomputed relations not in ``outdated``."""
        return Ledger(
            self._read_raw,
            config,
            {name: self[name] for name in self._stored if name not in outdated},
        )

    def using(self, precomputed: Mapping[str, DataFrame]) -> "Ledger":
        """Return a copy with additional precomputed relations."""
        hot_subscriptions = (
            None if "raw_invoices" in precomputed else self.hot_subscriptions
        )
        return Ledger(
            self._read_raw,
            self.config,
            {**self._stored, **precomputed},
            hot_subscriptions,
        )

    def spreading(self, hot_subscriptions: HotKeys) -> "Ledger":
        """Return a copy that uses the given hot subscriptions instead of sampling its own."""
        return Ledger(self._read_raw, self.config, self._stored, hot_subscriptions)

    def computing_once(self, *names: str) -> "Ledger":
        """Return a copy with the named relations materialized to scratch storage, for jobs that reuse them."""
        pending = {name: self[name] for name in names if name not in self._stored}
        return self.using(
            run_concurrently(
                self[names[0]].sparkSession, lambda _, df: materialize(df), pending
            )
        )

    def summed_once(self) -> "Ledger":
        """Return a copy with the invoice aggregates needed by the marts and layer counts materialized."""
        aggregate_names = (
            "subscription_billing",
            "fct_mrr_monthly_by_plan",
            "int_month_spine",
        )
        return self.computing_once("base_subscriptions").computing_once(
            *aggregate_names
        )

    def revenue_rows(self, *attributes: str) -> DataFrame:
        """Return valid invoices with their subscription's ``attributes``, ready for revenue aggregation.

        Summing ``paid_eur`` and ``paid_invoices`` gives the totals of ``int_paid_invoices``.
        """
        return revenue.revenue_per_invoice(
            self.typed_invoices, self.stg_subscriptions, self.config.cutoff, attributes
        )

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self._read_raw("raw_customers")

    @cached_property
    def raw_subscriptions(self) -> DataFrame:
        return self._read_raw("raw_subscriptions")

    @cached_property
    def raw_invoices(self) -> DataFrame:
        return self._read_raw("raw_invoices")

    @cached_property
    def base_subscriptions(self) -> DataFrame:
        return subscriptions.classify_subscriptions(self.raw_subscriptions)

    @cached_property
    def stg_subscriptions(self) -> DataFrame:
        return subscriptions.stage_subscriptions(
            self.base_subscriptions, self.config.cutoff
        )

    @cached_property
    def rej_subscriptions(self) -> DataFrame:
        return invoices.quarantine(self.base_subscriptions)

    @cached_property
    def subscription_ids(self) -> DataFrame:
        return subscriptions.count_rows_per_id(self.base_subscriptions)

    @cached_property
    def typed_invoices(self) -> DataFrame:
        """Parsed invoices. Reuses precomputed ``matched_invoices`` if available, since it holds the same rows."""
        if "matched_invoices" in self._stored:
            return self.matched_invoices.drop("usable_rows", "rejected_rows")
        return invoices.parse_invoices(self.raw_invoices, self.config.eur_rates)

    @cached_property
    def matched_invoices(self) -> DataFrame:
        return invoices.match_subscriptions(
            self.typed_invoices, self.subscription_ids, self.hot_subscriptions
        )

    @cached_property
    def base_invoices(self) -> DataFrame:
        return invoices.classify_invoices(self.matched_invoices)

    @cached_property
    def stg_invoices(self) -> DataFrame:
        return invoices.stage_invoices(self.base_invoices)

    @cached_property
    def rej_invoices(self) -> DataFrame:
        return invoices.quarantine(self.base_invoices)

    @cached_property
    def placed_invoices(self) -> DataFrame:
        """Union of staged and quarantined invoices, computed in a single pass unless either is precomputed."""
        if self.stores_any("stg_invoices", "rej_invoices"):
            return union_by_name([self.stg_invoices, self.rej_invoices])
        return self.base_invoices

    @cached_property
    def stg_customers(self) -> DataFrame:
        return customers.stage_customers(
            self.raw_customers, self.base_subscriptions, self.config.cutoff
        )

    @cached_property
    def int_paid_invoices(self) -> DataFrame:
        return revenue.paid_invoices(
            self.typed_invoices,
            self.stg_subscriptions,
            self.config.cutoff,
            self.hot_subscriptions,
        )

    @cached_property
    def int_month_spine(self) -> DataFrame:
        return revenue.month_spine(
            self.stg_subscriptions, self.typed_invoices, self.config.cutoff
        )

    @cached_property
    def subscription_billing(self) -> DataFrame:
        return invoices.billing_per_subscription(
            self.typed_invoices, self.subscription_ids, self.config.cutoff
        )

    @cached_property
    def owner_totals(self) -> DataFrame:
        return customers.owner_totals(
            self.base_subscriptions, self.subscription_billing, self.config.cutoff
        )

    @cached_property
    def fct_mrr_monthly_by_plan(self) -> DataFrame:
        return revenue.mrr_by_plan(
            self.typed_invoices,
            self.stg_subscriptions,
            self.config.cutoff,
            self.hot_subscriptions,
        )

    @cached_property
    def dim_customer_ltv(self) -> DataFrame:
        return customers.customer_ltv(self.stg_customers, self.owner_totals)

    @cached_property
    def fct_churn_monthly(self) -> DataFrame:
        return revenue.churn_monthly(
            self.stg_subscriptions, self.int_month_spine, self.config.cutoff
        )

    @cached_property
    def layer_counts(self) -> DataFrame:
        """Single-row summary of raw, staged and rejected row counts for customers, subscriptions and invoices."""
        return grand_totals(
            self.raw_customers.selectExpr("1 AS raw_c"),
            self.raw_subscriptions.selectExpr("1 AS raw_s"),
            self.stg_customers.selectExpr("1 AS stg_c"),
            self.stg_subscriptions.selectExpr(
                "1 AS stg_s",
                "int(subscription_state = 'pending_cancellation') AS scheduled",
            ),
            self.rej_subscriptions.selectExpr("1 AS rej_s"),
            self.subscription_billing.selectExpr(
                "exported AS raw_i",
                "staged AS stg_i",
                "rejected AS rej_i",
                "staged_paid * usable_rows AS paid",
            ),
        ).selectExpr(
            "raw_c",
            "raw_s",
            "raw_i",
            "stg_c",
            "stg_s",
            "stg_i",
            "rej_s",
            "rej_i",
            "paid",
            "scheduled",
        )
