"""Streaming versions of staging and the monthly marts. Late-arriving rows are never dropped."""

from pyspark.sql import DataFrame

from billweave.config import DEFAULT_CONFIG, BillingConfig
from billweave.functions.dates import month_of
from billweave.functions.expressions import aliased_columns
from billweave.functions.money import money_sum
from billweave.operators.reshape import sum_by_key, union_by_name
from billweave.operators.sieve import possible_matches
from billweave.plans.invoices import (
    classify_invoices,
    match_subscriptions,
    quarantine,
    stage_invoices,
    parse_invoices,
)
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import (
    attribute_revenue,
    churn_totals,
    plan_weights,
    subscription_totals,
)
from billweave.plans.subscriptions import churn_date, filter_valid_subscriptions
from billweave.schemas import MONEY, SUBSCRIPTION_COLUMNS
from billweave.sources.period_log import TimePartitionedLog
from billweave.sources.scratch import materialize
from billweave.sources.store import Store, Update
from billweave.streaming.job import StreamJob, write_unseen_rows


class InvoiceClassification(StreamJob):
    """Appends incoming raw invoices to ``stg_invoices``, or to ``rej_invoices`` with a reject reason."""

    def __init__(self, store: Store, ledger: Ledger) -> None:
        super().__init__(store)
        self._eur_rates = ledger.config.eur_rates
        self._known_ids = materialize(ledger.subscription_ids)

    def update(self, batch: DataFrame) -> Update:
        classified_df = classify_invoices(
            match_subscriptions(parse_invoices(batch, self._eur_rates), self._known_ids)
        )
        classified_df.persist()
        try:
            outputs = {
                "stg_invoices": stage_invoices(classified_df),
                "rej_invoices": quarantine(classified_df),
            }
            return Update(appending=self.store.write_all(outputs))
        finally:
            classified_df.unpersist()

    def result(self) -> DataFrame:
        """Return invoice counts and EUR totals by month and ``disposition`` (a reject reason or ``usable``)."""
        schema = f"invoice_date date, amount_eur {MONEY}, reject_reason string"
        invoices_df = union_by_name(
            self.store.read_or_empty(name, schema)
            for name in ("stg_invoices", "rej_invoices")
        )
        return invoices_df.groupBy(
            *aliased_columns(
                disposition="coalesce(reject_reason, 'usable')",
                invoice_month=month_of("invoice_date"),
            )
        ).agg(*aliased_columns(invoices="count(*)", amount_eur=money_sum("amount_eur")))


class MrrByPlan(StreamJob):
    """Incrementally aggregates billed revenue by month and plan from incoming raw invoices.

    An exact distinct count requires retaining each month's paying subscriptions indefinitely. That state is
    about one row per invoice, so it is partitioned by quarter and each batch reads only the affected quarters.
    """

    _PAYER = ["subscription_id", "invoice_month", "plan_name"]
    _PAYMENTS_SCHEMA = f"subscription_id string, invoice_month date, plan_name string, paid_eur {MONEY}, paid_invoices bigint"
    _RESULT_SCHEMA = f"revenue_month date, plan_name string, mrr_eur {MONEY}, paid_invoices bigint, paying_subscriptions bigint"

    def __init__(self, store: Store, ledger: Ledger) -> None:
        super().__init__(store)
        self._config = ledger.config
        self._weights = materialize(plan_weights(ledger.stg_subscriptions))
        self._payments = TimePartitionedLog(
            store, "payments", self._PAYMENTS_SCHEMA, _quarter_key("invoice_month")
        )

    def update(self, batch: DataFrame) -> Update:
        parsed_df = parse_invoices(batch, self._config.eur_rates)
        totals_df = subscription_totals(
            parsed_df, self._config.cutoff, ["invoice_month"]
        ).filter("paid_invoices > 0")
        new_partitions = self._payments.write(
            attribute_revenue(totals_df, self._weights).hint(
                "rebalance", "invoice_month"
            )
        )
        payments_df = self._payments.scan(new_partitions.values())

        history_df = possible_matches(
            self._payments.read(new_partitions), payments_df, self._PAYER
        )
        already_counted_df = (
            history_df.select(*self._PAYER)
            .distinct()
            .join(payments_df, self._PAYER, "left_semi")
        )
        key_exprs = ("invoice_month AS revenue_month", "plan_name")
        updated_df = sum_by_key(
            ["revenue_month", "plan_name"],
            self.result(),
            payments_df.selectExpr(
                *key_exprs,
                "paid_eur AS mrr_eur",
                "paid_invoices",
                "1 AS paying_subscriptions",
            ),
            already_counted_df.selectExpr(*key_exprs, "-1 AS paying_subscriptions"),
        )
        return Update(
            replacing={"mrr_by_plan": updated_df},
            appending=self._payments.appending(new_partitions),
        )

    def result(self) -> DataFrame:
        """Return one row per month and plan with revenue."""
        return self.store.read_or_empty("mrr_by_plan", self._RESULT_SCHEMA)


class ChurnByPlan(StreamJob):
    """Incrementally aggregates churn by month and plan from incoming raw subscriptions, ignoring duplicates.

    Only churned rows are retained for deduplication, since duplicates of other rows do not affect the result.
    """

    _RESULT_SCHEMA = f"churn_month date, plan_name string, churned_subscriptions bigint, churned_mrr_eur {MONEY}"

    def __init__(self, store: Store, config: BillingConfig = DEFAULT_CONFIG) -> None:
        super().__init__(store)
        self._cutoff = config.cutoff

    def update(self, batch: DataFrame) -> Update:
        raw_df = batch.selectExpr(
            *SUBSCRIPTION_COLUMNS,
            f"struct({', '.join(SUBSCRIPTION_COLUMNS)}) AS exported",
        )
        state_columns = ("exported", "plan_name", "monthly_price", "status", "end_date")
        valid_df = filter_valid_subscriptions(raw_df).select(*state_columns)
        churned_df = valid_df.filter(f"{churn_date(self._cutoff)} IS NOT NULL")
        churn_log = TimePartitionedLog(
            self.store, "churned", churned_df.schema.toDDL(), _quarter_key("end_date")
        )
        new_partitions = write_unseen_rows(churned_df, churn_log)
        batch_totals_df = churn_totals(
            churn_log.scan(new_partitions.values()), self._cutoff, ["plan_name"]
        )
        updated_df = sum_by_key(
            ["churn_month", "plan_name"], batch_totals_df, self.result()
        )
        return Update(
            replacing={"churn_by_plan": updated_df},
            appending=churn_log.appending(new_partitions),
        )

    def result(self) -> DataFrame:
        """Return one row per month and plan with churn."""
        return self.store.read_or_empty("churn_by_plan", self._RESULT_SCHEMA)


def _quarter_key(date_column: str) -> str:
    return f"10 * year({date_column}) + quarter({date_column})"
