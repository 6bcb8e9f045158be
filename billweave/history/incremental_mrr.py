"""Incrementally update the revenue mart from invoice changes, without a full rebuild.

Every valid invoice is recorded as a posting in an append-only table. A change reverses the invoice's
existing postings and posts its new state, and only the affected months and plans are upserted into
the mart. Existing postings are prefiltered to the batch's invoices and subscriptions before any
shuffle. When several batches are pending, they share these scans and are then applied and published
one at a time.
"""

from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from billweave.config import BillingConfig
from billweave.functions.expressions import (
    PRECEDING_ROWS_FRAME,
    column_mapping,
    literal,
    aliased_columns,
    is_in,
    over,
)
from billweave.functions.money import round_money, money_sum
from billweave.history.changes import (
    ARRIVAL_MONTH,
    LATEST_CHANGE_SCHEMA,
    PendingMonth,
    latest_changes,
    pending_months,
)
from billweave.operators.reshape import fill_missing_months, union_by_name
from billweave.operators.sieve import possible_matches
from billweave.operators.skew import hint_shuffle_join, adaptive_skew_join
from billweave.plans.invoices import HAS_NO_DEFECT, is_revenue, parse_invoices
from billweave.plans.ledger import Ledger
from billweave.plans.revenue import (
    attribute_revenue,
    earliest_start_months,
    plan_weights,
)
from billweave.schemas import MONEY
from billweave.sources.keyed_table import UpsertTable
from billweave.sources.scratch import materialize
from billweave.sources.store import Store, Written

_SUBSCRIPTION_MONTH_KEYS = ["subscription_id", "invoice_month"]
_MART_KEYS = ["revenue_month", "plan_name"]

# `anchors` counts the records that qualify a month for reporting: valid invoices and a plan's earliest start.
_MART_SCHEMA = (
    f"revenue_month date, plan_name string, mrr_eur {MONEY}, paid_invoices bigint, "
    "paying_subscriptions bigint, anchors bigint, revision bigint"
)


class IncrementalMrr:
    """A persisted revenue mart and its underlying postings. Subscriptions and config are fixed at initialization."""

    def __init__(self, store: Store) -> None:
        self.store = store
        self._mart = UpsertTable(
            store, "mrr_by_plan", _MART_SCHEMA, _MART_KEYS, "revision"
        )

    @property
    def config(self) -> BillingConfig:
        """The cutoff and exchange rates that the mart was initialized with."""
        return BillingConfig.from_json(self.store.notes["config"])

    def initialize(self, ledger: Ledger) -> None:
        """Build and publish the initial mart from the ledger if it does not exist yet."""
        if self._mart.name in self.store:
            return
        staged_tables = self.store.write_all(
            {
                "postings": _postings(ledger.typed_invoices, ledger.config),
                "weights": plan_weights(ledger.stg_subscriptions),
            }
        )
        subscription_months = _aggregate_postings(
            self.store.scan(staged_tables["postings"]), _SUBSCRIPTION_MONTH_KEYS
        ).selectExpr("*", "int(paid_invoices > 0) AS payers")
        plan_starts = earliest_start_months(
            ledger.stg_subscriptions, ["plan_name"]
        ).selectExpr("*", "1 AS invoices")
        plan_revenue = union_by_name(
            [
                attribute_revenue(
                    subscription_months, self.store.scan(staged_tables["weights"])
                ),
                plan_starts,
            ]
        )
        mart = self.store.write(
            self._mart.name, self._summed(_as_mart_rows(plan_revenue))
        )
        self.store.publish(
            {**staged_tables, self._mart.name: mart, "starting_mart": mart},
            config=ledger.config.to_json(),
        )

    def apply(self, changes: DataFrame, **progress) -> None:
        """Atomically apply one batch and record ``progress``. Stale changes are ignored."""
        store = self.store
        new_changes = store.write(
            "applied_changes", self._not_yet_overtaken(latest_changes(changes))
        )
        if not new_changes.rows:
            store.publish(**progress)
            return
        single_batch = store.scan(new_changes).select(
            "*", *aliased_columns(batch="0", next_batch="int(NULL)", is_first="true")
        )
        postings = store.write(
            "postings", self._corrections(single_batch).drop("batch")
        )
        self._book(
            new_changes,
            postings,
            self._deltas(store.scan(postings).selectExpr("*", "0 AS batch")),
            progress,
        )

    def catch_up(self, feed: DataFrame) -> None:
        """Apply all pending months of the change feed."""
        pending = list(pending_months(feed, self.store))
        backlog = self._backlog(feed, pending) if len(pending) > 1 else None
        for month, changes, progress in pending:
            if backlog:
                self._book(
                    *(
                        df.filter(f"batch = {literal(month)}").drop("batch")
                        for df in backlog
                    ),
                    progress,
                )
            else:
                self.apply(changes, **progress)

    def mart(self) -> DataFrame:
        """Return the current mart, equivalent to a full rebuild, with ``change_eur`` since initialization."""
        last_month = self.config.cutoff_month
        current = self._mart.read().filter("anchors > 0").drop("anchors", "revision")
        baseline = self.store.read("starting_mart").selectExpr(
            *_MART_KEYS, "mrr_eur AS starting_eur"
        )
        return (
            fill_missing_months(current, "revenue_month", last_month, by=["plan_name"])
            .join(baseline, _MART_KEYS, "left")
            .selectExpr(
                *current.columns,
                f"{round_money('mrr_eur - coalesce(starting_eur, 0)')} AS change_eur",
            )
        )

    def _backlog(
        self, feed: DataFrame, pending: Sequence[PendingMonth]
    ) -> tuple[DataFrame, ...] | None:
        """Compute the new changes, postings and deltas for several months, with the arrival month as ``batch``.

        Return None on a malformed value, so the caller can apply months individually and publish the earlier ones.
        """
        month_filter = is_in("batch", [batch.month for batch in pending])
        pending_changes = feed.select(
            "*", *aliased_columns(batch=ARRIVAL_MONTH)
        ).filter(month_filter)
        new_changes = materialize(
            _drop_stale_changes(
                self._not_yet_overtaken(latest_changes(pending_changes, ["batch"]))
            ),
            "batch",
        )
        try:
            postings = materialize(self._corrections(new_changes), "batch")
        except PySparkException as error:
            if error.getCondition() != "USER_RAISED_EXCEPTION":
                raise
            return None
        return (
            new_changes.drop("is_first", "next_batch"),
            postings,
            materialize(self._deltas(postings)),
        )

    def _book(
        self,
        new_changes: DataFrame | Written,
        postings: DataFrame | Written,
        deltas: DataFrame,
        progress: dict,
    ) -> None:
        mart_updates = self._summed(
            union_by_name([self._mart.read(), _as_mart_rows(deltas)])
        )
        overwrites, appends = self._mart.upsert(mart_updates)
        self.store.publish(
            overwrites,
            {**appends, "applied_changes": new_changes, "postings": postings},
            **progress,
        )

    def _not_yet_overtaken(self, latest: DataFrame) -> DataFrame:
        applied_changes = self.store.read_or_empty(
            "applied_changes", LATEST_CHANGE_SCHEMA
        )
        candidates = possible_matches(applied_changes, latest, ["invoice_key"])
        max_applied_ids = candidates.groupBy("invoice_key").agg(
            *aliased_columns(applied_id="max(change_id)")
        )
        with_applied_id = latest.join(max_applied_ids, "invoice_key", "left")
        return with_applied_id.filter(
            "applied_id IS NULL OR change_id > applied_id"
        ).drop("applied_id")

    def _corrections(self, new_changes: DataFrame) -> DataFrame:
        """Compute the net postings per ``batch`` that adjust changed invoices from their posted to their new state.

        An invoice's first change reverses its stored postings; each later change reverses the previous change.
        """

        def to_postings(changes: DataFrame) -> DataFrame:
            return _postings(
                parse_invoices(changes.filter("NOT deleted"), self.config.eur_rates),
                self.config,
                "batch",
            )

        changed_ids = new_changes.filter("is_first").selectExpr(
            "invoice_key AS invoice_id", "batch"
        )
        candidates = possible_matches(
            self.store.read("postings"), changed_ids, ["invoice_id"]
        )
        stored_postings = adaptive_skew_join(
            _aggregate_postings(candidates, ["invoice_id", *_SUBSCRIPTION_MONTH_KEYS]),
            hint_shuffle_join(changed_ids),
            ["invoice_id"],
        )
        superseded_postings = to_postings(
            new_changes.filter("next_batch IS NOT NULL").withColumns(
                column_mapping(batch="next_batch")
            )
        )
        reversals = union_by_name([stored_postings, superseded_postings]).withColumns(
            column_mapping(
                invoices="-invoices",
                paid_invoices="-paid_invoices",
                paid_eur="-paid_eur",
            )
        )
        net_postings = _aggregate_postings(
            union_by_name([reversals, to_postings(new_changes)]),
            ["batch", "invoice_id", *_SUBSCRIPTION_MONTH_KEYS],
        )
        return net_postings.filter(
            "invoices <> 0 OR paid_invoices <> 0 OR paid_eur <> 0"
        )

    def _deltas(self, corrections: DataFrame) -> DataFrame:
        """Aggregate corrections into deltas per ``batch``, month and plan."""
        by_plan = attribute_revenue(
            self._cell_changes(corrections), self.store.read("weights")
        )
        return _aggregate_postings(
            by_plan, ["batch", "invoice_month", "plan_name"], payers="sum(payers)"
        )

    def _cell_changes(self, corrections: DataFrame) -> DataFrame:
        """Sum corrections per ``batch``, subscription and month; ``payers`` is 1 if newly paying, -1 if no longer."""
        candidates = possible_matches(
            self.store.read("postings"), corrections, _SUBSCRIPTION_MONTH_KEYS
        )
        stored_counts = _aggregate_postings(
            candidates, _SUBSCRIPTION_MONTH_KEYS
        ).selectExpr(*_SUBSCRIPTION_MONTH_KEYS, "paid_invoices AS paid_as_stored")
        prior_batches_sum = f"sum(paid_invoices) {over(_SUBSCRIPTION_MONTH_KEYS, ['batch'], PRECEDING_ROWS_FRAME)}"
        return (
            _aggregate_postings(corrections, [*_SUBSCRIPTION_MONTH_KEYS, "batch"])
            .join(hint_shuffle_join(stored_counts), _SUBSCRIPTION_MONTH_KEYS, "left")
            .select(
                "*",
                *aliased_columns(
                    paid_before=f"coalesce(paid_as_stored, 0) + coalesce({prior_batches_sum}, 0)"
                ),
            )
            .selectExpr(
                "*",
                "int(paid_before + paid_invoices > 0) - int(paid_before > 0) AS payers",
            )
        )

    def _summed(self, rows: DataFrame) -> DataFrame:
        """Aggregate ``rows`` into a new revision for each month and plan with unapplied deltas (null ``revision``)."""
        count_aggs = {
            name: f"coalesce(sum({name}), 0)"
            for name in ("paid_invoices", "paying_subscriptions", "anchors")
        }
        totals = rows.groupBy(*_MART_KEYS).agg(
            *aliased_columns(
                mrr_eur=money_sum("mrr_eur"),
                **count_aggs,
                affected="bool_or(revision IS NULL)",
            )
        )
        return (
            totals.filter("affected")
            .drop("affected")
            .selectExpr("*", f"{self.store.version + 1}L AS revision")
        )


def _drop_stale_changes(latest: DataFrame) -> DataFrame:
    """Drop changes superseded in an earlier ``batch``, then add ``is_first`` and ``next_batch`` per invoice."""
    invoice_window = over(["invoice_key"], ["batch"])
    preceding_window = over(["invoice_key"], ["batch"], PRECEDING_ROWS_FRAME)
    with_earlier_id = latest.select(
        "*", *aliased_columns(earlier_id=f"max(change_id) {preceding_window}")
    )
    new_changes = with_earlier_id.filter(
        "earlier_id IS NULL OR change_id > earlier_id"
    ).drop("earlier_id")
    return new_changes.select(
        "*",
        *aliased_columns(
            is_first=f"lag(batch) {invoice_window} IS NULL",
            next_batch=f"lead(batch) {invoice_window}",
        ),
    )


def _postings(
    typed_invoices: DataFrame, config: BillingConfig, *extra_columns: str
) -> DataFrame:
    is_paid = is_revenue(config.cutoff)
    measures = aliased_columns(
        invoices="1L",
        paid_invoices=f"bigint({is_paid})",
        paid_eur=f"if({is_paid}, amount_eur, 0)",
    )
    return typed_invoices.filter(HAS_NO_DEFECT).select(
        *extra_columns, "invoice_id", *_SUBSCRIPTION_MONTH_KEYS, *measures
    )


def _aggregate_postings(
    postings: DataFrame, keys: list[str], **extra_aggs: str
) -> DataFrame:
    return postings.groupBy(*keys).agg(
        *aliased_columns(
            invoices="sum(invoices)",
            paid_invoices="sum(paid_invoices)",
            paid_eur=money_sum("paid_eur"),
            **extra_aggs,
        )
    )


def _as_mart_rows(plan_revenue: DataFrame) -> DataFrame:
    return plan_revenue.selectExpr(
        "invoice_month AS revenue_month",
        "plan_name",
        "paid_eur AS mrr_eur",
        "paid_invoices",
        "payers AS paying_subscriptions",
        "invoices AS anchors",
        "bigint(NULL) AS revision",
    )
