"""Streaming jobs on the invoice change feed.

The three event-time jobs deduplicate changes and drop those that arrive more than a week late.
Results do not depend on arrival order, but with in-order data a batch reads only recent weekly
partitions. Spark's session windows and stream-stream joins would put a skewed subscription's state
in a single task, so changes are aggregated per batch and merged into stored tables instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billweave.config import UNKNOWN_LABEL
from billweave.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_micros,
    to_micros,
)
from billweave.functions.expressions import literal, aliased_columns, over
from billweave.functions.money import safe_divide
from billweave.functions.text import lowered, trim_to_null
from billweave.history.changes import latest_change_table, latest_changes
from billweave.operators.reshape import sum_by_key, union_by_name
from billweave.operators.sieve import possible_matches
from billweave.operators.skew import salted_join
from billweave.schemas import INVOICE_COLUMNS
from billweave.sources.period_log import TimePartitionedLog
from billweave.sources.store import Store, Update, Written
from billweave.streaming.job import StreamJob, write_unseen_rows

ALLOWED_LATENESS_HOURS = 168

WINDOW_HOURS = 24
WINDOW_SLIDE_HOURS = 6
SESSION_GAP_HOURS = 72
PAYMENT_TERM_HOURS = 720

_MICROS_PER_WEEK = 7 * 24 * MICROS_PER_HOUR
_NORMALIZED_STATUS = lowered("status")


def write_on_time_changes(
    store: Store, batch: DataFrame, condition: str, **columns: str
) -> tuple[TimePartitionedLog, dict[int, Written]]:
    """Write the unseen changes that match ``condition`` and arrived within the allowed lateness.

    Returns the job's weekly change log and the partitions to append to it. Each row has ``change_id``,
    ``at`` (the event time in microseconds) and ``columns``.
    """
    event_time = to_micros("changed_at")
    arrival_time = to_micros("received_at")
    on_time_df = batch.filter(
        f"({condition}) AND {arrival_time} - {event_time} <= {ALLOWED_LATENESS_HOURS * MICROS_PER_HOUR}"
    )
    events_df = on_time_df.select(
        "change_id", *aliased_columns(at=event_time, **columns)
    )
    log = TimePartitionedLog(
        store,
        "changes",
        events_df.schema.toDDL(),
        f"(at - pmod(at, {_MICROS_PER_WEEK})) DIV {_MICROS_PER_WEEK}",
    )
    return log, write_unseen_rows(events_df, log)


class InvoiceUpsert(StreamJob):
    """Maintains the latest state of every changed invoice, regardless of arrival order."""

    def update(self, batch: DataFrame) -> Update:
        return latest_change_table(self.store).upsert(latest_changes(batch))

    def result(self) -> DataFrame:
        """Return one row per invoice. Deleted invoices remain as tombstones so late changes cannot restore them."""
        value_exprs = (
            f"if(deleted, NULL, {column}) AS {column}" for column in INVOICE_COLUMNS[1:]
        )
        latest_df = latest_change_table(self.store).read()
        return latest_df.selectExpr(
            "invoice_key AS invoice_id",
            *value_exprs,
            "change_id AS last_change_id",
            "deleted",
        )


class FailureWindows(StreamJob):
    """Maintains the payment failure rate per currency over sliding windows."""

    _SCHEMA = (
        "window_start timestamp_ntz, currency string, attempts bigint, failures bigint"
    )

    def update(self, batch: DataFrame) -> Update:
        log, new_partitions = write_on_time_changes(
            self.store,
            batch,
            f"op = 'update' AND {_NORMALIZED_STATUS} IN ('paid', 'failed')",
            currency=f"coalesce(upper({trim_to_null('currency')}), {literal(UNKNOWN_LABEL)})",
            failures=f"int({_NORMALIZED_STATUS} = 'failed')",
        )
        window = F.window(
            F.expr(from_micros("at")),
            f"{WINDOW_HOURS} hours",
            f"{WINDOW_SLIDE_HOURS} hours",
        )
        attempts_df = (
            log.scan(new_partitions.values())
            .select(window, "currency", "failures")
            .selectExpr(
                "window.start AS window_start", "currency", "1 AS attempts", "failures"
            )
        )
        updated_df = sum_by_key(
            ["window_start", "currency"], attempts_df, self._windows()
        )
        return Update(
            replacing={"failure_windows": updated_df},
            appending=log.appending(new_partitions),
        )

    def result(self) -> DataFrame:
        """Return one row per window and currency with payment attempts, including open windows."""
        return self._windows().selectExpr(
            "*", f"{safe_divide('failures', 'attempts')} AS failure_rate"
        )

    def _windows(self) -> DataFrame:
        return self.store.read_or_empty("failure_windows", self._SCHEMA)


class DunningSessions(StreamJob):
    """Groups each subscription's failed payment attempts into dunning sessions (episodes).

    Sessions that a late failure could still extend or merge are rewritten with each batch. Older sessions
    move to a table that is append-only unless out-of-order events reopen them.
    """

    _SCHEMA = "subscription_id string, first_at bigint, last_at bigint, failures bigint"
    _GAP = SESSION_GAP_HOURS * MICROS_PER_HOUR

    def update(self, batch: DataFrame) -> Update:
        is_failure = f"op = 'update' AND {_NORMALIZED_STATUS} = 'failed' AND trim(subscription_id) <> ''"
        log, new_partitions = write_on_time_changes(
            self.store, batch, is_failure, subscription_id="trim(subscription_id)"
        )
        if not new_partitions:
            return Update()
        interval_columns = aliased_columns(first_at="at", last_at="at", failures="1L")
        failures_df = log.scan(new_partitions.values()).select(
            "subscription_id", *interval_columns
        )
        lookback_start = failures_df.agg(F.min("first_at")).first()[0] - self._GAP
        is_closed = (
            F.col("last_at") < lookback_start - ALLOWED_LATENESS_HOURS * MICROS_PER_HOUR
        )
        open_df = self._episodes("open_episodes")
        closed_df = self._episodes("closed_episodes")
        should_reopen = not closed_df.filter(
            F.col("last_at") >= lookback_start
        ).isEmpty()
        sessions_df = union_by_name([closed_df, open_df]) if should_reopen else open_df
        replacing = {
            "open_episodes": self._merge(
                union_by_name([failures_df, sessions_df.filter(~is_closed)])
            )
        }
        appending = log.appending(new_partitions)
        (replacing if should_reopen else appending)["closed_episodes"] = (
            sessions_df.filter(is_closed)
        )
        return Update(replacing, appending)

    def result(self) -> DataFrame:
        """Return one row per session, including open sessions."""
        return union_by_name(
            map(self._episodes, ["closed_episodes", "open_episodes"])
        ).select(
            "subscription_id",
            *aliased_columns(
                first_failed_at=from_micros("first_at"),
                last_failed_at=from_micros("last_at"),
            ),
            "failures",
        )

    def _episodes(self, table_name: str) -> DataFrame:
        return self.store.read_or_empty(table_name, self._SCHEMA)

    def _merge(self, intervals_df: DataFrame) -> DataFrame:
        """Merge intervals separated by no more than the session gap.

        Intervals that start in the same gap-sized time bucket always share a session, so they are
        pre-aggregated. The window then processes one row per bucket, regardless of the failure count.
        """
        agg_exprs = aliased_columns(
            first_at="min(first_at)", last_at="max(last_at)", failures="sum(failures)"
        )
        bucket_expr = f"first_at - pmod(first_at, {self._GAP})"
        buckets_df = intervals_df.groupBy(
            "subscription_id", *aliased_columns(period=bucket_expr)
        ).agg(*agg_exprs)
        window_clause = over(["subscription_id"], ["period"])
        return (
            buckets_df.selectExpr("*", f"max(last_at) {window_clause} AS reach")
            .selectExpr(
                "*", f"first_at - lag(reach) {window_clause} > {self._GAP} AS after_gap"
            )
            .selectExpr("*", f"count_if(after_gap) {window_clause} AS episode")
            .groupBy("subscription_id", "episode")
            .agg(*agg_exprs)
            .drop("episode")
        )


class PaymentDelays(StreamJob):
    """Joins each issued invoice to its payments within the payment term, regardless of arrival order.

    A pair is appended in the batch in which its second event arrives. The lookup of earlier events is
    limited to the weekly partitions within one payment term of those in the batch.
    """

    _PAIR_SCHEMA = "invoice_id string, issue_change_id bigint, payment_change_id bigint, delay_seconds bigint"
    _TERM = PAYMENT_TERM_HOURS * MICROS_PER_HOUR

    def update(self, batch: DataFrame) -> Update:
        is_issue_or_payment = f"(op = 'insert' OR op = 'update' AND {_NORMALIZED_STATUS} = 'paid') AND trim(invoice_id) <> ''"
        columns = {"invoice_id": "trim(invoice_id)", "is_issue": "op = 'insert'"}
        log, new_partitions = write_on_time_changes(
            self.store, batch, is_issue_or_payment, **columns
        )
        new_df = log.scan(new_partitions.values())
        term_weeks = self._TERM // _MICROS_PER_WEEK + 1
        in_range_df = log.read(
            {
                week + offset
                for week in new_partitions
                for offset in range(-term_weeks, term_weeks + 1)
            }
        )
        history_df = possible_matches(in_range_df, new_df, ["invoice_id"])
        pairs_df = union_by_name(
            [
                self._pair(issued=union_by_name([new_df, history_df]), paid=new_df),
                self._pair(issued=new_df, paid=history_df),
            ]
        )
        return Update(
            appending={**log.appending(new_partitions), "payment_delays": pairs_df}
        )

    def result(self) -> DataFrame:
        """Return one row per matched pair of issue and payment events."""
        return self.store.read_or_empty("payment_delays", self._PAIR_SCHEMA)

    def _pair(self, issued: DataFrame, paid: DataFrame) -> DataFrame:
        issues_df = issued.filter("is_issue").selectExpr(
            "invoice_id", "change_id AS issue_change_id", "at AS issued_at"
        )
        payments_df = paid.filter("NOT is_issue").selectExpr(
            "invoice_id", "change_id AS payment_change_id", "at"
        )
        return (
            salted_join(payments_df, issues_df, ["invoice_id"])
            .filter(f"at - issued_at BETWEEN 0 AND {self._TERM}")
            .selectExpr(
                "invoice_id",
                "issue_change_id",
                "payment_change_id",
                f"(at - issued_at) DIV {MICROS_PER_SECOND} AS delay_seconds",
            )
        )
