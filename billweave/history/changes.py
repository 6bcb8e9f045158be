"""Apply a change data capture (CDC) feed of inserts, updates and deletes to the raw invoices.

For each invoice, the change with the highest ``change_id`` takes precedence. Deletes are retained as
tombstones, so late or duplicate changes cannot overwrite newer state.
"""

from collections.abc import Iterator, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from billweave.functions.dates import month_of
from billweave.functions.expressions import column_mapping, aliased_columns, is_in
from billweave.operators.reshape import union_by_name
from billweave.operators.sieve import definite_non_matches, possible_matches
from billweave.operators.skew import adaptive_skew_join
from billweave.schemas import INVOICE_COLUMNS, SCHEMAS, string_schema
from billweave.sources.keyed_table import UpsertTable, get_latest_per_key
from billweave.sources.store import Store

IS_VALID_CHANGE = f"({is_in('op', ('insert', 'update', 'delete'))} AND trim(invoice_id) <> '') IS TRUE"

LATEST_CHANGE_SCHEMA = f"invoice_key string, change_id bigint, deleted boolean, {string_schema(INVOICE_COLUMNS)}"

ARRIVAL_MONTH = month_of("date(received_at)")

_BASE_TABLE = "initial_invoices"


class PendingMonth(NamedTuple):
    """The changes that arrived in one month, and the checkpoint metadata to commit once they are applied."""

    month: date
    changes: DataFrame
    progress: dict


def latest_changes(changes: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid change per group and ``invoice_key`` (the trimmed invoice ID)."""
    valid_changes = changes.filter(IS_VALID_CHANGE).selectExpr(
        *group_by,
        "trim(invoice_id) AS invoice_key",
        "change_id",
        "op = 'delete' AS deleted",
        *INVOICE_COLUMNS,
    )
    return get_latest_per_key(valid_changes, [*group_by, "invoice_key"], "change_id")


def latest_change_table(store: Store) -> UpsertTable:
    """Return the table that stores ``latest_changes`` across all applied batches."""
    return UpsertTable(
        store, "latest_changes", LATEST_CHANGE_SCHEMA, ["invoice_key"], "change_id"
    )


def pending_months(changes: DataFrame, store: Store) -> Iterator[PendingMonth]:
    """Yield one batch per pending arrival month, in the order they must be applied.

    A month is skipped if its fingerprint (row count and sum of row hashes) matches the one last applied.
    """
    fingerprint_expr = f"count(*) || ' ' || sum(CAST(xxhash64({', '.join(changes.columns)}) AS decimal(28, 0)))"
    monthly_fingerprints = changes.groupBy(*aliased_columns(month=ARRIVAL_MONTH)).agg(
        *aliased_columns(fingerprint=fingerprint_expr)
    )
    applied_months = store.notes.get("applied_months", {})
    for month, fingerprint in sorted(monthly_fingerprints.collect()):
        if applied_months.get(month.isoformat()) != fingerprint:
            month_start = f"TIMESTAMP_NTZ'{month}'"
            month_filter = f"received_at >= {month_start} AND received_at < {month_start} + INTERVAL 1 MONTH"
            applied_months = {**applied_months, month.isoformat(): fingerprint}
            yield PendingMonth(
                month, changes.filter(month_filter), {"applied_months": applied_months}
            )


class InvoiceTable:
    """Merge-on-read table of raw invoices, maintained from a change feed.

    Changes are spread across the whole table, so copy-on-write would rewrite every file. They are
    therefore stored separately and merged with potentially matching base rows at read time. They are
    compacted into the base table once they reach the fraction ``compaction_threshold`` of its row count.
    """

    def __init__(self, store: Store, compaction_threshold: float = 0.25) -> None:
        self.store = store
        self._changes = latest_change_table(store)
        self._fold_share = compaction_threshold

    def initialize(self, raw_invoices: DataFrame) -> None:
        """Write the initial load if the base table does not exist yet."""
        if _BASE_TABLE not in self.store:
            self.store.publish({_BASE_TABLE: raw_invoices.selectExpr(*INVOICE_COLUMNS)})

    def merge(self, changes: DataFrame, **progress) -> None:
        """Atomically apply one batch, quarantine its invalid changes and record ``progress``."""
        latest = latest_changes(changes)
        change_table_metadata = self.store.tables.get(self._changes.name)
        quarantine_appends = {
            "quarantined_changes": changes.filter(f"NOT ({IS_VALID_CHANGE})")
        }
        if (
            change_table_metadata
            and change_table_metadata.rows
            >= self._fold_share * self.store.tables[_BASE_TABLE].rows
        ):
            compacted = self._overlaid(
                union_by_name([self._changes.all_versions(), latest])
            )
            self.store.publish(
                {_BASE_TABLE: compacted},
                quarantine_appends,
                dropping=[self._changes.name],
                **progress,
            )
        else:
            overwrites, appends = self._changes.upsert(latest)
            self.store.publish(
                overwrites, {**appends, **quarantine_appends}, **progress
            )

    def catch_up(self, feed: DataFrame) -> None:
        """Merge all pending months of the change feed."""
        for _, batch, progress in pending_months(feed, self.store):
            self.merge(batch, **progress)

    def rows(self) -> DataFrame:
        """Return the current invoices; ``last_change_id`` is null for rows that have never changed."""
        current = self._overlaid(self._changes.all_versions()).filter(
            "deleted IS NOT TRUE"
        )
        return current.selectExpr(*INVOICE_COLUMNS, "change_id AS last_change_id")

    def quarantined_changes(self) -> DataFrame:
        """Return the distinct changes quarantined for a missing invoice ID or an unknown operation."""
        return self.store.read_or_empty(
            "quarantined_changes", SCHEMAS["invoice_changes"]
        ).distinct()

    def _overlaid(self, changes: DataFrame) -> DataFrame:
        """Merge ``changes`` with the base rows, keeping tombstones. Compacted rows are resolved by ``change_id``."""
        join_keys = ["invoice_key"]
        base = union_by_name(
            [changes.limit(0), self.store.read(_BASE_TABLE)]
        ).withColumns(column_mapping(invoice_key="trim(invoice_id)"))
        candidates = possible_matches(base, changes, join_keys)
        unchanged = adaptive_skew_join(
            candidates.filter("change_id IS NULL"),
            changes.select(join_keys).distinct(),
            join_keys,
            "left_anti",
        )
        latest = get_latest_per_key(
            union_by_name([candidates.filter("change_id IS NOT NULL"), changes]),
            join_keys,
            "change_id",
        )
        return union_by_name(
            [definite_non_matches(base, changes, join_keys), unchanged, latest]
        ).drop(*join_keys)
