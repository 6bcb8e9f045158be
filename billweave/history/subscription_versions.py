"""Subscription history as a slowly changing dimension (SCD Type 2), built from successive full snapshots."""

from datetime import date

from pyspark.sql import DataFrame

from billweave.functions.expressions import (
    column_mapping,
    literal,
    aliased_columns,
    over,
)
from billweave.operators.reshape import union_by_name
from billweave.plans.subscriptions import stage_subscription_snapshots
from billweave.schemas import PRICE
from billweave.sources.scratch import materialize
from billweave.sources.store import Store, Tables, Update
from billweave.sources.tables import get_pending_dates, snapshot_dates, filter_snapshot

TRACKED_COLUMNS = ("plan_name", "monthly_price", "status", "end_date")

_LATEST_TABLE = "latest_versions"
_SUPERSEDED_TABLE = "superseded_versions"
_SCHEMA = (
    f"subscription_id string, version_no int, plan_name string, monthly_price {PRICE}, status string, "
    "end_date date, valid_from date, valid_to date"
)


def get_valid_subscriptions(snapshots: DataFrame) -> DataFrame:
    """Return the tracked columns per ``snapshot_date`` for each id with exactly one valid row in that snapshot."""
    valid_rows = stage_subscription_snapshots(snapshots).filter(
        "subscription_id IS NOT NULL"
    )
    per_id = valid_rows.groupBy("snapshot_date", "subscription_id").agg(
        *aliased_columns(
            id_rows="count(*)",
            **{column: f"any_value({column})" for column in TRACKED_COLUMNS},
        )
    )
    return per_id.filter("id_rows = 1").drop("id_rows")


class SubscriptionHistory:
    """Stored subscription versions, each valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive).

    A snapshot is merged with each subscription's latest version only. Superseded versions are appended
    to a separate table and take no part in later merges.
    """

    def __init__(self, store: Store) -> None:
        self.store = store

    def catch_up(self, snapshots: DataFrame) -> None:
        """Merge pending snapshots in date order. A late-arriving snapshot rolls the history back to its date."""
        merged_dates = [
            date.fromisoformat(day) for day in self.store.notes.get("merged_dates", [])
        ]
        pending_dates = get_pending_dates(snapshot_dates(snapshots), merged_dates)
        if not pending_dates:
            return
        if merged_dates and merged_dates[-1] > pending_dates[0]:
            merged_dates = [day for day in merged_dates if day < pending_dates[0]]
            self.store.publish(
                self._as_before(pending_dates[0]),
                merged_dates=list(map(date.isoformat, merged_dates)),
            )
        pending_snapshots = snapshots.filter(
            f"snapshot_date >= {literal(pending_dates[0])}"
        )
        valid_subscriptions = materialize(
            get_valid_subscriptions(pending_snapshots), partition_by="snapshot_date"
        )
        for day in pending_dates:
            merged_dates.append(day)
            update = _merge_snapshot(
                self._read(_LATEST_TABLE),
                filter_snapshot(valid_subscriptions, day),
                day,
            )
            self.store.publish(
                *update, merged_dates=list(map(date.isoformat, merged_dates))
            )

    def versions(self) -> DataFrame:
        """Return all versions; current ones have a null ``valid_to``."""
        return union_by_name(map(self._read, (_SUPERSEDED_TABLE, _LATEST_TABLE)))

    def _read(self, table: str) -> DataFrame:
        return self.store.read_or_empty(table, _SCHEMA)

    def _as_before(self, rollback_date: date) -> Tables:
        prior_versions = self.versions().filter(
            f"valid_from < {literal(rollback_date)}"
        )
        flagged_versions = prior_versions.withColumns(
            column_mapping(
                valid_to=f"if(valid_to < {literal(rollback_date)}, valid_to, NULL)",
                is_latest=f"version_no = max(version_no) {over(['subscription_id'])}",
            )
        )
        table_filters = {_LATEST_TABLE: "is_latest", _SUPERSEDED_TABLE: "NOT is_latest"}
        return {
            table: flagged_versions.filter(condition).drop("is_latest")
            for table, condition in table_filters.items()
        }


def _merge_snapshot(
    latest: DataFrame, snapshot: DataFrame, snapshot_date: date
) -> Update:
    """Merge one snapshot, keeping unchanged versions open and closing those whose row changed or is missing."""
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    effective_date = literal(snapshot_date)
    incoming = snapshot.selectExpr("subscription_id", f"{tracked_struct} AS seen")
    joined = latest.selectExpr("*", f"{tracked_struct} AS held").join(
        incoming, "subscription_id", "full"
    )
    is_unchanged = "valid_to IS NULL AND held <=> seen"
    joined = joined.select(
        "*",
        *aliased_columns(
            begins=f"seen IS NOT NULL AND NOT ({is_unchanged})",
            held_until=f"if({is_unchanged}, NULL, coalesce(valid_to, {effective_date}))",
        ),
    )
    updated_latest = joined.select(
        "subscription_id",
        *aliased_columns(
            version_no="coalesce(version_no, 0) + int(begins)",
            **{
                column: f"if(begins, seen.{column}, {column})"
                for column in TRACKED_COLUMNS
            },
            valid_from=f"if(begins, {effective_date}, valid_from)",
            valid_to="if(begins, NULL, held_until)",
        ),
    )
    superseded = joined.filter("begins AND held IS NOT NULL").withColumns(
        column_mapping(valid_to="held_until")
    )
    return Update(
        replacing={_LATEST_TABLE: updated_latest},
        appending={_SUPERSEDED_TABLE: superseded.select(latest.columns)},
    )
