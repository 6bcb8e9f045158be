"""Tests that incremental jobs match a full recompute regardless of batching, replays or interruptions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import PySparkException

from billweave.errors import LateSnapshotError
from billweave.history import incremental_mrr, queries, snapshots
from billweave.history.changes import InvoiceTable, pending_months
from billweave.history.incremental_mrr import IncrementalMrr
from billweave.history.subscription_versions import SubscriptionHistory
from billweave.plans.ledger import Ledger
from billweave.sources.store import Store
from tests.rows import (
    change,
    create_df,
    invoice,
    create_ledger,
    subscription,
    texts,
    write_tables,
)
from tests.stops import stopped_at_publication


@pytest.mark.parametrize("fold_share", [0, 100])
def test_late_and_replayed_changes_do_not_overwrite_newer_state(
    spark, store, fold_share
):
    table = InvoiceTable(store, fold_share)
    table.initialize(
        create_df(
            spark,
            "raw_invoices",
            [invoice(" I1"), invoice("I1"), invoice("I2"), invoice(None)],
        )
    )
    newer = [
        change(5, amount="50"),
        change(6, "delete", invoice_id="I2"),
        change(7, invoice_id=" "),
        change(8, "?"),
    ]
    older = [
        change(1, amount="10"),
        change(2, invoice_id="I2"),
        change(3, "insert", invoice_id="I3 "),
    ]
    for batch in (newer, older, newer, older, older):
        table.merge(create_df(spark, "invoice_changes", batch))
    assert texts(table.rows(), "invoice_id", "amount", "last_change_id") == [
        (None, "29", None),
        ("I1", "50", 5),
        ("I3 ", "29", 3),
    ]
    assert texts(table.quarantined_changes(), "change_id") == [(7,), (8,)]


def test_merge_resumes_and_reprocesses_month_with_new_changes(spark, tmp_path):
    feed = [change(1, amount="1"), change(2, hour=800, amount="2")]
    target = str(tmp_path / "target")
    source = write_tables(
        tmp_path / "first", raw_invoices=[invoice()], invoice_changes=feed
    )
    with stopped_at_publication(3):
        queries.merge_invoice_changes(spark, source, target)
    assert texts(queries.merge_invoice_changes(spark, source, target), "amount") == [
        ("2",)
    ]
    assert Store(spark, target).version == 3

    new_source = write_tables(
        tmp_path / "grown",
        raw_invoices=[],
        invoice_changes=[*feed, change(3, hour=801, amount="3")],
    )
    assert texts(
        queries.merge_invoice_changes(spark, new_source, target), "amount"
    ) == [("3",)]
    assert Store(spark, target).version == 4


def test_equal_sized_batches_in_same_month_are_both_applied(spark, tmp_path):
    for change_id, amount in enumerate(("10", "20")):
        batch = [change(change_id, amount=amount)]
        source = write_tables(
            tmp_path / amount, raw_invoices=[invoice()], invoice_changes=batch
        )
        assert texts(
            queries.merge_invoice_changes(spark, source, str(tmp_path / "target")),
            "amount",
        ) == [(amount,)]


def test_incremental_mart_matches_full_rebuild_from_merged_invoices(
    spark, awkward_dir, tmp_path
):
    with stopped_at_publication(3):
        queries.incremental_mrr_update(spark, awkward_dir, target=str(tmp_path))
    updated_df = queries.incremental_mrr_update(
        spark, awkward_dir, target=str(tmp_path)
    )

    ledger = Ledger.open(spark, awkward_dir, queries.FEED_CONFIG)
    initial_mrr = {
        row[:2]: row.mrr_eur for row in ledger.fct_mrr_monthly_by_plan.collect()
    }
    rebuilt_df = ledger.using(
        {"raw_invoices": queries.merge_invoice_changes(spark, awkward_dir)}
    ).fct_mrr_monthly_by_plan
    expected = [
        (*row, row.mrr_eur - initial_mrr.get(row[:2], 0))
        for row in rebuilt_df.collect()
    ]
    assert sorted(updated_df.collect()) == sorted(expected)


def test_incremental_mart_rewrites_only_affected_months_and_updates_start_month(
    spark, store
):
    mart = IncrementalMrr(store)
    invoices = [invoice("I1", invoice_date="2026-03-01"), invoice("I2"), invoice("I3")]
    mart.initialize(
        create_ledger(spark, subscriptions=[subscription()], invoices=invoices)
    )
    date_change_df = create_df(
        spark, "invoice_changes", [change(2, invoice_date="2026-07-01", amount="10")]
    )
    for _ in range(2):
        mart.apply(date_change_df)
        assert texts(
            store.read("mrr_by_plan").filter("revision > 1"), "revenue_month"
        ) == [
            ("2026-03-01",),
            ("2026-07-01",),
        ]
    mart.apply(
        create_df(
            spark,
            "invoice_changes",
            [change(1, amount="777"), change(3, "delete", invoice_id="I3")],
        )
    )
    assert texts(mart.mart().drop("plan_name")) == [
        ("2026-05-01", "29.00", 1, 1, "-29.00"),
        ("2026-06-01", "0.00", 0, 0, "0.00"),
        ("2026-07-01", "10.00", 1, 1, "10.00"),
    ]


def test_catch_up_prefilters_postings_twice_and_matches_sequential_batches(
    spark, tmp_path, monkeypatch
):
    subscriptions = [
        subscription(),
        subscription("S2"),
        subscription("S2", plan_name="scale"),
        subscription(None),
    ]
    invoices = [
        invoice(),
        invoice(" I1"),
        invoice("I2"),
        invoice("I3", subscription_id=None),
    ]
    invoices += [
        invoice(None, subscription_id="S2"),
        invoice("I4", subscription_id="S2"),
    ]
    batches = [
        [
            change(10, invoice_date="2026-06-01"),
            change(11, "delete", invoice_id="I4"),
            change(12, invoice_id=None),
        ],
        [
            change(5, amount="777"),
            change(20, invoice_id="I2", status="open"),
            change(21, invoice_id="I5", amount=None),
        ],
        [change(6, amount="overtaken"), change(22, "?")],
        [
            change(30, subscription_id="S2"),
            change(31, invoice_id="I4 "),
            change(32, invoice_id="I3"),
        ]
        * 2,
        [
            change(40, "delete"),
            change(41, invoice_id="I5"),
            change(42, invoice_id="I4", subscription_id=None),
        ],
    ]
    backlog = [
        row | {"received_at": datetime(2026, month, 1)}
        for month, rows in enumerate(batches, 5)
        for row in rows
    ]
    feed_df = create_df(spark, "invoice_changes", backlog)
    sequential, bulk = (
        IncrementalMrr(Store(spark, str(tmp_path / name)))
        for name in ("singly", "together")
    )
    for mart in (sequential, bulk):
        mart.initialize(
            create_ledger(spark, subscriptions=subscriptions, invoices=invoices)
        )
    for *_, changes_df, progress in pending_months(feed_df, sequential.store):
        sequential.apply(changes_df, **progress)

    prefilter = incremental_mrr.possible_matches
    inputs = []
    monkeypatch.setattr(
        incremental_mrr,
        "possible_matches",
        lambda df, *args: inputs.append(df) or prefilter(df, *args),
    )
    for changes_df in (feed_df.limit(0), feed_df, feed_df):
        bulk.catch_up(changes_df)
    assert len([df for df in inputs if "paid_eur" in df.columns]) == 2
    assert (bulk.store.version, bulk.store.notes) == (6, sequential.store.notes)
    for name in sequential.store.tables:
        assert bulk.store.read(name).dtypes == sequential.store.read(name).dtypes, name
        assert texts(bulk.store.read(name)) == texts(sequential.store.read(name)), name
    assert texts(bulk.mart().filter("paid_invoices > 0")) == [
        ("2026-05-01", "scale", "58.00", 2, 1, "-58.00"),
        ("2026-05-01", "starter", "116.00", 4, 2, "-87.00"),
    ]


def test_months_before_malformed_change_are_published(spark, store):
    mart = IncrementalMrr(store)
    mart.initialize(
        create_ledger(spark, subscriptions=[subscription()], invoices=[invoice()])
    )
    # The malformed amount is synthetic test data.
    feed_df = create_df(
        spark,
        "invoice_changes",
        [change(1, amount="10"), change(2, hour=800, amount="1O")],
    )
    with pytest.raises(PySparkException, match="Malformed amount"):
        mart.catch_up(feed_df)
    assert texts(mart.mart().filter("paid_invoices > 0"), "mrr_eur") == [("10.00",)]


def test_scd2_history_closes_and_reopens_versions_and_skips_processed_snapshots(
    spark, store
):
    states = [
        subscription(),
        subscription(plan_name=" STARTER", monthly_price="29.00"),
        subscription(plan_name="scale"),
        subscription(monthly_price="unreadable"),
        subscription(plan_name="scale"),
    ]
    snapshot_rows = [
        state | {"snapshot_date": date(2026, 1, day)}
        for day, state in enumerate(states, 1)
    ]
    for num_snapshots in (3, 5, 5):
        history = SubscriptionHistory(Store(spark, store.folder.location))
        history.catch_up(
            create_df(spark, "subscription_snapshots", snapshot_rows[:num_snapshots])
        )
    assert history.store.version == 5
    assert texts(
        history.versions(), "version_no", "plan_name", "valid_from", "valid_to"
    ) == [
        (1, "starter", "2026-01-01", "2026-01-03"),
        (2, "scale", "2026-01-03", "2026-01-04"),
        (3, "scale", "2026-01-05", None),
    ]


def test_late_snapshot_is_merged_in_date_order_or_raises(spark, store):
    plans = {
        1: "starter",
        2: "growth",
        3: "growth",
        4: "starter",
        5: "scale",
        6: "starter",
    }

    def apply_snapshots(*days: int) -> None:
        snapshot_rows = [
            subscription(plan_name=plans[day]) | {"snapshot_date": date(2026, 1, day)}
            for day in days
        ]
        SubscriptionHistory(store).catch_up(
            create_df(spark, "subscription_snapshots", snapshot_rows)
        )

    apply_snapshots(1, 2)
    superseded_folders = store.tables["superseded_versions"].folders
    apply_snapshots(4, 6)
    assert (
        store.tables["superseded_versions"].folders[: len(superseded_folders)]
        == superseded_folders
    )
    with pytest.raises(LateSnapshotError, match="2026-01-03"):
        apply_snapshots(3, 6)
    apply_snapshots(5, 6)
    assert texts(
        SubscriptionHistory(store).versions(),
        "version_no",
        "plan_name",
        "valid_from",
        "valid_to",
    ) == [
        (1, "starter", "2026-01-01", "2026-01-02"),
        (2, "growth", "2026-01-02", "2026-01-04"),
        (3, "starter", "2026-01-04", "2026-01-05"),
        (4, "scale", "2026-01-05", "2026-01-06"),
        (5, "starter", "2026-01-06", None),
    ]


def test_snapshot_diff_spans_multiple_bitsets(spark):
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(130)]
    rows = [invoice("steady") | {"snapshot_date": day} for day in days]
    rows += [
        invoice("restless", amount=str(day)) | {"snapshot_date": day}
        for day in days[1:126]
    ]
    change_types = ["added", *["changed"] * 124, "removed"]
    assert texts(
        snapshots.diff_invoice_snapshots(create_df(spark, "invoice_snapshots", rows))
    ) == [
        (str(curr), str(prev), "restless", change_type)
        for prev, curr, change_type in zip(days, days[1:], change_types)
    ]
