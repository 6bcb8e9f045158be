"""Tests for CLI argument handling, output and exit codes."""

import json
from pathlib import Path

import pytest

from billweave import catalog, cli
from billweave.schemas import RAW_COLUMNS
from billweave.sources.store import Store
from billweave.warehouse.builds import Warehouse
from tests.rows import customer, invoice, subscription, texts, write_tables


def write_csv_exports(folder: Path, invoices: list[dict]) -> str:
    folder.mkdir()
    tables = {
        "raw_customers": [customer()],
        "raw_subscriptions": [subscription()],
        "raw_invoices": invoices,
    }
    for name, rows in tables.items():
        lines = [
            RAW_COLUMNS[name],
            *([row[column] or "" for column in RAW_COLUMNS[name]] for row in rows),
        ]
        (folder / f"{name}.csv").write_text("\n".join(map(",".join, lines)))
    return str(folder)


def run(capsys, *arguments: str) -> tuple[int, dict[str, str]]:
    status = cli.main(arguments)
    return status, dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )


def test_bootstrap_and_report_commands(spark, tmp_path, capsys):
    invoices = [
        invoice(),
        invoice("I2", invoice_date="2026-06-30", amount="100", currency="NOK"),
    ]
    folder = write_csv_exports(tmp_path / "in", [*invoices, invoice("I3", amount="-1")])
    warehouse = str(tmp_path / "warehouse")
    status, summary = run(
        capsys,
        "bootstrap",
        warehouse,
        "--csv",
        folder,
        "--cutoff=2026-06-30",
        "--rate=NOK=0.1",
    )
    assert (status, summary["passed"], summary["warned"], summary["published"]) == (
        0,
        "99",
        "2",
        "True",
    )
    assert (summary["revenue_eur"], summary["last_month"], summary["last_mrr_eur"]) == (
        "39.00",
        "2026-06-01",
        "10.00",
    )

    status, report = run(capsys, "report", warehouse)
    assert (status, report["revenue_eur"], report["quarantined_invoices"]) == (
        0,
        "39.00",
        "1",
    )
    lines = [
        line
        for file in Path(report["extract"]).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    rejected = {
        "section": "rej",
        "position": 1,
        "entry": {"id": "I3", "reason": "non_positive_amount"},
    }
    assert rejected in map(json.loads, lines)


def test_bootstrap_does_not_publish_empty_export(spark, tmp_path, capsys):
    folder = write_csv_exports(tmp_path / "in", [])
    warehouse = str(tmp_path / "warehouse")
    status, summary = run(capsys, "bootstrap", warehouse, "--csv", folder)
    assert (
        status,
        summary["failed"],
        summary["revenue_eur"],
        summary["customers"],
    ) == (1, "1", "None", "None")
    assert cli.main(["report", warehouse]) == 1


def test_check_passes_on_valid_source_without_publishing(spark, store, tmp_path):
    tables = {
        "raw_customers": [customer()],
        "raw_subscriptions": [subscription()],
        "raw_invoices": [invoice()],
    }
    assert (
        cli.main(
            [
                "sync",
                store.folder.location,
                "--parquet",
                write_tables(tmp_path / "in", **tables),
            ]
        )
        == 0
    )
    assert cli.main(["check", store.folder.location]) == 0
    warehouse = Warehouse(Store(spark, store.folder.location))
    assert (warehouse.check_results().count(), warehouse.published()) == (101, None)


def test_every_job_is_listed_with_a_description(capsys):
    status, listing = run(capsys, "jobs")
    assert (status, list(listing)) == (0, list(catalog.jobs()))


def test_run_command_applies_cutoff(spark, tmp_path):
    source = write_tables(tmp_path / "in", raw_subscriptions=[subscription()])
    output = str(tmp_path / "out")
    assert (
        cli.main(
            [
                "run",
                "stg_subscriptions",
                "--parquet",
                source,
                "--cutoff=2026-04-30",
                "--output",
                output,
            ]
        )
        == 0
    )
    assert texts(spark.read.parquet(output), "subscription_state") == [("pending",)]


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("sync anywhere --database", "set spark.billweave.source.url"),
        ("run nonsense --parquet anywhere", "there is no job nonsense"),
        (
            "run source_checks --parquet anywhere --cutoff 2026-01-01",
            "source_checks depends on neither",
        ),
        (
            "run source_checks --parquet anywhere --target anywhere",
            "source_checks keeps no tables",
        ),
    ],
)
def test_setup_error_is_reported_in_one_line(spark, capsys, arguments, complaint):
    assert cli.main(arguments.split()) == 1
    assert f"billweave: {complaint}" in capsys.readouterr().err
