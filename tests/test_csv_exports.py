"""Tests for loading CSV exports. All files, including the corrupt ones, are synthetic."""

import csv
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import PySparkException

from billweave.errors import ExportError
from billweave.schemas import CUSTOMER_COLUMNS, INVOICE_COLUMNS
from billweave.sources.csv_exports import load_exports, read_exports
from tests.rows import create_df, texts

HEADER = ",".join(CUSTOMER_COLUMNS)


def write_export_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_fields_are_preserved_as_raw_strings(spark, tmp_path):
    lines = [
        HEADER,
        ' C1 ,NA,null,"",',
        "",
        'C2,"Bo, ""Jr""\r\n\r\nB",back\\,"\\"',
        "#C3",
        "  ",
        'C4,5" disk',
    ]
    folder = write_export_files(
        tmp_path / "in", {"raw_customers.csv": "﻿" + "\r\n".join(lines)}
    )
    assert texts(read_exports(spark, folder)["raw_customers"]) == [
        ("  ", None, None, None, None),
        (" C1 ", "NA", "null", None, None),
        ("#C3", None, None, None, None),
        ("C2", 'Bo, "Jr"\r\n\r\nB', "back\\", "\\", None),
        ("C4", '5" disk', None, None, None),
    ]


@pytest.mark.parametrize(
    ("quoting", "line_end"), [(csv.QUOTE_MINIMAL, "\r\n"), (csv.QUOTE_ALL, "\n")]
)
def test_random_fields_round_trip_across_input_splits(
    spark, tmp_path, configure, quoting, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    rng = Random(0)
    alphabet = [
        '"',
        '"',
        ",",
        "\n",
        "\r\n",
        " ",
        "\\",
        "#",
        "\t",
        "'",
        "a",
        "é",
        "😀",
        "\uffff",
        "\0",
        "\r",
    ]
    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(6))) for _ in range(5)]
        for _ in range(800)
    ]
    records.insert(400, ["longer than a split", "line\n" * 1000, "", "", ""])
    with open(
        tmp_path / "raw_customers.00001.csv", "w", newline="", encoding="utf-8"
    ) as file:
        csv.writer(file, quoting=quoting, lineterminator=line_end).writerows(
            [CUSTOMER_COLUMNS, *records]
        )
    expected = [
        {column: field or None for column, field in zip(CUSTOMER_COLUMNS, record)}
        for record in records
    ]
    assert texts(read_exports(spark, str(tmp_path))["raw_customers"]) == texts(
        create_df(spark, "raw_customers", expected)
    )


def test_special_characters_and_unescaped_quotes_do_not_drop_records(spark, tmp_path):
    lines = [
        HEADER,
        "C1,a\uffffb,a@b.c,DE,2024-01-01",
        "C2,Bo",
        'C3,Screens 27",a@b.c',
        'C4,5" disk,"a@b.c"',
    ]
    folder = write_export_files(
        tmp_path / "in", {"raw_customers.csv": "\n".join(lines)}
    )
    assert texts(read_exports(spark, folder)["raw_customers"]) == [
        ("C1", "a\uffffb", "a@b.c", "DE", "2024-01-01"),
        ("C2", "Bo", None, None, None),
        ("C3", 'Screens 27"', "a@b.c", None, None),
        ("C4", '5" disk', "a@b.c", None, None),
    ]


@pytest.mark.parametrize("split_bytes", [150, 100_000])
def test_quotes_in_unquoted_fields_round_trip(spark, tmp_path, configure, split_bytes):
    configure({"spark.sql.files.maxPartitionBytes": str(split_bytes)})
    rng = Random(1)
    alphabet = [*'""""aaa,\n\n\r\0\uffff']

    def quote_if_needed(field: str) -> str:
        needs_quotes = (
            field.startswith('"')
            or field.endswith("\r")
            or "," in field
            or "\n" in field
        )
        return '"{}"'.format(field.replace('"', '""')) if needs_quotes else field

    records = [
        ["".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(5)]
        for _ in range(400)
    ]
    content = "\n".join(
        [HEADER, *(",".join(map(quote_if_needed, record)) for record in records)]
    )
    loaded_df = read_exports(
        spark, write_export_files(tmp_path / "in", {"raw_customers.csv": content})
    )["raw_customers"]
    expected = [
        {column: field or None for column, field in zip(CUSTOMER_COLUMNS, record)}
        for record in records
    ]
    assert texts(loaded_df) == texts(create_df(spark, "raw_customers", expected))


def test_load_ignores_unrelated_files_and_overwrites_previous_load(tmp_path, store):
    files = {
        "raw_customers.1.csv": f"{HEADER}\r\nC1\r\nC1",
        "raw_customers.2.csv": f"{HEADER}\r\n{HEADER}",
        "raw_invoices.csv": ",".join(INVOICE_COLUMNS),
        "raw_invoices.csv.tmp": '"half-written',
        "raw_customers_old.csv": "other,columns",
    }
    folder = write_export_files(tmp_path / "in", files)
    for _ in range(2):
        assert load_exports(folder, store) == {
            "raw_customers": 3,
            "raw_subscriptions": 0,
            "raw_invoices": 0,
        }
    assert texts(store.read("raw_customers"), "customer_id") == [
        ("C1",),
        ("C1",),
        ("customer_id",),
    ]


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        ("customer_name,customer_id,email,country,created_at\r\nC1", "Wrong header"),
        (f"\r\n{HEADER}", "Wrong header"),
        ("", "lacks its header"),
        (f"{HEADER}\r\nC1,,,,,", "Surplus cells"),
        (f'{HEADER}\r\nC1,,,,"2026\r\nC2', "Unclosed quote"),
        (f'{HEADER}\r\nC1,"Ann\r\nC2,"Bo', "misplaced quote"),
    ],
)
def test_malformed_file_fails_entire_load(tmp_path, store, content, complaint):
    folder = write_export_files(
        tmp_path / "in",
        {"raw_customers.1.csv": f"{HEADER}\r\nC0", "raw_customers.2.csv": content},
    )
    with pytest.raises((PySparkException, ExportError), match=complaint):
        load_exports(folder, store)
    assert not store.tables
