"""Tests for JDBC reads and writes against an embedded, in-memory Derby database."""

from types import SimpleNamespace
from uuid import uuid4

import pytest

from billweave.errors import SetupError
from billweave.sources.database import DESTINATION_SETTINGS, SOURCE_SETTINGS, Database
from tests.rows import customer, create_df, texts


@pytest.fixture
def database():
    return Database(
        f"jdbc:derby:memory:t{uuid4().hex};create=true",
        connections=4,
        rows_per_connection=10,
    )


def execute(spark, database: Database, statement: str) -> None:
    connection = spark._jvm.java.sql.DriverManager.getConnection(database.url)
    try:
        connection.createStatement().execute(statement)
    finally:
        connection.close()


def test_range_partitioned_round_trip_preserves_all_rows(spark, database):
    edge_case_ids = [None, None, "", " ", "C050 ", " C050", "C050", "it's", "ü"]
    rows = [customer(f"C{number:03}") for number in range(100)] + [
        customer(key, email=None) for key in edge_case_ids
    ]
    source_df = create_df(
        spark,
        "raw_customers",
        [*rows, customer(customer_name="😀" * 40_000, country="")],
    )
    assert database.replace_table("customers", source_df) == 110
    extracted_df = database.read_table(spark, "customers", "customer_id")
    assert texts(extracted_df) == texts(source_df)
    partition_sizes = texts(
        extracted_df.selectExpr("spark_partition_id() AS task").groupBy("task").count(),
        "count",
    )
    assert len(partition_sizes) == 4 and max(partition_sizes)[0] < 40
    explicit_bounds_df = database.read_table(
        spark, "customers", "customer_id", database.cuts_like(source_df, "customer_id")
    )
    assert texts(explicit_bounds_df) == texts(source_df)


def test_truncate_and_reload_preserves_dependent_views(spark, database):
    database.replace_table(
        "customers", create_df(spark, "raw_customers", [customer("old")])
    )
    execute(spark, database, "CREATE VIEW everyone AS SELECT * FROM customers")
    database.replace_table(
        "customers", create_df(spark, "raw_customers", [customer("new")]), truncate=True
    )
    assert texts(
        database.read_table(spark, "everyone", "customer_id"), "customer_id"
    ) == [("new",)]


def test_write_is_retried_after_duplicate_task_commit(spark, database, monkeypatch):
    original_count = Database._count

    def count_after_duplicate_commit(self, session, table):
        monkeypatch.setattr(Database, "_count", original_count)
        execute(spark, database, "INSERT INTO customers SELECT * FROM customers")
        return original_count(self, session, table)

    monkeypatch.setattr(Database, "_count", count_after_duplicate_commit)
    database.replace_table("customers", create_df(spark, "raw_customers", [customer()]))
    assert database.read_table(spark, "customers", "customer_id").count() == 1


def test_settings_load_from_session_and_repr_hides_password(spark, configure):
    # The URL and credentials are dummy test values.
    url = "jdbc:postgresql://db.example/billing"
    options = {"user": "reader", "password": "made-up"}
    configure(
        {
            SOURCE_SETTINGS + name: value
            for name, value in {**options, "url": url, "connections": "3"}.items()
        }
    )
    database = Database.from_session(spark, SOURCE_SETTINGS)
    assert database == Database(url, options, connections=3)
    assert "made-up" not in repr(database)
    assert (
        Database.from_session(spark, DESTINATION_SETTINGS, or_in_memory=True).url != url
    )


def test_cluster_session_requires_database_url():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(getAll={}), sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(SetupError, match="destination.url"):
        Database.from_session(cluster_session, DESTINATION_SETTINGS, or_in_memory=True)
