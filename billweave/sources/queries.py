"""Entry point for round-tripping the billing tables through a SQL database."""

from pyspark.sql import DataFrame, SparkSession

from billweave.session import run_concurrently
from billweave.sources.database import DESTINATION_SETTINGS, Database
from billweave.sources.scratch import materialize
from billweave.sources.tables import read_raw_tables, union_raw_tables


def sync_database_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Create the three raw tables in a database, truncate and reload them, and return a full extract.

    ``database`` defaults to the one at ``spark.billweave.destination.url``; see ``Database.from_session``.
    """
    database = database or Database.from_session(
        spark, DESTINATION_SETTINGS, or_in_memory=True
    )

    def create_and_reload(table_name: str, df: DataFrame) -> list[str]:
        database.replace_table(table_name, df)
        database.replace_table(table_name, df, truncate=True)
        return database.cuts_like(df, df.columns[0])

    partition_bounds = run_concurrently(
        spark, create_and_reload, read_raw_tables(spark, data_dir)
    )
    return materialize(
        union_raw_tables(database.read_raw_tables(spark, partition_bounds))
    )
