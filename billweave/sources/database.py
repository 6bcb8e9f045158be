"""Full-table reads from and writes to a SQL database over JDBC."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from math import ceil

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from billweave.errors import ConcurrentRunError, SetupError
from billweave.schemas import RAW_COLUMNS
from billweave.session import run_concurrently, is_local

# The source and destination databases are configured separately so that no job overwrites the source.
SOURCE_SETTINGS = "spark.billweave.source."
DESTINATION_SETTINGS = "spark.billweave.destination."

_KEY_SAMPLES_PER_RANGE = 32
_PLAIN_KEY_PATTERN = re.compile(r"[A-Za-z0-9_-]+")
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. On a cluster, the database must be reachable from every executor.

    Attributes:
        url: JDBC URL.
        options: Additional Spark JDBC options, such as ``user`` and ``password``.
        connections: Maximum number of connections per table read or write.
        rows_per_connection: Target rows per connection, which determines the number of read partitions.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    rows_per_connection: int = 100_000

    @classmethod
    def from_session(
        cls, spark: SparkSession, prefix: str, *, or_in_memory: bool = False
    ) -> "Database":
        """Create a Database from the Spark setting ``<prefix>url``; other settings with that prefix become options.

        With ``or_in_memory``, a local session with no URL falls back to an embedded Derby database. It is
        only visible to the current process, so it is only suitable for trying out a write/read round trip.
        """
        options = {
            name.removeprefix(prefix): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(prefix)
        }
        if "url" in options:
            url = options.pop("url")
            connections = int(options.pop("connections", cls.connections))
            return cls(url, options, connections)
        if or_in_memory and is_local(spark):
            return cls("jdbc:derby:memory:billweave;create=true")
        raise SetupError(f"set {prefix}url to a database that every executor can reach")

    def replace_table(
        self, table: str, df: DataFrame, *, truncate: bool = False
    ) -> int:
        """Overwrite a table by dropping it or, with ``truncate``, by truncating it, which preserves dependent views.

        Each task commits independently, so a task retried after its commit writes duplicates. A row count
        check detects this and retries the whole overwrite. Returns the number of rows written.
        """
        expected_count = df.count()
        writer = (
            df.write.format("jdbc")
            .mode("overwrite")
            .option("batchsize", 10_000)
            .options(**self.options)
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.save(
                url=self.url,
                dbtable=table,
                truncate=truncate,
                numPartitions=self.connections,
            )
            if self._count(df.sparkSession, table) == expected_count:
                return expected_count
        raise ConcurrentRunError(
            f"{table} does not hold the {expected_count} rows written to it; is another job writing?"
        )

    def read_table(
        self,
        spark: SparkSession,
        table: str,
        key: str,
        bounds: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read a full table in parallel, range-partitioned on the string column ``key`` at ``bounds``.

        Index that column to avoid a full scan per partition. If ``bounds`` is omitted, sampling costs two extra scans.
        """
        bounds = self._sampled_cuts(spark, table, key) if bounds is None else bounds
        predicates = (
            _build_partition_predicates(self._comparable(spark, key), bounds)
            if bounds
            else None
        )
        return spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties={"fetchsize": "10000", **self.options},
        )

    def read_raw_tables(
        self, spark: SparkSession, bounds: Mapping[str, Sequence[str]] | None = None
    ) -> dict[str, DataFrame]:
        """Return the three raw billing tables by name, each partitioned on its ID column using any given ``bounds``."""

        def read(table: str, columns: Sequence[str]) -> DataFrame:
            return self.read_table(spark, table, columns[0], (bounds or {}).get(table))

        return run_concurrently(spark, read, RAW_COLUMNS)

    def cuts_like(self, snapshot_df: DataFrame, key: str) -> list[str]:
        """Estimate partition bounds for ``read_table`` from an existing snapshot, such as the last sync's."""
        num_partitions = self._range_count(snapshot_df.count())
        return _compute_partition_bounds(
            snapshot_df.select(key)
            .orderBy(F.xxhash64(key))
            .limit(num_partitions * _KEY_SAMPLES_PER_RANGE),
            num_partitions,
        )

    def _sampled_cuts(self, spark: SparkSession, table: str, key: str) -> list[str]:
        row_count = self._count(spark, table)
        num_partitions = self._range_count(row_count)
        if num_partitions < 2:
            return []
        numbered_query = f"SELECT {self._comparable(spark, key)} AS sample_key, ROW_NUMBER() OVER () AS row_no FROM {table}"
        stride = ceil(row_count / (num_partitions * _KEY_SAMPLES_PER_RANGE))
        sample_df = self._reader(spark).load(
            query=f"SELECT sample_key FROM ({numbered_query}) k WHERE MOD(row_no, {stride}) = 0"
        )
        return _compute_partition_bounds(sample_df, num_partitions)

    def _range_count(self, row_count: int) -> int:
        return min(self.connections, ceil(row_count / self.rows_per_connection))

    def _comparable(self, spark: SparkSession, column: str) -> str:
        """Quote the column for the database's SQL dialect. Derby also needs a cast because it cannot compare CLOBs."""
        quoted = (
            getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
            .get(self.url)
            .quoteIdentifier(column)
        )
        return (
            f"CAST({quoted} AS VARCHAR(32672))"
            if self.url.startswith("jdbc:derby:")
            else quoted
        )

    def _count(self, spark: SparkSession, table: str) -> int:
        return int(
            self._reader(spark)
            .load(query=f"SELECT COUNT(*) AS row_total FROM {table}")
            .first()[0]
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        return spark.read.format("jdbc").options(**self.options).option("url", self.url)


def _compute_partition_bounds(sample_df: DataFrame, num_partitions: int) -> list[str]:
    keys = sorted(
        value
        for (value,) in sample_df.collect()
        if value and _PLAIN_KEY_PATTERN.fullmatch(value)
    )
    return sorted(
        {
            keys[len(keys) * index // num_partitions]
            for index in range(1, num_partitions)
            if keys
        }
    )


def _build_partition_predicates(key: str, bounds: Sequence[str]) -> list[str]:
    """Build predicates so that every row matches exactly one. Each excludes all earlier ones, so any collation works."""
    if not all(map(_PLAIN_KEY_PATTERN.fullmatch, bounds)):
        raise ValueError("a cut may hold only letters, digits, underscores and hyphens")
    lower_predicates = [f"{key} >= '{bound}'" for bound in bounds]
    first, *rest = (
        " AND ".join([*lower_predicates[:index], f"{key} < '{bound}'"])
        for index, bound in enumerate(bounds)
    )
    return [f"{first} OR {key} IS NULL", *rest, " AND ".join(lower_predicates)]
