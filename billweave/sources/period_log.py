"""An append-only table partitioned by time, so each batch reads only the partitions it needs."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from billweave.functions.expressions import aliased_columns
from billweave.operators.reshape import create_literal_table
from billweave.sources.store import Store, Written


@dataclass(frozen=True)
class TimePartitionedLog:
    """A log stored as one table per value of ``period``, a non-null integer expression.

    Periods are calendar intervals, which bounds the partition count. The store compacts each into a few directories.
    """

    store: Store
    name: str
    schema: str
    period: str

    def periods_of(self, df: DataFrame) -> set[int]:
        """Return the distinct periods in ``df``."""
        return {
            row.period
            for row in df.select(*aliased_columns(period=self.period))
            .distinct()
            .collect()
        }

    def read(self, periods: Iterable[int]) -> DataFrame:
        """Read the published rows for the given periods."""
        table_names = map(self._table, sorted(periods))
        return self.scan(
            self.store.tables[name] for name in table_names if name in self.store
        )

    def scan(self, partitions: Iterable[Written]) -> DataFrame:
        """Read the given partitions, whether or not they have been published."""
        partitions = list(partitions)
        if not partitions:
            return create_literal_table(self.store.spark, self.schema, []).limit(0)
        return self.store.scan(reduce(Written.extended_by, partitions))

    def write(self, df: DataFrame) -> dict[int, Written]:
        """Write ``df`` partitioned by period, without publishing it."""
        folder = self.store.new_folder(self.name)
        schema = df.schema.jsonValue()
        with_period_df = df.select(
            "*", *aliased_columns(period=f"bigint({self.period})")
        )
        location = self.store.folder.path(folder)
        with_period_df.write.parquet(location, partitionBy="period")
        counts_df = (
            self.store.spark.read.schema(with_period_df.schema)
            .parquet(location)
            .groupBy("period")
            .count()
        )
        return {
            period: Written({f"{folder}/period={period}": row_count}, schema)
            for period, row_count in counts_df.collect()
        }

    def appending(self, partitions: dict[int, Written]) -> dict[str, Written]:
        """Key the partitions returned by ``write`` by the names of the tables to append them to."""
        return {
            self._table(period): partition for period, partition in partitions.items()
        }

    def _table(self, period: int) -> str:
        return f"{self.name}.{period}"
