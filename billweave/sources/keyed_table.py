"""Merge-on-read upserts whose cost scales with the batch size rather than the table size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from billweave.functions.expressions import aliased_columns
from billweave.operators.reshape import union_by_name
from billweave.sources.store import Store, Update


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_column: str
) -> DataFrame:
    """Return the row with the highest version per key. Uses an aggregate to reduce hot keys before the shuffle."""
    value_columns = ", ".join(column for column in df.columns if column not in keys)
    latest_df = df.groupBy(*keys).agg(
        *aliased_columns(newest=f"max_by(struct({value_columns}), {version_column})")
    )
    return latest_df.selectExpr(
        *(column if column in keys else f"newest.{column}" for column in df.columns)
    )


@dataclass(frozen=True)
class UpsertTable:
    """A table that resolves each key to the row with the highest ``version``, regardless of write order.

    Batches are appended and deduplicated on read. After ``max_batches`` appends, the table is
    compacted into a single batch to bound the read cost.
    """

    store: Store
    name: str
    schema: str
    keys: Sequence[str]
    version: str
    max_batches: int = 16

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_per_key(self.all_versions(), self.keys, self.version)

    def all_versions(self) -> DataFrame:
        """Return all stored rows, including superseded versions not yet removed by compaction."""
        return self.store.read_or_empty(self.name, self.schema)

    def upsert(self, df: DataFrame) -> Update:
        """Build the update that upserts ``df``. The caller publishes it along with its progress metadata."""
        if (
            self.name in self.store
            and len(self.store.tables[self.name].folders) >= self.max_batches
        ):
            compacted_df = get_latest_per_key(
                union_by_name([self.all_versions(), df]), self.keys, self.version
            )
            return Update(replacing={self.name: compacted_df}, appending={})
        return Update(replacing={}, appending={self.name: df})
