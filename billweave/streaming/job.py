"""Base class and helpers for streaming jobs with exactly-once table updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billweave.functions.expressions import aliased_columns
from billweave.operators.reshape import union_by_name
from billweave.operators.sieve import possible_matches
from billweave.sources.period_log import TimePartitionedLog
from billweave.sources.store import Store, Update, Written


class StreamJob(ABC):
    """A streaming query that updates the tables of one store on every micro-batch.

    The batch ID is committed atomically with the tables. On restart, Spark replays the last batch
    from the checkpoint, which is also kept in the store, and the committed ID determines whether it
    still needs to be applied. All job state is held in those tables, so executors are stateless
    and no rows are dropped by a watermark.
    """

    def __init__(self, store: Store) -> None:
        self.store = store

    @abstractmethod
    def update(self, batch: DataFrame) -> Update:
        """Return the table updates for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""

    def start(self, stream_df: DataFrame, **trigger_options) -> StreamingQuery:
        """Start or resume the job. ``trigger_options`` are passed to ``DataStreamWriter.trigger``."""
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.store.folder.path("_checkpoint")
        )
        return (
            (writer.trigger(**trigger_options) if trigger_options else writer)
            .foreachBatch(self._apply_once)
            .start()
        )

    def drain(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def _apply_once(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.notes.get("batch_id", -1):
            self.store.publish(*self.update(batch), batch_id=batch_id)


def write_unseen_rows(df: DataFrame, log: TimePartitionedLog) -> dict[int, Written]:
    """Write the distinct rows that are not already in ``log``, ready to be appended to it.

    Partial aggregation combines duplicates before the shuffle.
    """
    history_df = possible_matches(log.read(log.periods_of(df)), df, df.columns)
    grouped = union_by_name(
        [df, history_df.selectExpr("*", "true AS is_known")]
    ).groupBy(*df.columns)
    return log.write(
        grouped.agg(*aliased_columns(known="count(is_known)"))
        .filter("known = 0")
        .drop("known")
    )
