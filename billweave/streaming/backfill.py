"""Backfill a streaming job from a stored table, using the same code as live processing.

Each run copies unprocessed rows into a delivery, a staged increment in the job's own directory.
The delivery is committed together with its source file listing before the stream can see it.
An interrupted run therefore resumes where it stopped, and later runs process exactly the new rows.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from billweave.functions.dates import to_micros
from billweave.functions.expressions import aliased_columns
from billweave.sources.store import Store
from billweave.streaming.job import StreamJob

BATCH_BYTES_SETTING = "spark.billweave.stream.batchBytes"
DEFAULT_BATCH_BYTES = 1 << 30
MIN_BATCHES = 3

_LANDING_DIR = "_landed"
_SOURCE_FILES_TABLE = "source_files"
_FILE_FINGERPRINT = "concat_ws(' ', _metadata.file_path, _metadata.file_size, unix_micros(_metadata.file_modification_time))"


def backfill(
    job: StreamJob, source_df: DataFrame, arrival_column: str | None = None
) -> DataFrame:
    """Stream the new rows of a file-based table through the job and return the job's result.

    Handles both new files and files rewritten with additional rows. Micro-batches are limited to roughly
    ``spark.billweave.stream.batchBytes`` and are ordered by ``arrival_column``, if given.
    """
    staging_store = Store(job.store.spark, job.store.folder.path("_intake"))
    staging_store.folder.create_folder(_LANDING_DIR)
    _stream_delivery(job, staging_store, source_df.schema)
    _ingest_delivery(staging_store, source_df, arrival_column)
    _stream_delivery(job, staging_store, source_df.schema)
    return job.result()


def _ingest_delivery(
    staging_store: Store, source_df: DataFrame, arrival_column: str | None
) -> None:
    spark = staging_store.spark
    with_file_df = source_df.select(
        "*", *aliased_columns(file=_FILE_FINGERPRINT, file_bytes="_metadata.file_size")
    )
    file_listing = staging_store.write(
        _SOURCE_FILES_TABLE, with_file_df.groupBy("file", "file_bytes").count()
    )
    current_files_df = staging_store.scan(file_listing)
    ingested_files_df = staging_store.read_or_empty(_SOURCE_FILES_TABLE, "file string")
    if ingested_files_df.join(current_files_df, "file", "left_anti").isEmpty():
        new_rows_df = with_file_df.join(ingested_files_df, "file", "left_anti").select(
            source_df.columns
        )
    else:
        landed_df = spark.read.schema(source_df.schema).parquet(
            staging_store.folder.path(_LANDING_DIR), recursiveFileLookup=True
        )
        new_rows_df = source_df.exceptAll(landed_df)
    delivery = None
    if row_count := new_rows_df.count():
        max_batch_bytes = int(
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES))
        )
        (avg_row_bytes,) = current_files_df.agg(
            *aliased_columns(row_bytes="sum(file_bytes) / sum(count)")
        ).first()
        num_batches = max(
            ceil(row_count * avg_row_bytes / max_batch_bytes), MIN_BATCHES
        )
        folder = staging_store.new_folder("deliveries")
        bucket_expr = (
            _time_bucket_expr(new_rows_df, arrival_column, num_batches)
            if arrival_column
            else "0"
        )
        writer = new_rows_df.select(
            "*", *aliased_columns(stretch=bucket_expr)
        ).write.option("maxRecordsPerFile", ceil(row_count / num_batches))
        writer.parquet(staging_store.folder.path(folder), partitionBy="stretch")
        if not arrival_column:
            max_batch_bytes = min(
                max_batch_bytes,
                ceil(staging_store.folder.size(folder) / (MIN_BATCHES - 0.5)),
            )
        delivery = {"folder": folder, "batch_bytes": max_batch_bytes}
    staging_store.publish({_SOURCE_FILES_TABLE: file_listing}, delivery=delivery)


def _stream_delivery(job: StreamJob, staging_store: Store, schema: StructType) -> None:
    """Stream the pending delivery, if any, one time bucket at a time.

    Each bucket moves to the landing directory only after the previous one is processed, because Spark
    would otherwise order the files by modification time.
    """
    if not (delivery := staging_store.notes.get("delivery")):
        return
    reader = staging_store.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", delivery["batch_bytes"]
    )
    stream_df = reader.parquet(
        staging_store.folder.path(_LANDING_DIR), recursiveFileLookup=True
    )
    landing_prefix = f"{_LANDING_DIR}/{staging_store.version}-"
    if staging_store.folder.matching(f"{landing_prefix}*"):
        job.drain(stream_df)
    pending_buckets = {
        int(name.rpartition("=")[2]): name
        for name in staging_store.folder.matching(f"{delivery['folder']}/stretch=*")
    }
    for bucket in sorted(pending_buckets):
        staging_store.folder.rename(
            pending_buckets[bucket], f"{landing_prefix}{bucket}"
        )
        job.drain(stream_df)
    staging_store.publish(delivery=None)


def _time_bucket_expr(df: DataFrame, arrival_column: str, num_buckets: int) -> str:
    """Build a SQL expression that assigns rows to approximate quantile buckets of ``arrival_column``."""
    arrival_micros = to_micros(arrival_column)
    percentiles = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    (upper_bounds,) = df.agg(
        *aliased_columns(
            ends=f"percentile_approx({arrival_micros}, array({percentiles}), {30 * num_buckets})"
        )
    ).first()

    def build_search_expr(bounds: Sequence[int], first_bucket: int) -> str:
        if not bounds:
            return str(first_bucket)
        mid = len(bounds) // 2
        upper_expr = build_search_expr(bounds[mid + 1 :], first_bucket + mid + 1)
        lower_expr = build_search_expr(bounds[:mid], first_bucket)
        return f"if({arrival_micros} > {bounds[mid]}, {upper_expr}, {lower_expr})"

    return build_search_expr(upper_bounds or [], 0)
