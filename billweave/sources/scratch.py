"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession

from billweave.errors import SetupError
from billweave.functions.expressions import aliased_columns
from billweave.session import is_local
from billweave.sources.files import Folder


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise SetupError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="billweave-"))
    return context.getCheckpointDir()


def output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique output path for a job with no explicit target. It is not deleted on exit."""
    return f"{shared_folder(spark)}/billweave/{prefix}-{uuid4().hex}"


def scratch_folder(spark: SparkSession) -> Folder:
    """Create a temporary directory for intermediate data. It is deleted on application exit."""
    folder = Folder(spark, output_folder(spark, "scratch"))
    folder.create_temporary()
    return folder


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to shared Parquet storage and read it back, to truncate lineage and survive executor loss."""
    location = scratch_folder(df.sparkSession).location
    df.write.parquet(location, mode="append", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def materialize_with_count(
    df: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count the rows that match ``condition`` in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(
            observation, *aliased_columns(rows=f"count(if({condition}, 1, NULL))")
        )
    )
    return materialized_df, observation.get["rows"]
