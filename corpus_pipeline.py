"""Turn raw documents into indexed training tokens: filter by quality, deduplicate, decontaminate, mix and tokenize.

Every stage takes the Spark session, the previous stage's output and the input data directory.
All stages except the last return rows of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession

from billweave.llm import queries
from billweave.llm.decontamination import decontaminate
from billweave.llm.jaccard_join import JaccardJoin
from billweave.llm.quality import select_documents
from billweave.llm.tables import checkpoint_table

TOKEN_STORE_SETTING = "spark.billweave.tokenStore"


def keep_clean_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that the quality model classifies as low-quality or abusive."""
    return select_documents(
        docs, queries.quality_model(spark, sf_dir), at_least=queries.CLEAN
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with a benchmark item."""
    return decontaminate(docs, queries.read(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source reaches its target share."""
    return queries.production_mixture(docs).documents()


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write a token store (in the shared folder by default), read it back, and return a summary per document."""
    return queries.store_and_verify(docs, spark.conf.get(TOKEN_STORE_SETTING, None))


STAGES = [
    ("quality", keep_clean_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output to Parquet."""
    docs = queries.read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir))
    return docs
