"""Predefined jobs with production settings that read a directory of ``<table>.parquet`` tables.

documents   doc_id, text, lang, source
labels      doc_id, quality and toxic as 0 or 1, for a subset of documents
benchmark   item_id, text
pages       page_id, url, html
"""

import os
from collections.abc import Sequence
from itertools import cycle
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billweave.llm.decontamination import flag_contamination
from billweave.llm.jaccard_join import JaccardJoin
from billweave.llm.language import fit_language_identifier, identify_languages
from billweave.llm.mixing import Mixture
from billweave.llm.quality import QualityModel, fit_quality_model, grade_documents
from billweave.llm.site_style import extract_main_text
from billweave.llm.token_store import write_token_store
from billweave.sources.scratch import output_folder
from billweave.sources.tables import table_path

JUNK, ABUSIVE, CLEAN = 0, 1, 2

TOKENIZER_NAME = "byte_bpe_50k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a passage with a benchmark item, with the matching item and position."""
    return flag_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    graded = grade_documents(
        read(spark, data_dir, "documents"),
        quality_model(spark, data_dir),
        at_least=CLEAN,
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "keep")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 20% of documents marked ``held_out`` are excluded from training."""
    held_out = F.expr("coalesce(crc32(string(doc_id)) % 5 = 0, true)")
    docs = read(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and connected component at Jaccard similarity >= 0.8."""
    return JaccardJoin(read(spark, data_dir, "documents")).components()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def token_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read them back, and return per-document metadata."""
    return store_and_verify(read(spark, data_dir, "documents"), target)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the production mixture samples from each document."""
    return production_mixture(read(spark, data_dir, "documents")).taken()


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, table))


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a quality model on the labelled documents, with grades junk < well-formed but abusive < clean."""
    grade_sql = f"CASE WHEN quality = 0 THEN {JUNK} WHEN toxic = 1 THEN {ABUSIVE} WHEN quality = 1 THEN {CLEAN} END"
    ratings = read(spark, data_dir, "labels").selectExpr(
        "doc_id", f"{grade_sql} AS grade"
    )
    return fit_quality_model(read(spark, data_dir, "documents"), ratings)


def production_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the words in ``docs``, with at most two epochs and source weights cycling 5, 2, 1."""

    def assign_weights(sources: Sequence[str | None]) -> dict[str | None, float]:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return Mixture(docs, assign_weights, scale=1.5, max_epochs=2)


def store_and_verify(
    docs: DataFrame, target: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read every document back as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``target`` defaults to a new store in the shared directory, and ``tokenizer_dir`` to the
    ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)
    store = write_token_store(
        docs, target or output_folder(docs.sparkSession, "tokens"), tokenizer_file
    )
    return store.fetch(store.keys()).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
