"""Write documents as raw token ids with a minimal perfect hash index, and read them back with Spark.

See ``token_files`` for the format. Executors write the files under a unique name per task attempt.
Only files listed in Spark's committed tables are read, so failed or retried tasks are safe.

Documents are sorted by ``doc_id`` ascending, nulls last. A null text is treated as empty and stored as
just the end id. Every row is written. Rows with a duplicate id are stored consecutively, ordered by text
hash; the index points to the first, and the documents table lists the rest. Other columns are ignored.
"""

import json
import logging
from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billweave.functions.expressions import PRECEDING_ROWS_FRAME, aliased_columns, over
from billweave.llm.arrays import sizes_to_offsets, encode_utf8
from billweave.llm.batches import arrow_schema, find_runs, slice_by_bytes
from billweave.llm.tables import freeing_shuffles, checkpoint_with_count
from billweave.llm.token_files import (
    MANIFEST,
    IndexPart,
    StoreFiles,
    digests_to_words,
    read_ids,
)
from billweave.llm.tokenization import make_encoder_factory
from billweave.operators.skew import adaptive_skew_join
from billweave.sources.files import Folder

logger = logging.getLogger(__name__)

_LOCATION_SCHEMA = "shard int, offset long, n_tokens long"
_IDS_PER_BATCH = 1 << 21


class TokenStore:
    """Reader for a completed store written by ``write_token_store``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, location)
        self._files = StoreFiles(_arrow_uri(self._folder))
        manifest = json.loads(self._folder.read_text(MANIFEST))
        self._id_type = np.dtype(manifest["id_type"])
        self._part_count = manifest["parts"]

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every document."""
        return self._table("documents").select("doc_id")

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up each ``doc_id`` of ``keys`` in the index and read all matching documents from their shards.

        ``start`` is the document's global token offset and ``n_tokens`` its length. ``ids`` holds its token
        ids as little-endian unsigned 32-bit integers.
        """
        lookup_keys = _with_digest(keys.select("doc_id").distinct(), self._part_count)
        key_ddl = lookup_keys.select("doc_id").schema.toNullable().toDDL()
        by_part = (
            lookup_keys.join(self._table("parts"), "part")
            .repartition("part")
            .sortWithinPartitions("part")
        )
        indexed = by_part.mapInArrow(
            partial(_lookup_locations, self._files), f"{key_ddl}, {_LOCATION_SCHEMA}"
        )
        duplicates = _with_digest(
            self._table("documents").filter("NOT indexed"), self._part_count
        ).drop("doc_id")
        locations = indexed.unionByName(
            adaptive_skew_join(duplicates, lookup_keys, ["digest", "part"]).select(
                indexed.columns
            )
        )
        by_shard = locations.join(self._table("shards"), "shard").repartition("shard")
        read_partition = partial(_read_payloads, self._files, self._id_type)
        sorted_locations = by_shard.sortWithinPartitions("shard", "offset")
        return sorted_locations.mapInArrow(
            read_partition, f"{key_ddl}, start long, n_tokens long, ids binary"
        )

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._folder.path(name))


def write_token_store(
    docs: DataFrame,
    location: str,
    tokenizer_file: str | Path,
    end_id: int = 0,
    keys_per_part: int = 1 << 16,
) -> TokenStore:
    """Encode each ``text``, append ``end_id``, and store it under its integer or string ``doc_id``.

    ``location`` must be a new folder accessible to all executors. Writes one shard per shuffle partition and
    one index part per ``keys_per_part`` documents. Token ids are stored as uint16 if they all fit, else uint32.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    folder = Folder(spark, location)
    if folder.has("shards"):
        raise FileExistsError(f"{location} already holds a token store")
    files = StoreFiles(_arrow_uri(folder))
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")

    # Use the source partition id as the final sort key so that even identical rows can span several shards.
    sort_keys = F.col("doc_id").asc_nulls_last(), F.xxhash64("text"), F.col("origin")
    partitioned = docs.select(
        "doc_id", "text", F.spark_partition_id().alias("origin")
    ).repartitionByRange(*sort_keys)
    get_encoder = make_encoder_factory(spark, definition)
    schema = f"{docs.select('doc_id').schema.toNullable().toDDL()}, {_LOCATION_SCHEMA}, file string"
    write_partition = partial(
        _write_shard, files, get_encoder, end_id, id_type, arrow_schema(schema)
    )
    locations, doc_count = checkpoint_with_count(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(write_partition, schema)
    )

    part_count = max(ceil(doc_count / keys_per_part), 1)
    shards = locations.groupBy("shard", "file").agg(
        *aliased_columns(size="sum(n_tokens)")
    )
    shards = shards.select(
        "*",
        *aliased_columns(
            first=f"coalesce(sum(size) {over((), ['shard'], PRECEDING_ROWS_FRAME)}, 0)"
        ),
    )
    first_locations = locations.groupBy(*aliased_columns(key="struct(doc_id)")).agg(
        *aliased_columns(first="min(struct(shard, offset))")
    )
    documents = adaptive_skew_join(
        locations.selectExpr("*", "struct(doc_id) AS key"), first_locations, ["key"]
    ).selectExpr(
        "doc_id",
        "shard",
        "offset",
        "n_tokens",
        "struct(shard, offset) = first AS indexed",
    )
    with freeing_shuffles(spark):
        shards.write.parquet(folder.path("shards"))
        documents.write.parquet(folder.path("documents"))
        indexed = _with_digest(
            spark.read.parquet(folder.path("documents")).filter("indexed"), part_count
        )
        parts = indexed.groupBy("part").applyInArrow(
            lambda group: _write_index_part(files, group), "part int, file string"
        )
        parts.write.parquet(folder.path("parts"))
    folder.create_text(
        MANIFEST,
        json.dumps({"id_type": id_type.str, "end_id": end_id, "parts": part_count}),
    )
    logger.info("Stored %d documents in %s", doc_count, location)
    return TokenStore(spark, location)


def _arrow_uri(folder: Folder) -> str:
    return folder.uri.replace("s3a://", "s3://", 1)


def _with_digest(keys: DataFrame, part_count: int) -> DataFrame:
    """Add each key's ``digest`` and index ``part``, matching the computation in ``TokenReader``."""
    digest = "sha2(coalesce(concat('=', string(doc_id)), ''), 256)"
    part = f"int(bigint(conv(right({digest}, 8), 16, 10)) % {part_count})"
    return keys.select("*", *aliased_columns(digest=f"unhex({digest})", part=part))


def _write_shard(
    files: StoreFiles,
    get_encoder,
    end_id: int,
    id_type: np.dtype,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    shard = TaskContext.get().partitionId()
    encoder = get_encoder()
    tokens_written = 0
    file_name, file = files.create("payload", shard, "ids")
    with file:
        for batch in chain([first_batch], batches):
            for row_slice in slice_by_bytes(batch["text"]):
                ids = encoder.encode(batch["text"][row_slice])
                file.write(
                    np.insert(
                        ids.values.astype(id_type), ids.offsets[1:], end_id
                    ).tobytes()
                )
                offsets, doc_count = tokens_written + sizes_to_offsets(
                    ids.sizes + 1
                ), len(ids)
                columns = [
                    batch["doc_id"][row_slice],
                    [shard] * doc_count,
                    offsets[:-1],
                    ids.sizes + 1,
                    [file_name] * doc_count,
                ]
                yield pa.record_batch(columns, schema=layout)
                tokens_written = offsets[-1]


def _write_index_part(files: StoreFiles, locations: pa.Table) -> pa.Table:
    digests = digests_to_words(encode_utf8(locations["digest"].combine_chunks()).values)
    file_name = IndexPart.build(digests, locations).write(
        files, locations["part"][0].as_py()
    )
    return pa.table({"part": locations["part"][:1], "file": [file_name]})


def _lookup_locations(
    files: StoreFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    loaded_file_name, index_part = None, None
    for batch in batches:
        for row_slice in find_runs(batch["part"].to_numpy()):
            keys = batch[row_slice]
            if loaded_file_name != (file_name := keys["file"][0].as_py()):
                loaded_file_name = file_name
                index_part = IndexPart.read(files, file_name)
            is_stored, records = index_part.find(
                digests_to_words(encode_utf8(keys["digest"]).values)
            )
            yield pa.record_batch(
                {
                    "doc_id": keys["doc_id"].filter(is_stored),
                    "shard": records["shard"].astype(np.int32),
                    "offset": records["offset"].astype(np.int64),
                    "n_tokens": records["n_tokens"].astype(np.int64),
                }
            )


def _read_payloads(
    files: StoreFiles, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for shard_slice in find_runs(batch["shard"].to_numpy()):
            locations = batch[shard_slice]
            with files.open(locations["file"][0].as_py()) as file:
                for row_slice in find_runs(
                    sizes_to_offsets(locations["n_tokens"].to_numpy())[:-1]
                    // _IDS_PER_BATCH
                ):
                    yield _read_documents(file, id_type, locations[row_slice])


def _read_documents(
    shard: pa.NativeFile, id_type: np.dtype, locations: pa.RecordBatch
) -> pa.RecordBatch:
    """Read documents from a shard, coalescing contiguous ones into a single read."""
    shard_offsets = locations["offset"].to_numpy()
    output_offsets = sizes_to_offsets(locations["n_tokens"].to_numpy())
    chunks = [
        read_ids(
            shard,
            id_type,
            int(shard_offsets[run.start]),
            int(output_offsets[run.stop] - output_offsets[run.start]),
        )
        for run in find_runs(shard_offsets - output_offsets[:-1])
    ]
    buffers = [
        None,
        pa.py_buffer((4 * output_offsets).astype(np.int32)),
        pa.py_buffer(np.concatenate(chunks, dtype="<u4")),
    ]
    return pa.record_batch(
        {
            "doc_id": locations["doc_id"],
            "start": locations["first"].to_numpy() + shard_offsets,
            "n_tokens": locations["n_tokens"],
            "ids": pa.Array.from_buffers(pa.binary(), len(locations), buffers),
        }
    )
