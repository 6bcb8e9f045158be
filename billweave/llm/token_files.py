"""Token store file layout and key lookups without Spark.

    payload/*.ids   shards: raw little-endian token ids of concatenated documents
    index/*.mph     index partitions: a minimal perfect hash function, then one record per slot
    shards, parts   Parquet tables listing the committed files; failed tasks may leave orphaned files
    documents       Parquet table of document locations
    manifest.json   written last: the token id dtype and the number of index partitions

The SHA-256 digest of a key's text is split into four 64-bit words: two for the hash function, one
as a fingerprint to reject unknown keys, and one to select the index partition.
"""

import hashlib
import json
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem

from billweave.llm.perfect_hash import PerfectHash

MANIFEST = "manifest.json"

INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<u4")]
)


@dataclass(frozen=True)
class StoreFiles:
    """File access for a store directory at a URI that Arrow supports: ``file``, ``hdfs``, ``s3`` or ``gs``."""

    uri: str

    def create(
        self, subdir: str, file_id: int, suffix: str
    ) -> tuple[str, pa.NativeFile]:
        """Create a file and return its name and output stream. The name is unique across task attempts."""
        fs, root = FileSystem.from_uri(self.uri)
        name = f"{subdir}/{file_id:06d}-{uuid4().hex[:12]}.{suffix}"
        fs.create_dir(f"{root}/{subdir}")
        return name, fs.open_output_stream(f"{root}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, root = FileSystem.from_uri(self.uri)
        return fs.open_input_file(f"{root}/{name}")

    def file_names(self, table: str, id_column: str) -> dict[int, str]:
        """Read a metadata table and return a mapping from ``id_column`` to file name."""
        fs, root = FileSystem.from_uri(self.uri)
        metadata = pq.read_table(
            f"{root}/{table}", columns=[id_column, "file"], filesystem=fs
        )
        return dict(zip(metadata[id_column].to_pylist(), metadata["file"].to_pylist()))


@dataclass(frozen=True)
class IndexPart:
    """An index partition that maps a subset of the keys to document locations."""

    function: PerfectHash
    records: np.ndarray

    @classmethod
    def build(cls, digests: np.ndarray, locations: pa.Table) -> "IndexPart":
        """Index distinct key digests (four 64-bit words each) with their ``shard``, ``offset`` and ``n_tokens``."""
        perfect_hash = PerfectHash.build(digests[:, :2])
        slots = perfect_hash.slots(digests[:, :2])
        records = np.zeros(len(digests), INDEX_RECORD_DTYPE)
        records["fingerprint"][slots] = digests[:, 2]
        for name in INDEX_RECORD_DTYPE.names[1:]:
            records[name][slots] = locations[name].to_numpy()
        return cls(perfect_hash, records)

    @classmethod
    def read(cls, files: StoreFiles, name: str) -> "IndexPart":
        """Load the index partition that ``write`` stored under ``name``."""
        with files.open(name) as file:
            buffer = file.read()
        perfect_hash, size = PerfectHash.from_buffer(buffer)
        return cls(perfect_hash, np.frombuffer(buffer, INDEX_RECORD_DTYPE, offset=size))

    def write(self, files: StoreFiles, part_id: int) -> str:
        """Write the index partition and return its file name."""
        name, file = files.create("index", part_id, "mph")
        with file:
            file.write(self.function.to_bytes() + self.records.tobytes())
        return name

    def find(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the keys found in the index, and the records for those keys."""
        slots = self.function.slots(digests[:, :2])
        records = self.records[slots]
        is_stored = (slots >= 0) & (records["fingerprint"] == digests[:, 2])
        return is_stored, records[is_stored]


class TokenReader:
    """``reader[doc_id]`` returns a document's token ids with one index lookup and one read, or raises ``KeyError``.

    For duplicate keys, the first document is returned. Index partitions are cached in memory on first use.
    """

    def __init__(self, uri: str) -> None:
        self._files = StoreFiles(uri)
        with self._files.open(MANIFEST) as file:
            manifest = json.loads(file.read())
        self._id_type = np.dtype(manifest["id_type"])
        self._part_count = manifest["parts"]
        self._shard_files = self._files.file_names("shards", "shard")
        self._part_files = self._files.file_names("parts", "part")
        self._parts: dict[int, IndexPart] = {}

    def __getitem__(self, key: int | str | None) -> np.ndarray:
        digest = hashlib.sha256(("" if key is None else f"={key}").encode()).digest()
        part_id = int.from_bytes(digest[-4:], "big") % self._part_count
        if part_id not in self._part_files:
            raise KeyError(key)
        if part_id not in self._parts:
            self._parts[part_id] = IndexPart.read(
                self._files, self._part_files[part_id]
            )
        _, records = self._parts[part_id].find(digests_to_words(digest))
        if not len(records):
            raise KeyError(key)
        _, offset, shard_id, n_tokens = records[0].tolist()
        with self._files.open(self._shard_files[shard_id]) as file:
            return read_ids(file, self._id_type, offset, n_tokens)


def digests_to_words(digests: bytes | np.ndarray) -> np.ndarray:
    """View concatenated SHA-256 digests as rows of four 64-bit words."""
    return np.frombuffer(digests, "<u8").reshape(-1, 4)


def read_ids(
    shard: pa.NativeFile, id_type: np.dtype, offset: int, count: int
) -> np.ndarray:
    """Read ``count`` token ids starting at token ``offset``. Raise ``ValueError`` if the file is too short."""
    return np.frombuffer(
        shard.read_at(count * id_type.itemsize, offset * id_type.itemsize),
        id_type,
        count,
    )
