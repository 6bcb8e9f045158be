"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a mounted disk. Not used to read or write table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = str(location).rstrip("/")
        self.own_names: set[str] = set()
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.location)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI of the directory, for readers other than Spark."""
        return self._fs.makeQualified(self._root).toUri().toASCIIString()

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.location}/{name}"

    def absolute_path(self, name: str) -> str:
        """Return the fully qualified path of an entry, independent of the working directory."""
        return self._fs.makeQualified(self._entry(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._fs.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern, which may span several directory levels."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def size(self, name: str) -> int:
        """Return the size of an entry in bytes, including all nested files."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def modified_at(self, name: str) -> int | None:
        """Return an entry's modification time in epoch milliseconds, or None if it does not exist."""
        return (
            self._fs.getFileStatus(self._entry(name)).getModificationTime()
            if self.has(name)
            else None
        )

    def create_text(self, name: str, text: str, *, overwrite: bool = False) -> None:
        """Write a small UTF-8 file. Fails if the file exists, unless ``overwrite`` is set."""
        stream = self._fs.create(self._entry(name), overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a subdirectory."""
        self._fs.mkdirs(self._entry(name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. The destination must not already exist."""
        if self.has(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(self.path(new_name))

    def new_name(self, prefix: str) -> str:
        """Generate and register a unique entry name. Only registered names can be passed to ``discard``."""
        name = f"{prefix}{uuid4().hex[:12]}"
        self.own_names.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry registered by this instance's ``new_name``. Any other name raises ``KeyError``."""
        self.own_names.remove(name)
        self._fs.delete(self._entry(name), True)

    def create_temporary(self) -> None:
        """Create this directory, which must not exist yet, and mark it for deletion on application exit."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.location)
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def _entry(self, name: str):
        return self._hadoop_path(self.path(name))
