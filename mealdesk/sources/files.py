"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the session's Hadoop configuration, for config and marker files."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._hadoop_path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._files.mkdirs(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def first_data_file(self) -> "SharedPath | None":
        """Return the first non-hidden file found at or under this path, or ``None``."""
        for entry in self._files.listStatus(self._hadoop_path):
            if not entry.getPath().getName().startswith(("_", ".")):
                child = SharedPath(self._spark, entry.getPath().toString())
                if data_file := child if entry.isFile() else child.first_data_file():
                    return data_file
        return None

    def read_tail(self, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of the file."""
        stream = self._files.open(self._hadoop_path)
        try:
            stream.seek(
                self._files.getFileStatus(self._hadoop_path).getLen() - num_bytes
            )
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self, missing_ok: bool = False) -> str:
        """Read the file as UTF-8. With ``missing_ok``, a missing file is treated as empty."""
        if missing_ok and not self.exists():
            return ""
        stream = self._files.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Overwrite the file with ``text``, creating parent directories as needed."""
        stream = self._files.create(self._hadoop_path)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()


class ManagedFolder(SharedPath):
    """A directory that this object creates and owns, and can therefore safely delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self.make_folder()

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._hadoop_path)
