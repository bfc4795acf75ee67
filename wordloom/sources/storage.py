"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which is consistent across nodes."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the path does not exist."""
        return sorted(self._entries())

    def size(self) -> int:
        """Return the size in bytes of this file, or the total for the files listed by ``names``."""
        return sum(status.getLen() for status in self._entries().values())

    def _entries(self) -> dict:
        statuses = self._files.listStatus(self._path) if self.exists() else []
        status_by_name = {status.getPath().getName(): status for status in statuses}
        return {
            name: status
            for name, status in status_by_name.items()
            if not name.startswith(".")
        }

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small text file, creating parent directories as needed."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this path recursively. Use only on paths created by this process."""
        self._files.delete(self._path, True)
