"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop FileSystem for ``path``, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(path).getFileSystem(hadoop_conf)

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, as Spark's readers would resolve it."""
        return self._files.makeQualified(self._path(path)).toString()

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted, fully qualified paths that match a glob pattern."""
        statuses = self._files.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, creating the target's parent directories."""
        self._files.mkdirs(self._path(target).getParent())
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at this exact path, without glob expansion."""
        return self._files.exists(self._path(path))

    def create(self, path: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read(self, path: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def delete_on_exit(self, path: str) -> None:
        """Create a directory that is deleted recursively when the application exits."""
        self._files.mkdirs(self._path(path))
        self._files.deleteOnExit(self._path(path))

    def delete(self, path: str) -> None:
        """Delete a file or directory recursively."""
        self._files.delete(self._path(path), True)
