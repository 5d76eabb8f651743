"""Directory and file operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from urllib.parse import quote
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A directory accessed through the Hadoop FileSystem API, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._folder = self._hadoop_path(self.path)
        self._files = self._folder.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._hadoop_path(self._folder, name)

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI, which other libraries can also parse."""
        uri = self._files.makeQualified(self._folder).toUri()
        return f"{uri.getScheme()}://{uri.getAuthority() or ''}{quote(uri.getPath())}"

    def holds(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def entries(self, name: str) -> Iterator[tuple[str, bool]]:
        """Yield `(name, is_directory)` for each entry in a subdirectory. The underlying listing is paginated."""
        statuses = self._files.listStatusIterator(self._child(name))
        while statuses.hasNext():
            status = statuses.next()
            yield status.getPath().getName(), status.isDirectory()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raise `FileExistsError` rather than overwrite."""
        temp_path = self._child(f"{name}.{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")


class TemporaryLocation(Location):
    """A uniquely named temporary directory, deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(
            spark, f"{parent_dir.rstrip('/')}/broadsheet-{label}-{uuid4().hex}"
        )
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    def discard(self) -> None:
        self._files.cancelDeleteOnExit(self._folder)
        self._files.delete(self._folder, True)
