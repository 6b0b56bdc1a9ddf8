"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        hadoop = spark._jvm.org.apache.hadoop
        self._path = hadoop.fs.Path
        self._line_reader = hadoop.util.LineReader
        self._text = hadoop.io.Text
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        statuses = self._system.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in statuses)

    def first_line(self, path: str) -> str:
        """Read a UTF-8 file up to its first line feed, stripping any byte order mark."""
        line = self._text()
        reader = self._line_reader(self._system.open(self._path(path)), b"\n")
        try:
            reader.readLine(line)
        finally:
            reader.close()
        return line.toString().removeprefix("\N{BYTE ORDER MARK}")

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def write(self, path: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish(self, path: str, content: bytes) -> None:
        """Like :meth:`write`, but atomic: write a temporary file, then rename it."""
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self.write(temp_path, content)
        self.move(temp_path, path)

    def discard(self, path: str) -> None:
        """Recursively delete a file or directory created by this application."""
        self._system.delete(self._path(path), True)

    def discard_at_exit(self, path: str) -> None:
        """Mark a temporary directory created by this application for deletion on exit."""
        self._system.deleteOnExit(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")
