"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFiles:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        fs, path = self._locate(pattern)
        return sorted(
            status.getPath().toString() for status in fs.globStatus(path) or []
        )

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches a glob pattern."""
        fs, path = self._locate(pattern)
        return bool(fs.globStatus(path))

    def size(self, location: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, path = self._locate(location)
        return fs.getContentSummary(path).getLength()

    def is_file(self, location: str) -> bool:
        """Return whether the path exists and is a file."""
        fs, path = self._locate(location)
        return fs.isFile(path)

    def depth(self, location: str) -> int:
        """Return the depth of the path from the file system root."""
        fs, path = self._locate(location)
        return fs.makeQualified(path).depth()

    def make_folder(self, location: str) -> None:
        """Create a folder and its parents if they do not exist."""
        fs, path = self._locate(location)
        fs.mkdirs(path)

    def create(self, location: str, text: str = "") -> None:
        """Create a small text file. Fails if the file exists."""
        fs, path = self._locate(location)
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move a file or folder to a path that does not exist yet."""
        fs, path = self._locate(source)
        if not fs.rename(path, self._hadoop.Path(target)):
            raise OSError(f"could not move {source} to {target}")

    def publish(self, source: str, target: str) -> None:
        """Overwrite ``target`` by renaming a completed file, so readers never see partial data."""
        fs, path = self._locate(source)
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(fs.getUri(), self._settings)
        context.rename(path, self._hadoop.Path(target), options)

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent``, and delete it on exit."""
        folder = f"{parent}/.staging-{uuid.uuid4().hex}"
        fs, path = self._locate(folder)
        try:
            yield folder
        finally:
            fs.delete(path, True)

    def _locate(self, location: str) -> tuple[JavaObject, JavaObject]:
        path = self._hadoop.Path(location)
        return path.getFileSystem(self._settings), path
