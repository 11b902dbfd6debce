"""File system helpers that work on any Hadoop-compatible file system configured in Spark."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable
from urllib.parse import quote, unquote, urlsplit

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def literal_pattern(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only this path."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        input_path = self._hadoop_path(str(path))
        self._fs = input_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(input_path)
        self._created = False
        self.path: str = self._root.toString()

    def uri(self) -> str:
        """Return the folder's percent-encoded URI."""
        return self._root.toUri().toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def create(self, remove_at_exit: bool = False) -> None:
        """Create the folder, raising ``FileExistsError`` if it already exists."""
        if self._fs.exists(self._root):
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._root)
        self._created = True
        if remove_at_exit:
            self._fs.deleteOnExit(self._root)

    def remove(self) -> None:
        """Delete the folder, but only if this instance created it."""
        if self._created:
            self._fs.cancelDeleteOnExit(self._root)
            self._fs.delete(self._root, True)

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        statuses = self._fs.globStatus(self._resolve(pattern)) or []
        return [
            status.getPath().toString().removeprefix(self.child(""))
            for status in statuses
        ]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically, raising ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            self.discard(temp_name)
            raise FileExistsError(self.child(name))

    def writer_for_tasks(self) -> Callable[[str, Iterable[bytes]], None]:
        """Return a function that lets a task stream bytes to a named file, which Spark's built-in writers cannot do.

        Writes are atomic, and a retried task overwrites the file. The function is a closure, so executors do not
        need to import this package.
        """
        uri = urlsplit(self.uri())
        arrow_uri = f"{_ARROW_SCHEMES.get(uri.scheme, uri.scheme)}://{uri.netloc}{quote(unquote(uri.path))}"

        def write_file(name: str, chunks: Iterable[bytes]) -> None:
            filesystem, root = FileSystem.from_uri(arrow_uri)
            temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
            target_path = f"{root}/{name}"
            with filesystem.open_output_stream(temp_path) as stream:
                for chunk in chunks:
                    stream.write(chunk)
            filesystem.create_dir(posixpath.dirname(target_path))
            filesystem.move(temp_path, target_path)

        return write_file

    def discard(self, name: str) -> None:
        """Recursively delete a path. Use only for output that the caller just wrote under a name it generated."""
        self._fs.delete(self._resolve(name), True)

    def _resolve(self, name: str):
        return self._hadoop_path(self._root, name)
