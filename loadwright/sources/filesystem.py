"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession

# Directories allocated and written by this process. `remove_own` never deletes anything outside them.
_OWN_FOLDERS: set[str] = set()


class FileSystem:
    """Wrapper around the Hadoop file system for `location`, using the session's credentials and configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def children(self, path: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._path(path))
        )

    def children_descending(self, path: str) -> Iterator[str]:
        """Iterate over a directory's entry names in descending order, fetching each lazily from the JVM."""
        statuses = self._files.globStatus(self._path(f"{path}/*")) or []
        return (
            statuses[index].getPath().getName()
            for index in reversed(range(len(statuses)))
        )

    def file_sizes(self, directory: str, suffix: str) -> list[int]:
        statuses = self._files.listStatus(self._path(directory))
        return [
            status.getLen()
            for status in statuses
            if status.getPath().getName().endswith(suffix)
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises FileExistsError if the path already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(path)

    def own_folder(self, prefix: str) -> str:
        """Return a unique path starting with `prefix` and register it as owned, so this process may delete it."""
        _OWN_FOLDERS.add(path := prefix + uuid4().hex)
        return path

    def is_own(self, path: str) -> bool:
        """Return whether `path` came from `own_folder` or is a partition directory directly under such a path."""
        parent, _, name = path.rpartition("/")
        return path in _OWN_FOLDERS or (parent in _OWN_FOLDERS and "=" in name)

    def remove_own(self, path: str) -> None:
        if not self.is_own(path):
            raise PermissionError(f"{path} was not written by this run")
        self._files.delete(self._path(path), True)

    def temporary_folder(self, parent: str) -> tuple[str, Callable[[], None]]:
        """Create a temporary directory that is deleted on exit. Return its path and a callback to delete it earlier."""
        path = f"{parent.rstrip('/')}/scratch-{uuid4().hex}"
        temp_dir = self._path(path)
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)

        def cleanup() -> None:
            self._files.cancelDeleteOnExit(temp_dir)
            self._files.delete(temp_dir, True)

        return path, cleanup
